"""Licence notice detection using a paragraph classifier, verified by template matching.

A sparse logistic regression on word unigrams and bigrams classifies each paragraph as a licence family, ``unknown``
(a notice of no known family) or ``none``. It is trained on templates augmented with word dropout and surrounding corpus
text, and on ordinary corpus paragraphs. Held-out examples calibrate the probabilities and the threshold below which a
prediction falls back to ``unknown``. A predicted family must also be verified: the paragraph has to contain most of
one of its templates, with the highest weights on the terms that distinguish families.
"""

import random
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import to_binary_array, bytes_and_offsets, sizes_to_offsets
from linegauge.llm.frames import with_arrow_columns
from linegauge.llm.licence_templates import (
    NOTICE_TEMPLATES,
    HARD_NEGATIVES,
    OTHER_LICENCE_NAMES,
    SPDX_TEMPLATE,
    notices,
)
from linegauge.llm.linear import (
    fit_temperature,
    frequent_ngrams,
    minimise,
    ngram_features,
    softmax,
)
from linegauge.llm.sampling import sample_texts

NONE, UNKNOWN = "none", "unknown"
MIN_SIMILARITY = 0.7
# A line of at most this many bytes that ends in a word or a comma is treated as wrapping onto the next line.
_WRAPPED_LINE_BYTES = 100
_EXAMPLES_PER_CLASS = 240
_LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|©|reserv|réserv|vorbehalten|public domain|permission|redistribut|under the"
_NOTICES_TYPE = "array<struct<start: int, end: int, family: string, predicted: string, probability: double, similarity: double>>"


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all paragraphs, including their line endings, and the index of each paragraph's source text."""
    data, bounds = bytes_and_offsets(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    line_offsets = np.union1d(bounds, newlines + 1)
    starts = line_offsets[np.searchsorted(line_offsets, newlines, "right") - 1]
    ends = newlines - (data[newlines - 1] == ord("\r"))
    continues_line = np.array(
        [
            byte < 128 and (chr(byte).isalnum() or chr(byte) == ",")
            for byte in range(256)
        ]
    )
    is_wrapped = (
        (ends > starts)
        & (ends - starts <= _WRAPPED_LINE_BYTES)
        & continues_line[data[ends - 1]]
    )
    offsets = np.union1d(bounds, newlines[~is_wrapped] + 1)
    return (
        to_binary_array(data, offsets).view(pa.large_string()),
        np.searchsorted(bounds, offsets[:-1], "right") - 1,
    )


def _extract_terms(text: str) -> set[str]:
    """Return the normalised word unigrams and bigrams of a text."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return {*words, *map(" ".join, pairwise(words))}


def _weighted_terms(
    templates: Mapping[str, Sequence[str]],
) -> dict[str, list[dict[str, float]]]:
    """Weight each template's terms by the inverse of the number of families that use them."""
    terms_by_family = {
        family: [_extract_terms(text) for text in texts]
        for family, texts in templates.items()
    }
    family_counts = Counter(
        term
        for term_sets in terms_by_family.values()
        for term in set().union(*term_sets)
    )
    return {
        family: [
            {term: 1 / family_counts[term] for term in sorted(terms)}
            for terms in term_sets
        ]
        for family, term_sets in terms_by_family.items()
    }


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    rng: random.Random,
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(paragraph, label)`` training examples."""

    def sample_context() -> list[str]:
        return rng.choice(background).split()[: rng.choice((0, 0, 0, 5, 40, 400))]

    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 12:
            words = [word for word in words if rng.random() > 0.05]
        text = " ".join([*sample_context(), *words, *sample_context()])
        return text.replace("icense", "icence") if rng.random() < 0.1 else text

    for i in range(_EXAMPLES_PER_CLASS):
        yield from (
            (augment(texts[i % len(texts)]), family)
            for family, texts in templates.items()
        )
        random_name = f"x{rng.getrandbits(32)}"
        unknown_notice = rng.choice(NOTICE_TEMPLATES).format(
            rng.choice(OTHER_LICENCE_NAMES).format(random_name)
        )
        yield augment(
            unknown_notice if i % 8 else SPDX_TEMPLATE.format(random_name)
        ), UNKNOWN
        yield augment(HARD_NEGATIVES[i % len(HARD_NEGATIVES)]), NONE
        yield from (
            (" ".join(rng.choices(background, k=count)), NONE)
            for count in (0, 1, 1, 1, 1, 20)
        )


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated licence classifier and the templates used to verify its predictions. The first class is ``none``."""

    classes: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    min_probability: float
    templates: Mapping[str, Sequence[Mapping[str, float]]]

    @classmethod
    def fit(
        cls,
        templates: Mapping[str, Sequence[str]],
        background: Sequence[str],
        miss_rate: float,
    ) -> "LicenceModel":
        """Train on one split and calibrate on another, so that ``miss_rate`` of its notices become ``unknown``."""
        classes, splits = (NONE, UNKNOWN, *templates), []
        for split in (0, 1):
            texts, names = zip(
                *_generate_training_examples(
                    templates, [*background[split::2], ""], random.Random(split)
                )
            )
            splits.append(
                (pa.array(texts), np.array([classes.index(name) for name in names]))
            )
        seed_texts = [
            *HARD_NEGATIVES,
            *(text for texts in templates.values() for text in texts),
        ]
        vocabulary = frequent_ngrams(
            pa.array(
                [
                    *seed_texts,
                    *(text.replace("icense", "icence") for text in seed_texts),
                ]
            ),
            1,
        )
        (train_features, train_labels), (holdout_features, holdout_labels) = [
            (ngram_features(x, vocabulary), y) for x, y in splits
        ]

        def compute_gradients(
            weights: np.ndarray, bias: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            errors = (
                softmax(train_features.times(weights) + bias)
                - np.eye(len(classes))[train_labels]
            )
            return train_features.transposed_times(errors) + 0.3 * weights, errors.sum(
                axis=0
            )

        weights, bias = minimise(
            compute_gradients,
            (len(vocabulary), len(classes)),
            l1=0.05,
            steps=80,
            rate=0.3,
        )
        logits = holdout_features.times(weights) + bias
        temperature = fit_temperature(logits, holdout_labels)
        true_class_probabilities = softmax(logits / temperature)[
            np.arange(len(holdout_labels)), holdout_labels
        ]
        threshold = min(
            np.quantile(
                true_class_probabilities[holdout_labels > classes.index(UNKNOWN)],
                miss_rate,
            ),
            0.9,
        )
        return cls(
            classes,
            vocabulary,
            weights / temperature,
            bias / temperature,
            threshold,
            _weighted_terms(templates),
        )

    def similarity(self, paragraph: str, family: str) -> float:
        """Return the highest weighted fraction of any of the family's templates contained in the paragraph."""
        terms = _extract_terms(paragraph)
        containment_scores = (
            sum(weight for term, weight in template.items() if term in terms)
            / sum(template.values())
            for template in self.templates.get(family, ())
        )
        return max(containment_scores, default=0.0)

    def scan(self, texts: pa.Array) -> list:
        """Return the paragraph count and the list of detected notices for each text."""
        paragraphs, text_ids = _split_paragraphs(texts)
        probabilities = softmax(
            ngram_features(paragraphs, self.vocabulary).times(self.weights) + self.bias
        )
        char_offsets = sizes_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        notice_indices = np.flatnonzero(probabilities[:, 0] < 0.5)
        rows = []
        for index, text_start in zip(
            notice_indices,
            char_offsets[np.searchsorted(text_ids, text_ids[notice_indices])],
        ):
            best_class = 1 + probabilities[index, 1:].argmax()
            predicted = self.classes[best_class]
            probability = probabilities[index, best_class]
            similarity = self.similarity(paragraphs[index].as_py(), predicted)
            family = (
                predicted
                if probability >= self.min_probability and similarity >= MIN_SIMILARITY
                else UNKNOWN
            )
            rows.append(
                (
                    *(char_offsets[index : index + 2] - text_start),
                    family,
                    predicted,
                    probability,
                    similarity,
                )
            )
        bounds = np.searchsorted(text_ids[notice_indices], np.arange(len(texts) + 1))
        return [
            np.bincount(text_ids, minlength=len(texts)),
            [rows[start:end] for start, end in pairwise(bounds)],
        ]


def train_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = 2_000,
    max_bytes: int = 2 << 20,
    miss_rate: float = 0.005,
) -> LicenceModel:
    """Train a licence classifier on ``templates`` (notices by family, built-in by default) and corpus negatives.

    Negative examples are paragraphs sampled from at most ``max_rows`` texts and ``max_bytes`` of ``docs``. Those with
    a legal keyword are excluded because they may be notices. An empty corpus leaves only the built-in hard negatives.
    """
    sample = sample_texts(docs, docs.select("doc_id", F.lit(NONE)), max_rows, max_bytes)
    paragraphs, _ = _split_paragraphs(sample["text"].combine_chunks())
    background = paragraphs.filter(
        pc.invert(pc.match_substring_regex(paragraphs, _LEGAL_KEYWORD_PATTERN))
    )
    return LicenceModel.fit(templates or notices(), background.to_pylist(), miss_rate)


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify every paragraph of every text, and add ``n_paragraphs``, ``notices`` and ``licences``.

    A paragraph is a single line or a run of wrapped lines. Each notice has its character offsets, the ``predicted``
    class with its ``probability`` and template ``similarity``, and its ``family``: the prediction if both scores meet
    their thresholds, otherwise ``unknown``. A paragraph that names several licences gets at most one family.
    ``licences`` is the sorted list of distinct families. Both lists are empty if the text is null or has no notices.
    """
    scanned_df = with_arrow_columns(
        docs, model.scan, f"n_paragraphs long, notices {_NOTICES_TYPE}"
    )
    return scanned_df.withColumn(
        "licences", F.sort_array(F.array_distinct(F.col("notices")["family"]))
    )
