"""Language identification with averaged embeddings of hashed character n-grams (Joulin et al. 2017).

A word vector is the mean of its subword embeddings, a text vector is the mean of its word vectors, and a linear
softmax layer predicts the language. The model is trained with stochastic gradient descent. Held-out texts are then
used to calibrate the probabilities and two rejection thresholds: one on the probability, and one on the fraction of
subwords seen in training, which detects out-of-distribution languages and scripts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import (
    bytes_and_offsets,
    factorize,
    splitmix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
)
from linegauge.llm.frames import with_arrow_columns
from linegauge.llm.linear import fit_temperature, softmax
from linegauge.llm.sampling import sample_texts
from linegauge.llm.words import ASCII_NON_LETTER, plain_words

UNDETERMINED = "und"
SUBWORD_BUCKETS = 1 << 17
MAX_SUBWORD_LENGTH = 4
EMBEDDING_DIM = 16
_EMBEDDING_LEARNING_RATE = 0.5
_SOFTMAX_LEARNING_RATE = 0.02
_SNIPPETS_PER_STEP = 64
_MAX_SNIPPET_LENGTH = 48
_CALIBRATION_SNIPPETS = 2_000
_HOLDOUT_INTERVAL = 8
_OUT_OF_DISTRIBUTION_FRACTION = 0.01


@dataclass(frozen=True)
class _Subwords:
    """Texts encoded as word IDs, with the subword hash buckets of each distinct word."""

    words: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Subwords":
        """Extract subwords: n-grams of up to four characters from each lowercased word, space-padded on both sides."""
        words = plain_words(texts, ASCII_NON_LETTER)
        word_ids, vocabulary = words.numbered()
        vocabulary_text = " " + bytes_and_offsets(vocabulary)[0].tobytes().decode()
        code_points = np.frombuffer(vocabulary_text.encode("utf-32-le"), "<u4")
        spaces = np.flatnonzero(code_points == ord(" "))
        starts = np.arange(len(code_points) - 1)
        max_lengths = np.repeat(spaces[1:], np.diff(spaces)) - starts + 1
        buckets = np.empty((len(starts), MAX_SUBWORD_LENGTH), np.int32)
        hashes = np.zeros(len(starts), np.uint64)
        for char_offset in range(MAX_SUBWORD_LENGTH):
            hashes = splitmix64(
                hashes + code_points.take(starts + char_offset, mode="clip")
            )
            buckets[:, char_offset] = hashes % SUBWORD_BUCKETS
        is_valid = np.arange(MAX_SUBWORD_LENGTH) < max_lengths[:, None]
        is_valid[spaces[:-1], 0] = False
        return cls(
            word_ids,
            words.bounds,
            buckets[is_valid],
            sizes_to_offsets(is_valid.sum(axis=1))[spaces],
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Average ``table`` over each word's subwords, then over each text's words. Texts without words get 0."""
        word_means = row_sums(table[self.buckets], self.offsets) / np.diff(self.offsets)
        return row_sums(word_means[self.words], self.bounds) / np.maximum(
            np.diff(self.bounds), 1
        )

    def snippets(self, text_ids: np.ndarray, rng: np.random.Generator) -> "_Subwords":
        """Sample a word span of random position and length from each given text. Each text must contain words."""
        word_counts = np.diff(self.bounds)[text_ids]
        lengths = np.minimum(
            (_MAX_SNIPPET_LENGTH ** rng.random(len(text_ids))).astype(np.int64),
            word_counts,
        )
        word_ids = self.words[
            concat_ranges(
                self.bounds[text_ids] + rng.integers(word_counts - lengths + 1), lengths
            )
        ]
        subword_counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        buckets = self.buckets[concat_ranges(self.offsets[word_ids], subword_counts)]
        return _Subwords(
            np.arange(len(word_ids)),
            sizes_to_offsets(lengths),
            buckets,
            sizes_to_offsets(subword_counts),
        )


def _bucket_weights(snippets: _Subwords) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets used by the snippets and each bucket's weight in each snippet's average."""
    lengths = np.diff(snippets.bounds)
    subword_counts = np.diff(snippets.offsets)
    columns = factorize(snippets.buckets)
    buckets = np.zeros(columns.max() + 1, np.int64)
    buckets[columns] = snippets.buckets
    cells = (
        np.repeat(sizes_to_row_indices(lengths), subword_counts) * len(buckets)
        + columns
    )
    weights = np.repeat(
        1 / (subword_counts * np.repeat(lengths, lengths)), subword_counts
    )
    return buckets, np.bincount(cells, weights, len(lengths) * len(buckets)).astype(
        np.float32
    ).reshape(len(lengths), -1)


def _train_sgd(
    subwords: _Subwords, text_ids: np.ndarray, labels: np.ndarray, steps: int
) -> tuple[np.ndarray, ...]:
    """Train on ``steps`` mini-batches of snippets and return the embeddings, softmax layer and seen-bucket mask."""
    rng = np.random.default_rng(0)
    targets = np.eye(labels.max() + 1, dtype=np.float32)
    embeddings = np.zeros((SUBWORD_BUCKETS, EMBEDDING_DIM), np.float32)
    seen = np.zeros(SUBWORD_BUCKETS, bool)
    layer = rng.normal(size=(EMBEDDING_DIM, len(targets))).astype(np.float32)
    for step in range(steps):
        batch = rng.choice(text_ids, _SNIPPETS_PER_STEP)
        buckets, bucket_weights = _bucket_weights(subwords.snippets(batch, rng))
        vectors = bucket_weights @ embeddings[buckets]
        errors = (softmax(vectors @ layer) - targets[labels[batch]]) * (
            1 - step / steps
        )
        embeddings[buckets] -= _EMBEDDING_LEARNING_RATE * (
            bucket_weights.T @ (errors @ layer.T)
        )
        layer -= _SOFTMAX_LEARNING_RATE * (vectors.T @ errors)
        seen[buckets] = True
    return embeddings, layer, seen


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``embeddings`` has one row per dimension and takes at most 8 MB."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    layer: np.ndarray
    seen: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.0
    min_familiarity: float = 0.0

    def _logits(self, subwords: _Subwords) -> np.ndarray:
        return (
            np.column_stack([subwords.means(table) for table in self.embeddings])
            @ self.layer
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> list:
        """Return each text's most likely language, its probability, and whether the prediction is rejected."""
        subwords = _Subwords.of(texts)
        probabilities = softmax(self._logits(subwords))
        can_predict = (
            np.asarray(pc.match_substring_regex(texts, r"\pL")) & self.seen.any()
        )
        scores = np.where(can_predict, probabilities.max(axis=1), 0.0)
        rejected = (
            ~can_predict
            | (scores < self.min_probability)
            | (subwords.means(self.seen) < self.min_familiarity)
        )
        classes = pa.array([*self.languages, UNDETERMINED])
        return [
            classes.take(
                np.where(can_predict, probabilities.argmax(axis=1), len(self.languages))
            ),
            scores,
            rejected,
        ]

    def calibrated(
        self, holdout: _Subwords, labels: np.ndarray, error_cost: float
    ) -> "LanguageModel":
        """Return a copy with fitted temperature and thresholds. The probability threshold minimises holdout cost."""
        model = replace(
            self, temperature=fit_temperature(self._logits(holdout), labels)
        )
        probabilities = softmax(model._logits(holdout))
        scores = probabilities.max(axis=1)
        is_misclassified = probabilities.argmax(axis=1) != labels
        order = np.argsort(-scores, kind="stable")
        last_accepted = np.cumsum(error_cost * is_misclassified[order] - 1).argmin()
        # Leave a margin so that one unseen word does not reject a text when all held-out words were seen in training.
        min_familiarity = 0.9 * np.quantile(
            holdout.means(self.seen), _OUT_OF_DISTRIBUTION_FRACTION
        )
        return replace(
            model,
            min_probability=scores[order[last_accepted]],
            min_familiarity=min_familiarity,
        )

    @classmethod
    def fit(
        cls, texts: pa.Array, languages: np.ndarray, steps: int, error_cost: float
    ) -> "LanguageModel":
        """Train the model, holding out every eighth text of each language for calibration."""
        subwords = _Subwords.of(texts)
        classes, labels = np.unique(languages, return_inverse=True)
        nonempty_ids = np.flatnonzero(np.diff(subwords.bounds))
        if not len(nonempty_ids):
            return cls(
                (UNDETERMINED,),
                np.zeros((1, SUBWORD_BUCKETS)),
                np.eye(1),
                np.zeros(SUBWORD_BUCKETS, bool),
            )
        holdout_by_class = [
            nonempty_ids[labels[nonempty_ids] == label][
                _HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL
            ]
            for label in range(len(classes))
        ]
        holdout_ids = np.concatenate(holdout_by_class)
        embeddings, layer, seen = _train_sgd(
            subwords, np.setdiff1d(nonempty_ids, holdout_ids), labels, steps
        )
        if len(classes) < EMBEDDING_DIM:
            # Averaging is linear, so the layer can be applied first, which leaves fewer dimensions to average.
            embeddings = embeddings @ layer
            layer = np.eye(len(classes))
        model = cls(tuple(classes), np.ascontiguousarray(embeddings.T), layer, seen)
        if not len(holdout_ids):
            return model
        rng = np.random.default_rng(1)
        sampled_ids = rng.choice(holdout_ids, _CALIBRATION_SNIPPETS)
        return model.calibrated(
            subwords.snippets(sampled_ids, rng), labels[sampled_ids], error_cost
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    steps_per_language: int = 100,
    error_cost: float = 4.0,
) -> LanguageModel:
    """Train a classifier for ``lang`` on at most ``max_rows`` texts and ``max_bytes``, sampled evenly per language.

    Rows without ``doc_id``, ``lang`` or words are ignored. With no training data, the model always predicts ``und``.
    ``error_cost`` is the cost of a misclassification relative to a rejection.
    """
    sample = sample_texts(
        docs, docs.select("doc_id", F.col("lang").cast("string")), max_rows, max_bytes
    )
    steps = steps_per_language * len(pc.unique(sample["label"]))
    return LanguageModel.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, error_cost
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Only the text is read. ``rejected`` flags low-confidence predictions and out-of-distribution texts.
    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. Ties resolve to the first
    language in code point order.
    """
    return with_arrow_columns(
        docs, model.predict, "lang_pred string, score double, rejected boolean"
    )
