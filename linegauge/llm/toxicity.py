"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Abusive texts mention some groups more often than others, so a standard classifier learns to flag the terms themselves.
To counter this, every labelled sentence with an identity term is paired with copies in which the term is swapped,
and the squared logit difference is added to the loss (counterfactual logit pairing; Garg et al. 2019).
"""

import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.frames import with_arrow_columns
from linegauge.llm.linear import (
    SparseRows,
    frequent_ngrams,
    minimise,
    ngram_features,
    sigmoid,
)
from linegauge.llm.sampling import sample_texts

# Neutral identity terms. Terms in the same list are grammatically interchangeable.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight heterosexual homosexual nonbinary female male"
    " muslim jewish christian catholic protestant hindu buddhist sikh atheist"
    " black white asian african european arab hispanic latino mexican indian chinese american"
    " deaf blind disabled elderly".split(),
    "gays lesbians women men muslims jews christians catholics protestants hindus buddhists sikhs atheists"
    " asians africans europeans arabs latinos mexicans indians americans immigrants refugees".split(),
    "woman man jew immigrant refugee".split(),
)
SWAPS_PER_SENTENCE = 3
# Feature selection thresholds: an n-gram's document frequency and its univariate log-odds ratio for toxicity.
_MIN_TEXTS, _MIN_EVIDENCE = 2, 0.9
_SMOOTHING_PSEUDOCOUNT = 6
_L1, _L2 = 0.3, 0.1


def counterfactual_pairs(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[tuple[str, str]]:
    """Pair each lower-cased sentence that contains an identity term with copies in which all such terms are swapped."""
    substitutes = {
        term: [other for other in group if other != term] or [term]
        for group in identity_terms
        for term in group
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b")
    rng = random.Random(0)
    sentences = (
        sentence for text in texts for sentence in re.split(r"[.!?\n]+", text.lower())
    )
    return [
        (
            sentence,
            pattern.sub(lambda match: rng.choice(substitutes[match[0]]), sentence),
        )
        for sentence in filter(pattern.search, sentences)
        for _ in range(SWAPS_PER_SENTENCE)
    ]


def _smoothed_log_odds_ratios(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return how much each n-gram's presence raises the log-odds of toxicity, with additive smoothing."""
    doc_counts = np.bincount(features.columns, minlength=features.shape[1])
    toxic_counts = np.bincount(
        features.columns, labels[features.rows], features.shape[1]
    )
    prior = (labels.sum() + 1) / (len(labels) + 2)
    return np.log(
        (toxic_counts / prior + _SMOOTHING_PSEUDOCOUNT)
        / ((doc_counts - toxic_counts) / (1 - prior) + _SMOOTHING_PSEUDOCOUNT)
    )


def _normalised_term_frequency(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return sublinear term frequency with weak length normalisation, so padding a text barely dilutes its features."""
    return np.log1p(counts) * (250 / (words + 20)) ** 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on normalised word, stem and bigram frequencies. Only non-zero weights are stored."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            ngram_features(texts, self.vocabulary, _normalised_term_frequency).times(
                self.weights
            )
            + self.bias
        )[:, 0]

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        pairs: Sequence[tuple[str, str]],
        fairness: float,
    ) -> "ToxicityModel":
        """Minimise the weighted log loss plus ``fairness`` times the mean squared logit gap within ``pairs``."""
        pair_texts = [
            pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
        ]
        vocabulary = frequent_ngrams(texts, _MIN_TEXTS)
        log_odds_ratios = _smoothed_log_odds_ratios(
            ngram_features(texts, vocabulary), labels
        )
        # Penalise n-grams with lower log-odds ratios more heavily (adaptive lasso; Zou 2006).
        vocabulary, penalty_factors = (
            vocabulary[log_odds_ratios > _MIN_EVIDENCE],
            log_odds_ratios[log_odds_ratios > _MIN_EVIDENCE, None] ** -4,
        )
        features, original_features, swapped_features = (
            ngram_features(batch, vocabulary, _normalised_term_frequency)
            for batch in (texts, *pair_texts)
        )

        def compute_gradients(
            weights: np.ndarray, bias: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            errors = (
                sigmoid(features.times(weights) + bias) - labels[:, None]
            ) * sample_weights[:, None]
            scaled_gaps = (
                (original_features.times(weights) - swapped_features.times(weights))
                * 2
                * fairness
                * len(texts)
                / max(len(pairs), 1)
            )
            penalty_gradient = (
                original_features.transposed_times(scaled_gaps)
                - swapped_features.transposed_times(scaled_gaps)
                + _L2 * penalty_factors * weights
            )
            # An empty pseudo-example with label 0.1 keeps the bias finite and makes an untrained model predict non-toxic.
            return (
                features.transposed_times(errors) + penalty_gradient,
                errors.sum(axis=0) + sigmoid(bias) - 0.1,
            )

        weights, bias = minimise(
            compute_gradients, (len(vocabulary), 1), _L1 * penalty_factors, steps=200
        )
        is_nonzero = weights[:, 0] != 0
        return cls(vocabulary[is_nonzero], weights[is_nonzero], bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_rows`` texts and ``max_bytes`` are sampled, balanced across both classes, and reweighted to the
    true class proportions. Null labels and empty texts are ignored. Without any toxic examples, nothing is predicted
    toxic. ``fairness`` is the weight of the counterfactual penalty; 0 disables it.
    """
    sample = sample_texts(
        docs,
        labels.select("doc_id", F.col("toxic").cast("boolean")),
        max_rows,
        max_bytes,
    )
    texts = sample["text"].combine_chunks()
    sample_labels = pc.cast(sample["label"], pa.int64()).to_numpy()
    sample_weights = (
        sample["label_rows"].to_numpy()
        / np.bincount(sample_labels, minlength=2)[sample_labels]
    )
    sample_weights *= len(sample_labels) / max(sample_weights.sum(), 1)
    pairs = counterfactual_pairs(texts.to_pylist(), identity_terms) if fairness else []
    return ToxicityModel.fit(texts, sample_labels, sample_weights, pairs, fairness)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, 1 if ``score >= 0.5`` and 0 otherwise.

    Only the text column is used. Texts with no known n-grams, including empty and null texts, get the model's base rate.
    """
    scored = with_arrow_columns(
        docs, lambda texts: [model.scores(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
