"""Logistic regression on sparse word n-gram features, and probability calibration."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linegauge.llm.arrays import chunk_slices, row_sums, run_starts
from linegauge.llm.frames import BATCH_BYTES
from linegauge.llm.words import ngram_hashes, plain_words

NGRAM_WIDTHS = (1, 2)
# Each word's prefix is added as an extra n-gram so that inflected forms share a weight in any language.
STEM_LENGTH = 5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row. Duplicate entries are summed."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the dense matrix ``weights``, which has one row per column of this matrix."""
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        return row_sums(weights[self.columns] * self.values[:, None], offsets)

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transpose by the dense matrix ``errors``, which has one row per row of this matrix."""
        sums = [
            np.bincount(self.columns, self.values * column[self.rows], self.shape[1])
            for column in errors.T
        ]
        return np.column_stack(sums)


def _iter_ngram_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-gram row indices, n-gram hashes and per-text word counts for each batch of texts."""
    for batch in chunk_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        words = plain_words(texts[batch])
        rows, ngrams = ngram_hashes(words, NGRAM_WIDTHS, STEM_LENGTH)
        yield rows + batch.start, ngrams, words.counts


def frequent_ngrams(texts: pa.Array, min_doc_freq: int) -> np.ndarray:
    """Return the sorted hashes of word n-grams that occur in at least ``min_doc_freq`` texts."""
    ngram_batches = [np.zeros(0, np.uint64)]
    for rows, ngrams, _ in _iter_ngram_batches(texts):
        order = np.argsort(ngrams, kind="stable")
        ngram_batches.append(
            ngrams[order[run_starts(ngrams[order]) | run_starts(rows[order])]]
        )
    ngrams, doc_freqs = np.unique(np.concatenate(ngram_batches), return_counts=True)
    return ngrams[doc_freqs >= min_doc_freq]


def ngram_features(
    texts: pa.Array,
    vocabulary: np.ndarray,
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> SparseRows:
    """Build n-gram features over ``vocabulary``: binary by default, or ``weight_fn(ngram_count, word_count)``."""
    value_set = pa.array(vocabulary)
    cells = [np.zeros(0, np.int64)]
    lengths = [np.zeros(0, np.int64)]
    for rows, ngrams, word_counts in _iter_ngram_batches(texts):
        columns = pc.index_in(ngrams, value_set=value_set).fill_null(-1).to_numpy()
        cells.append((rows[columns >= 0] << 32) + columns[columns >= 0])
        lengths.append(word_counts)
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows, columns = np.divmod(cells, 1 << 32)
    values = (
        weight_fn(counts, np.concatenate(lengths)[rows])
        if weight_fn
        else np.ones(len(rows))
    )
    return SparseRows((len(texts), len(vocabulary)), rows, columns, values)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimise(
    gradient_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    shape: tuple[int, int],
    l1: np.ndarray | float,
    steps: int,
    rate: float = 0.2,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and biases that minimise a smooth loss, given by ``gradient_fn``, plus an L1 penalty on the weights.

    Each Adam step (Kingma and Ba 2015) is followed by soft thresholding, which sets uninformative weights to exactly 0.
    """
    params, first_moment, second_moment = np.zeros((3, shape[0] + 1, shape[1]))
    penalties = np.vstack([np.broadcast_to(l1, shape), np.zeros(shape[1])])
    for step in range(1, steps + 1):
        gradient = np.vstack(gradient_fn(params[:-1], params[-1]))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        params -= step_size * first_moment / (1 - 0.9**step)
        params = np.sign(params) * np.maximum(np.abs(params) - step_size * penalties, 0)
    return params[:-1], params[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for held-out ``logits`` (Guo et al. 2017), or 1 if there are none.

    Targets are smoothed as in Platt scaling, so that perfect predictions don't drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    n_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes

    def cross_entropy(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(0.1, 10, 81), key=cross_entropy))
