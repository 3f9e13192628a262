"""Shingling, MinHash signatures and pairwise comparison of a bounded group of documents within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linegauge.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    chunk_slices,
    factorize,
    hash_strings,
    splitmix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from linegauge.llm.words import Words, rolling_hashes, split_words

# Maximum probability that a pair exactly at the threshold shares no LSH band. Bands are as long as this allows.
FALSE_NEGATIVE_RATE = 1e-5
# Signature agreement may fall this many standard deviations below the threshold before a pair is pruned.
_SIGNATURE_SLACK = 5.5
_SHINGLE_BATCH_SIZE = 1 << 16


def _deduplicate_within_rows(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each ragged row in place and return the deduplicated values with their row offsets."""
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = run_starts(values) | run_starts(sizes_to_row_indices(sizes))
    return values[keep_mask], sizes_to_offsets(keep_mask)[offsets]


@dataclass(frozen=True)
class MinHash:
    """Estimate Jaccard similarity over shingles of ``shingle_words`` words, using ``hashes`` hash functions.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words produces
    one shingle, and a text without words produces the empty set.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.hashes) < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and hashes be positive"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match despite floating-point error."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def band_rows(self) -> int:
        """The number of MinHash values per LSH band."""
        lengths = range(1, self.hashes + 1)
        return max(
            (
                r
                for r in lengths
                if (1 - self.threshold**r) ** (self.hashes // r) <= FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, each shingle's start and end word indices, and each text's shingle count."""
        words = split_words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        return words, starts, starts + np.repeat(widths, counts), counts

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each universal hash function ``(a * x + b) mod 2 ** 32`` with odd ``a``."""
        multipliers, increments = (
            (splitmix64(np.arange(1, 2 * self.hashes + 1)) >> 32)
            .astype(np.uint32)
            .reshape(2, -1)
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((self.hashes, len(offsets) - 1), np.uint32)
        for batch in chunk_slices(np.diff(offsets)[nonempty_rows], _SHINGLE_BATCH_SIZE):
            rows = nonempty_rows[batch]
            starts = offsets[rows] - offsets[rows[0]]
            values = (shingles[offsets[rows[0]] : offsets[rows[-1] + 1]] >> 32).astype(
                np.uint32
            )
            minima[:, rows] = [
                np.minimum.reduceat(values * a + b, starts)
                for a, b in zip(multipliers | 1, increments)
            ]
        return np.ascontiguousarray(minima.T)

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, starts, ends, counts = self._shingles(texts)
        hashes = rolling_hashes(words.hashes(), self.shingle_words)[starts]
        is_short = ends - starts < self.shingle_words
        hashes[is_short] = hash_strings(words.phrases(starts[is_short], ends[is_short]))
        return _deduplicate_within_rows(hashes, counts)

    def shingle_hashes(self, texts: pa.Array) -> list:
        """Return the 64-bit hashes of each text's distinct shingles."""
        shingles, offsets = self._hashed_sets(texts)
        return [pa.LargeListArray.from_arrays(offsets, shingles.view(np.int64))]

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle set size, 128-bit set digest, signature (one byte per hash) and band hashes."""
        shingles, offsets = self._hashed_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

        minima = self._minima(shingles, offsets)
        band_rows = self.band_rows
        bands = np.tile(
            splitmix64(np.arange(self.hashes // band_rows)), (len(texts), 1)
        )
        for row in range(band_rows):
            bands = splitmix64(
                bands + minima[:, row : bands.shape[1] * band_rows : band_rows]
            )
        row_bounds = np.arange(len(texts) + 1)
        signatures = to_binary_array(
            splitmix64(minima).astype(np.uint8).ravel(), row_bounds * self.hashes
        )
        band_lists = pa.LargeListArray.from_arrays(
            row_bounds * bands.shape[1], bands.view(np.int64).ravel()
        )
        return [np.diff(offsets), digests, signatures, band_lists]

    def links(
        self, group: pa.RecordBatch, n_probes: int, candidate_start: int
    ) -> Iterator[tuple[int, int]]:
        """Yield matching pairs between the first ``n_probes`` rows and later rows from ``candidate_start`` onwards.

        A pair must share a band, have enough signature agreement, and meet the threshold on exact Jaccard similarity.
        Rows already connected by their ``component`` or an earlier edge are skipped, so the edges form a forest.
        """
        words, starts, ends, counts = self._shingles(group["text"])
        shingles, offsets = _deduplicate_within_rows(
            factorize(words.phrases(starts, ends)), counts
        )
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(starts), bool)
        bands = group["bands"].flatten().to_numpy().reshape(len(group), -1)
        signatures = bytes_and_offsets(group["signature"])[0].reshape(len(group), -1)
        components, (numerator, denominator) = (
            factorize(group["component"]),
            self.ratio.as_integer_ratio(),
        )
        stddev = math.sqrt(self.hashes * self.threshold * (1 - self.threshold))
        min_agreement = self.hashes * self.threshold - _SIGNATURE_SLACK * stddev - 1

        for row in range(n_probes):
            start = max(row + 1, candidate_start)
            candidates = start + np.flatnonzero(components[start:] != components[row])
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
            ]
            if not len(candidates):
                continue
            probe_shingles = shingles[offsets[row] : offsets[row + 1]]
            in_probe[probe_shingles] = True
            overlap = row_sums(
                in_probe[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                sizes_to_offsets(sizes[candidates]),
            )
            in_probe[probe_shingles] = False
            matches = candidates[
                denominator * overlap
                >= numerator * (sizes[row] + sizes[candidates] - overlap)
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            yield from ((row, other) for other in matches[first_indices])
