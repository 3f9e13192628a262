"""Vectorised word tokenisation of text batches, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linegauge.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    hash_strings,
    splitmix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    substrings,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
ASCII_NON_LETTER = ASCII_NON_ALPHANUMERIC + string.digits.encode()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively. In ``data`` each word is followed by one space."""

    data: np.ndarray
    offsets: np.ndarray
    # Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        word_ids, vocabulary = self.numbered()
        return hash_strings(vocabulary)[word_ids]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return sizes_to_row_indices(window_counts), concat_ranges(
            self.bounds[:-1], window_counts
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each ``[start, end)`` range as one byte string."""
        return substrings(self.data, self.offsets[starts], self.offsets[ends])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on runs of the ASCII characters in ``separators``, which must include the space."""
    data, text_offsets = bytes_and_offsets(texts)
    data = np.insert(data, text_offsets[1:], ord(" "))
    is_word_byte = bytes(byte not in separators for byte in range(256))
    keep_mask = np.frombuffer(bytearray(data).translate(is_word_byte), bool)
    word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts = word_boundaries[0::2]
    ends = word_boundaries[1::2]
    data[ends], keep_mask[ends] = ord(" "), True
    bounds = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return Words(data[keep_mask], sizes_to_offsets(ends - starts + 1), bounds)


def plain_words(texts: pa.Array, separators: bytes = ASCII_NON_ALPHANUMERIC) -> Words:
    """Split texts in any script into lower-cased words, dropping punctuation and symbols."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]+", " ")
    return split_words(pc.utf8_lower(cleaned_texts), separators)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash of the ``width`` hashes starting at each position, zero-padded past the end."""
    combined = np.zeros(len(hashes), np.uint64)
    for shift, factor in enumerate(
        splitmix64(np.arange(1, min(width, len(hashes)) + 1)) | 1
    ):
        combined[: len(hashes) - shift] += hashes[shift:] * factor
    return splitmix64(combined)


def ngram_hashes(
    words: Words, widths: tuple[int, ...], stem_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word n-gram of the given widths and of every stem.

    Only words longer than ``stem_length`` have a stem, which is their prefix of that length.
    """
    word_ids, vocabulary = words.numbered()
    hashes = hash_strings(vocabulary)[word_ids]
    vocabulary_strings = vocabulary.view(pa.large_string())
    stem_hashes = hash_strings(
        pc.utf8_slice_codeunits(vocabulary_strings, 0, stem_length).view(
            pa.large_binary()
        )
    )
    has_stem = (pc.utf8_length(vocabulary_strings).to_numpy() > stem_length)[word_ids]
    text_indices = [sizes_to_row_indices(words.counts)[has_stem]]
    feature_hashes = [stem_hashes[word_ids[has_stem]]]
    for width in widths:
        window_text_indices, starts = words.windows(width)
        text_indices.append(window_text_indices)
        feature_hashes.append(rolling_hashes(hashes, width)[starts])
    return np.concatenate(text_indices), np.concatenate(feature_hashes)
