"""Byte-level deduplication across documents using a depth-limited radix sort of all suffixes.

Suffixes are sorted on their first ``length`` bytes only, most significant digit first, and are dropped as soon as
their prefix is unique. The groups that remain at full depth are exactly the duplicate windows.

The leading digit, which Spark partitions the suffixes by, is the window's anchor: the minimum hash of its short
substrings (a minimizer; Roberts et al. 2004). Identical windows share an anchor, as do long runs of adjacent
windows, which are shuffled as one excerpt. This keeps the shuffle under four times the text size rather than
``length`` times. All later digits are the raw bytes, so hash collisions cannot affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linegauge.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    chunk_slices,
    duplicate_run_mask,
    splitmix64,
    sizes_to_row_indices,
    concat_ranges,
    run_starts,
    substrings,
)
from linegauge.llm.excerpts import (
    EXCERPT_DTYPE,
    SPANS_TYPE,
    ExcerptPacker,
    Spans,
    UnitBatch,
    is_later_occurrence,
    maximal_spans,
    find_duplicate_spans,
    to_span_array,
    with_spans_removed,
    remove_ranges,
)
from linegauge.llm.frames import (
    select_texts_with_id,
    checkpoint_and_clean_shuffles,
    split_batches,
)
from linegauge.llm.parcels import PACKED_BLOCK_SCHEMA, make_records, plan_buckets

ANCHOR_BYTES = 16
_BATCH_BYTES = 4 << 20
# Number of suffixes processed at a time, chosen so that their arrays fit in the CPU cache.
_SUFFIX_BATCH_SIZE = 1 << 16


def _sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view that reads the eight bytes starting at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash over the ``ANCHOR_BYTES``-byte substrings of each ``length``-byte window."""
    half_hashes = splitmix64(_sliding_uint64_view(data, "<"))
    minimizers = half_hashes[:-8] * 3 + half_hashes[8:]
    covered = ANCHOR_BYTES
    while covered < length:
        step = min(covered - ANCHOR_BYTES + 1, length - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    return minimizers


def _split_excerpts(texts: pa.Array, length: int) -> np.ndarray:
    """Split each text into excerpts of consecutive windows that share an anchor."""
    data, bounds = bytes_and_offsets(texts)
    excerpt_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _SUFFIX_BATCH_SIZE):
        minimizers = _compute_minimizers(
            data[start : start + _SUFFIX_BATCH_SIZE + length - 1], length
        )
        is_run_start = run_starts(minimizers)
        is_run_start[
            bounds[(bounds >= start) & (bounds < start + len(minimizers))] - start
        ] = True
        positions = np.flatnonzero(is_run_start)
        excerpt_starts.append(start + positions)
        anchors.append(minimizers[positions])
    excerpt_starts = np.concatenate(excerpt_starts)
    anchors = np.concatenate(anchors)
    text_indices = np.searchsorted(bounds, excerpt_starts, "right") - 1
    sizes = np.minimum(
        np.diff(excerpt_starts, append=len(data)) + length - 1,
        bounds[text_indices + 1] - excerpt_starts,
    )
    return make_records(
        EXCERPT_DTYPE,
        len(excerpt_starts),
        anchor=anchors,
        text=text_indices,
        first=excerpt_starts,
        units=sizes,
    )[sizes >= length]


def find_tied_suffixes(
    data: np.ndarray, positions: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple:
    """Radix-sort the suffixes at ``positions`` within each group on their first ``depth`` bytes.

    Returns the indices of the suffixes that are still tied, in sort order, and their ascending group IDs.
    ``data`` must extend eight bytes past the last window.
    """
    digits = _sliding_uint64_view(data, ">")
    suffixes = np.arange(len(positions))
    sorted_bytes = 0
    while sorted_bytes < depth and len(suffixes):
        # Each digit uses as many bytes as fit in the sort key alongside the group ID.
        width = min((63 - int(group_ids.max()).bit_length()) // 8, depth - sorted_bytes)
        keys = (group_ids << 8 * width) | (
            digits[positions[suffixes] + sorted_bytes] >> 64 - 8 * width
        ).view(np.int64)
        order = np.argsort(keys, kind="stable")
        is_run_start = run_starts(keys[order])
        is_tied = duplicate_run_mask(is_run_start)
        suffixes = suffixes[order[is_tied]]
        group_ids = np.cumsum(is_run_start[is_tied])
        sorted_bytes = sorted_bytes + width
    return suffixes, group_ids


def _find_bucket_duplicates(
    excerpts: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Spans]:
    """Yield the spans of the bucket's windows that also occur in a document with a smaller ``doc_id``."""
    order = np.argsort(excerpts["anchor"])
    is_run_start = run_starts(excerpts["anchor"][order])
    is_tied = duplicate_run_mask(is_run_start)
    order = order[is_tied]
    is_run_start = is_run_start[is_tied]
    window_counts = np.diff(offsets)[order] - length + 1
    anchor_bounds = np.append(np.flatnonzero(is_run_start), len(order))
    for anchor_slice in chunk_slices(
        np.add.reduceat(window_counts, anchor_bounds[:-1]), _SUFFIX_BATCH_SIZE
    ):
        rows = slice(
            anchor_bounds[anchor_slice.start], anchor_bounds[anchor_slice.stop]
        )
        chunk = excerpts[order[rows]]
        chunk_offsets = offsets[order[rows]]
        excerpt_indices = sizes_to_row_indices(window_counts[rows])
        positions = concat_ranges(chunk_offsets, window_counts[rows])
        suffixes, group_ids = find_tied_suffixes(
            data, positions, np.cumsum(is_run_start[rows])[excerpt_indices], length
        )
        duplicates = np.sort(
            suffixes[
                is_later_occurrence(
                    group_ids, chunk["doc_id"][excerpt_indices[suffixes]]
                )
            ]
        )
        is_span_start = run_starts(positions[duplicates] - np.arange(len(duplicates)))
        first_windows = duplicates[is_span_start]
        last_windows = duplicates[np.roll(is_span_start, -1)]
        offset_deltas = (chunk["start"] - chunk_offsets)[excerpt_indices[first_windows]]
        yield chunk["doc_id"][excerpt_indices[first_windows]], positions[
            first_windows
        ] + offset_deltas, positions[last_windows] + offset_deltas + length


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    data, offsets = bytes_and_offsets(texts)
    rows, starts, ends = removed_spans = maximal_spans(spans, np.diff(offsets))
    kept_bytes, kept_offsets = remove_ranges(
        data, offsets, offsets[rows] + starts, offsets[rows] + ends
    )
    n_removed = np.diff(offsets) - np.diff(kept_offsets)
    return [
        np.diff(offsets),
        n_removed,
        to_span_array(removed_spans, len(texts)),
        to_binary_array(kept_bytes, kept_offsets),
    ]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, sweeps: int = 2
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (byte offsets, end exclusive) and ``kept_bytes``,
    which is binary because a span boundary may split a character. Windows are matched against the original input
    and never cross documents. Duplicates within one document are kept, and texts shorter than ``length`` are unchanged.

    Rows with a null ``doc_id`` are excluded from matching and keep all their bytes. Rows that share a ``doc_id``
    are not deduplicated against each other, and spans found in any of them are removed from all of them.

    The anchors are processed in ``sweeps`` sequential passes, which does not affect the result. Each pass rereads
    the corpus, and only its share of the shuffle, about twice the text size in total, is on disk at a time.
    """
    if length < ANCHOR_BYTES or sweeps < 1:
        raise ValueError(
            f"length must be at least {ANCHOR_BYTES}, and sweeps at least 1"
        )
    texts = select_texts_with_id(docs)
    buckets = plan_buckets(
        texts,
        lambda batch: _split_excerpts(batch, length)["anchor"],
        (length - ANCHOR_BYTES + 2) / 2,
    )

    def emit_excerpts(
        batches: Iterator[pa.RecordBatch], sweep: int
    ) -> Iterator[pa.RecordBatch]:
        packer = ExcerptPacker(buckets, length, within_documents=False)
        for batch in split_batches(batches, _BATCH_BYTES):
            data, bounds = bytes_and_offsets(batch["text"])
            unit_batch = UnitBatch(
                batch["doc_id"].to_numpy(), bounds, partial(substrings, data)
            )
            excerpts = _split_excerpts(batch["text"], length)
            yield from packer.parcels(
                unit_batch, excerpts[excerpts["anchor"] % sweeps == sweep]
            )

    def find_sweep_spans(sweep: int) -> DataFrame:
        packed_excerpts = texts.mapInArrow(
            partial(emit_excerpts, sweep=sweep), PACKED_BLOCK_SCHEMA
        )
        return checkpoint_and_clean_shuffles(
            find_duplicate_spans(
                packed_excerpts, partial(_find_bucket_duplicates, length=length)
            )
        )

    spans = reduce(DataFrame.union, map(find_sweep_spans, range(sweeps)))
    return with_spans_removed(
        docs,
        spans,
        _remove_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
