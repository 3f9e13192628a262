"""Removing repeated passages of words, found from fixed-block anchors.

Every text is cut into non-overlapping reference blocks of half a window, so the first occurrence of any window
holds a whole block. The work has three steps:

1. The blocks are indexed by hash, and the index is probed with the block-sized run at every word of every text.
2. Each hit is sent to its block with the words on either side, and extended there word by word. Those that reach
   the length of a window together with an earlier place are repeats. Words are compared, not hashes.
3. A document's overlapping extensions unite into its maximal repeated passages, which are cut out.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import (
    to_binary_array,
    factorize,
    find_sorted,
    sizes_to_row_indices,
    concat_ranges,
)
from linegauge.llm.excerpts import (
    EXCERPT_DTYPE,
    SPANS_TYPE,
    ExcerptPacker,
    Spans,
    UnitBatch,
    is_later_occurrence,
    corpus_ranks,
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
    text_or_empty,
)
from linegauge.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    BucketPartitioner,
    group_by_bucket,
    make_records,
    pack_records,
    plan_buckets,
    unpack_records,
)
from linegauge.llm.words import rolling_hashes, split_words

_PROBE_DTYPE = np.dtype(
    [("hash", "u4"), ("doc_id", "i8"), ("start", "i4"), ("is_hit", "?")]
)
# Approximate bytes of text per hit, used to decide whether a block has too many hits for one bucket.
_BYTES_PER_HIT = 64


def _hash_word_ngrams(
    texts: pa.Array, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start offset of every n-gram of ``block`` words."""
    words = split_words(texts)
    text_indices, positions = words.windows(block)
    return (
        rolling_hashes(words.hashes(), block)[positions],
        text_indices,
        positions - words.bounds[text_indices],
    )


def _emit_probes(
    batches: Iterator[pa.RecordBatch], buckets: BucketPartitioner, block: int
) -> Iterator[pa.RecordBatch]:
    """Emit one probe per n-gram, bucketed by hash.

    Hot keys are bucketed by ``doc_id`` instead and always marked as hits, which can add work but not change results.
    """
    for batch in split_batches(batches):
        hashes, text_indices, starts = _hash_word_ngrams(batch["text"], block)
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        is_hot = buckets.is_hot(hashes)
        probes = make_records(
            _PROBE_DTYPE,
            len(hashes),
            hash=hashes >> 32,
            doc_id=doc_ids,
            start=starts,
            is_hit=is_hot,
        )
        yield pack_records(
            buckets.of(np.where(is_hot, doc_ids.view(np.uint64), hashes)), probes
        )


def _find_hits(texts: DataFrame, buckets: BucketPartitioner, block: int) -> DataFrame:
    """Return, per ``doc_id``, the start offsets of n-grams that match a reference block and of the matched blocks."""

    def probe_bucket(bucket: pa.Table) -> pa.Table:
        probes, _ = unpack_records(bucket, _PROBE_DTYPE)
        index = np.sort(probes["hash"][probes["start"] % block == 0])
        entries = find_sorted(index, np.ascontiguousarray(probes["hash"])) + 1
        # Every block matches itself, so a hit requires at least two matches.
        hits = probes[
            probes["is_hit"] | ((entries > 0) & (np.bincount(entries)[entries] > 1))
        ]
        return pa.table(
            {"doc_id": hits["doc_id"].copy(), "start": hits["start"].copy()}
        )

    packed_probes = texts.mapInArrow(
        partial(_emit_probes, buckets=buckets, block=block), PACKED_BLOCK_SCHEMA
    )
    hits = group_by_bucket(packed_probes).applyInArrow(
        probe_bucket, "doc_id long, start int"
    )
    return hits.groupBy("doc_id").agg(F.collect_list("start").alias("hits"))


def _emit_hits(
    batches: Iterator[pa.RecordBatch],
    buckets: BucketPartitioner,
    window: int,
    block: int,
) -> Iterator[pa.RecordBatch]:
    """Emit each hit as an excerpt that covers every window containing it."""
    packer = ExcerptPacker(buckets, window, within_documents=True)
    for batch in split_batches(batch.drop_null() for batch in batches):
        words = split_words(batch["text"])
        text_indices = batch["hits"].value_parent_indices().to_numpy()
        starts = batch["hits"].flatten().to_numpy()
        is_valid = words.counts[text_indices] >= np.maximum(starts + block, window)
        text_indices = text_indices[is_valid]
        starts = starts[is_valid]
        positions = words.bounds[text_indices] + starts
        left_context = np.minimum(starts, window - block)
        excerpts = make_records(
            EXCERPT_DTYPE,
            len(positions),
            anchor=rolling_hashes(words.hashes(), block)[positions],
            text=text_indices,
            first=positions - left_context,
            units=left_context
            + np.minimum(words.counts[text_indices] - starts, window),
            lead=left_context,
        )
        bytes_per_word = len(words.data) // len(words.offsets) + 1
        yield from packer.parcels(
            UnitBatch(
                batch["doc_id"].to_numpy(), words.bounds, words.phrases, bytes_per_word
            ),
            excerpts,
        )


def _refine_match_groups(
    group_ids: np.ndarray, next_word_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the hits' match group IDs after comparing 0, 1, 2, ... additional words."""
    refinements = [group_ids]
    for word_ids in next_word_ids:
        refinements.append(factorize((refinements[-1] << 32) + word_ids))
    return refinements


def _extend_hits(
    hits: np.ndarray, data: np.ndarray, offsets: np.ndarray, window: int, block: int
) -> Iterator[Spans]:
    """Extend all hits of a block at once by partition refinement, which avoids pairwise comparisons."""
    max_extension = window - block
    words = split_words(to_binary_array(data, offsets))
    aligned = np.full((block + 2 * max_extension, len(hits)), -1, np.int32)
    aligned[
        concat_ranges(max_extension - hits["lead"], words.counts),
        sizes_to_row_indices(words.counts),
    ] = words.numbered()[0]
    block_groups = _refine_match_groups(
        np.zeros(len(hits), np.int64), aligned[max_extension:window]
    )[-1]
    left_groups = _refine_match_groups(block_groups, aligned[:max_extension][::-1])
    right_groups = _refine_match_groups(block_groups, aligned[window:])

    starts = hits["start"] + hits["lead"]
    ranks = corpus_ranks(hits["doc_id"], starts)
    for left in range(max_extension + 1):
        candidates = np.flatnonzero(
            (hits["lead"] >= left) & (hits["units"] - hits["lead"] >= window - left)
        )
        group_ids = factorize(
            (left_groups[left][candidates] << 32)
            + right_groups[max_extension - left][candidates]
        )
        duplicates = candidates[is_later_occurrence(group_ids, ranks[candidates])]
        yield hits["doc_id"][duplicates], starts[duplicates] - left, starts[
            duplicates
        ] - left + window


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list:
    words = split_words(texts)
    rows, starts, ends = removed_spans = maximal_spans(spans, words.counts)
    byte_starts = words.offsets[words.bounds[rows] + starts]
    byte_ends = words.offsets[words.bounds[rows] + ends]
    kept_texts = to_binary_array(
        *remove_ranges(words.data, words.offsets[words.bounds], byte_starts, byte_ends)
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    return [
        words.counts,
        n_removed,
        to_span_array(removed_spans, len(texts)),
        pc.ascii_rtrim(kept_texts.view(pa.large_string()), " "),
    ]


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every ``window``-word sequence that also starts earlier in the document or in a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, the maximal
    ``removed_spans`` (word offsets, end exclusive) and ``kept_text``, the remaining words joined by single spaces.
    Windows are matched against the original input and may overlap their earlier occurrence. Texts shorter than
    one window keep all their words.

    Rows with a null ``doc_id`` are excluded from matching and keep all their words. Rows that share a ``doc_id``
    are treated as one document: spans found in any of them are removed from all of them.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    block = (window + 1) // 2
    texts = select_texts_with_id(docs)
    buckets = plan_buckets(
        texts, lambda batch: _hash_word_ngrams(batch, block)[0], _BYTES_PER_HIT
    )
    # Use an outer join, like the final join, so that both can reuse one shuffle of the texts.
    texts_with_hits = docs.select("doc_id", "text").join(
        checkpoint_and_clean_shuffles(_find_hits(texts, buckets, block)),
        "doc_id",
        "left",
    )
    texts_with_hits = texts_with_hits.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), "hits"
    )
    packed_excerpts = texts_with_hits.mapInArrow(
        partial(_emit_hits, buckets=buckets, window=window, block=block),
        PACKED_BLOCK_SCHEMA,
    )
    spans = find_duplicate_spans(
        packed_excerpts, partial(_extend_hits, window=window, block=block)
    )
    return with_spans_removed(
        docs,
        spans,
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
    )
