"""Shuffle candidate duplicate text windows into the same bucket and remove duplicate spans from their texts.

A window is a fixed number of units (bytes or words). Adjacent windows that share an anchor, a short substring common
to all of them, are shuffled together as one excerpt so that their overlapping units are sent only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import (
    bytes_and_offsets,
    chunk_slices,
    factorize,
    hash_strings,
    to_list_array,
    merge_spans,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from linegauge.llm.frames import text_or_empty, with_arrow_columns
from linegauge.llm.parcels import (
    BucketPartitioner,
    group_by_bucket,
    make_records,
    pack_records,
    unpack_records,
)
from linegauge.sources.scratch import generate_unique_name

SPANS_TYPE = "array<struct<start: int, end: int>>"
_CHUNK_BYTES = 16 << 20
_MAX_CACHED_WINDOWS = 100_000

# An excerpt within a batch: ``first`` is its unit offset in the batch, ``lead`` the number of units before the anchor.
EXCERPT_DTYPE = np.dtype(
    [("anchor", "u8"), ("text", "i4"), ("first", "i8"), ("units", "i4"), ("lead", "i4")]
)
# An excerpt serialized for the shuffle. A record with no payload bytes marks a span already known to be a duplicate.
_SHUFFLE_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("units", "i4"),
        ("lead", "i4"),
        ("bytes", "i4"),
    ]
)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def corpus_ranks(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the dense rank of each position, ordered by document id and then start offset."""
    order = np.lexsort((starts, doc_ids))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_starts(doc_ids[order]) | run_starts(starts[order]))
    return ranks


def is_later_occurrence(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose rank is greater than the minimum rank in their group."""
    min_ranks = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


@dataclass(frozen=True)
class UnitBatch:
    """A batch of texts flattened into one unit sequence, with text offsets, a range reader and typical unit size."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    read: Callable[[np.ndarray, np.ndarray], pa.Array]
    usual_bytes: int = 1

    def records(self, excerpts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the shuffle records and payload bytes for the excerpts."""
        contents = self.read(excerpts["first"], excerpts["first"] + excerpts["units"])
        records = make_records(
            _SHUFFLE_RECORD_DTYPE,
            len(excerpts),
            anchor=splitmix64(excerpts["anchor"]) >> 32,
            doc_id=self.doc_ids[excerpts["text"]],
            start=excerpts["first"] - self.bounds[excerpts["text"]],
            units=excerpts["units"],
            lead=excerpts["lead"],
            bytes=np.diff(bytes_and_offsets(contents)[1]),
        )
        return records, contents


@dataclass(frozen=True)
class ExcerptPacker:
    """Packs one task's excerpts for the shuffle while avoiding bucket skew.

    Identical excerpts in a batch are deduplicated map-side: only the first is sent with its content, since the rest
    are known duplicates. An excerpt with a hot anchor is split into single windows, each bucketed by a hash of its
    full content. A window's content is not sent if the task's cache shows that an earlier copy already was.
    """

    buckets: BucketPartitioner
    window: int
    # Whether an earlier occurrence in the same document makes a window a duplicate.
    within_documents: bool
    _earliest: dict[bytes, tuple[int, int]] = field(default_factory=dict)

    def parcels(
        self, batch: UnitBatch, excerpts: np.ndarray, by_content: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Yield packed shuffle records for ``excerpts``, an array of ``EXCERPT_DTYPE``."""
        for row_slice in chunk_slices(
            excerpts["units"], _CHUNK_BYTES // batch.usual_bytes
        ):
            chunk = excerpts[row_slice]
            records, contents = batch.records(chunk)
            ranks = (
                corpus_ranks(records["doc_id"], records["start"])
                if self.within_documents
                else records["doc_id"].copy()
            )
            is_duplicate = is_later_occurrence(factorize(contents), ranks)
            if by_content:
                is_duplicate[~is_duplicate] = self._follow_sent_copies(
                    records[~is_duplicate], contents.filter(~is_duplicate)
                )
            yield self._known_repeats(records[is_duplicate])

            is_hot = (
                np.zeros(len(chunk), bool)
                if by_content
                else self.buckets.is_hot(chunk["anchor"])
            )
            send_mask = ~is_duplicate & ~is_hot
            contents = contents.filter(send_mask)
            keys = hash_strings(contents) if by_content else chunk["anchor"][send_mask]
            yield pack_records(self.buckets.of(keys), records[send_mask], contents)
            yield from self.parcels(
                batch,
                self._single_windows(chunk[is_hot & ~is_duplicate]),
                by_content=True,
            )

    def _follow_sent_copies(
        self, records: np.ndarray, contents: pa.Array
    ) -> list[bool]:
        """Flag windows that occur after a copy this task has already sent, tracked in a bounded LRU cache."""
        positions = zip(
            records["doc_id"].tolist(),
            (records["start"] * self.within_documents).tolist(),
        )
        is_duplicate = []
        for content, position in zip(
            contents.to_numpy(zero_copy_only=False), positions
        ):
            earliest = self._earliest[content] = min(
                self._earliest.pop(content, position), position
            )
            is_duplicate.append(earliest < position)
        for content in list(self._earliest)[:-_MAX_CACHED_WINDOWS]:
            del self._earliest[content]
        return is_duplicate

    def _known_repeats(self, records: np.ndarray) -> pa.RecordBatch:
        doc_ids, starts, ends = merge_spans(
            records["doc_id"], records["start"], records["start"] + records["units"]
        )
        spans = make_records(
            _SHUFFLE_RECORD_DTYPE,
            len(doc_ids),
            doc_id=doc_ids,
            start=starts,
            units=ends - starts,
        )
        return pack_records(self.buckets.of(doc_ids), spans)

    def _single_windows(self, excerpts: np.ndarray) -> np.ndarray:
        counts = excerpts["units"] - self.window + 1
        windows = np.repeat(excerpts, counts)
        offsets = concat_ranges(np.zeros_like(counts), counts)
        windows["first"] += offsets
        windows["lead"] -= offsets
        windows["units"] = self.window
        return windows


def find_duplicate_spans(
    packed_df: DataFrame,
    find_spans: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[Spans]],
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of each duplicate span of units. Spans may overlap.

    ``find_spans`` takes a bucket's excerpts, payload bytes and byte offsets, and yields document ids, starts and ends.
    """

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        records, data = unpack_records(bucket, _SHUFFLE_RECORD_DTYPE)
        duplicates = records[records["bytes"] == 0]
        excerpts = records[records["bytes"] > 0]
        spans = [
            (
                duplicates["doc_id"],
                duplicates["start"],
                duplicates["start"] + duplicates["units"],
            )
        ]
        spans += find_spans(excerpts, data, sizes_to_offsets(excerpts["bytes"]))
        doc_ids, starts, ends = merge_spans(*map(np.concatenate, zip(*spans)))
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
        )

    return group_by_bucket(packed_df).applyInArrow(
        find_bucket_spans, "doc_id long, start int, end int"
    )


def with_spans_removed(
    docs: DataFrame, spans_df: DataFrame, remove_spans: Callable, schema: str
) -> DataFrame:
    """Add the columns that ``remove_spans`` computes from each text and its spans from :func:`find_duplicate_spans`."""
    spans_col = generate_unique_name("spans")
    grouped_df = spans_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    return with_arrow_columns(
        docs.join(grouped_df, "doc_id", "left"),
        remove_spans,
        schema,
        [text_or_empty(), F.col(spans_col)],
    ).drop(spans_col)


def maximal_spans(spans: pa.Array, lengths: np.ndarray) -> Spans:
    """Clip each row's spans to its text length and merge them, returning row indices, starts and ends."""
    row_indices = spans.value_parent_indices().to_numpy()
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_numpy()
    ends = np.minimum(flat_spans.field("end").to_numpy(), lengths[row_indices])
    is_nonempty = starts < ends
    return merge_spans(row_indices[is_nonempty], starts[is_nonempty], ends[is_nonempty])


def to_span_array(spans: Spans, n_rows: int) -> pa.Array:
    """Convert spans, which must be sorted by row, to an Arrow array of ``SPANS_TYPE``."""
    row_indices, starts, ends = spans
    structs = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(structs, row_indices, n_rows)


def remove_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Remove ranges of ``data`` from a ragged array. The ranges must be sorted, disjoint and each within one row."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return (
        data[keep_mask],
        offsets
        - sizes_to_offsets(ends - starts)[np.searchsorted(ends, offsets, "right")],
    )
