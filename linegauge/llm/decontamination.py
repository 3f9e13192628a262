"""Detect benchmark contamination in training documents using suffix arrays built over the corpus.

Each task builds a word-level suffix array for a shard of documents and binary-searches it for every suffix of every
benchmark item, extending the match by one word per step. The range remaining at the window length holds all
occurrences of that window, and the last non-empty range locates the longest verbatim match. The search never
shuffles the corpus; the benchmark is sent to the tasks in size-limited blocks instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.llm.arrays import (
    duplicate_run_mask,
    to_list_array,
    merge_spans,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    run_starts,
)
from linegauge.llm.excerpts import SPANS_TYPE, Spans, maximal_spans, to_span_array
from linegauge.llm.frames import (
    columns_except,
    select_texts_with_id,
    split_batches,
    text_or_empty,
    with_arrow_columns,
)
from linegauge.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from linegauge.sources.scratch import materialize, generate_unique_name

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
_UNKNOWN_WORD_ID = -1
_MATCH_TYPE = "struct<n_words: int, start: int, item_id: string, item_start: int>"
_HITS_SCHEMA = f"n_words long, hit_spans {SPANS_TYPE}, item_ids array<string>, longest_match {_MATCH_TYPE}"


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``tokens`` by prefix doubling. The last token must be unique."""
    order = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    ranks = tokens.astype(np.int64)
    depth = 1
    while len(tied):
        suffixes = order[tied]
        keys = (ranks[suffixes] << 32) + ranks.take(suffixes + depth, mode="clip")
        key_order = np.argsort(keys)
        is_run_start = run_starts(keys[key_order])
        order[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[duplicate_run_mask(is_run_start)]
        depth = 2 * depth
    return order


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items sorted by id, with words encoded as indices into ``vocabulary``."""

    ids: pa.Array
    words: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def locate(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and word offset at which each suffix starts."""
        item_indices = np.searchsorted(self.bounds, suffixes, "right") - 1
        return item_indices, suffixes - self.bounds[item_indices]


@dataclass(frozen=True)
class _MatchStep:
    """The item suffixes whose first ``depth`` words match, each with its range in the suffix array."""

    depth: int
    suffixes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class _ShardIndex:
    """A suffix array over a shard. Each document ends in a unique sentinel, so matches cannot span documents."""

    def __init__(self, texts: pa.Array):
        words = _tokenize(texts)
        word_ids, self._vocabulary = words.numbered()
        self.word_counts = words.counts
        self._tokens = np.insert(
            word_ids, words.bounds[1:], len(self._vocabulary) + np.arange(len(texts))
        )
        self._bounds = words.bounds + np.arange(len(texts) + 1)
        self._order = suffix_array(self._tokens)
        self._first_entries = sizes_to_offsets(np.bincount(self._tokens))

    def _bisect(
        self, lows: np.ndarray, highs: np.ndarray, depth: int, tokens: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose word at ``depth`` is at least the given token."""
        lows, highs, active = lows.copy(), highs.copy(), np.flatnonzero(lows < highs)
        while len(active):
            mids = (lows[active] + highs[active]) // 2
            is_below = self._tokens[self._order[mids] + depth] < tokens[active]
            lows[active[is_below]], highs[active[~is_below]] = (
                mids[is_below] + 1,
                mids[~is_below],
            )
            active = active[lows[active] < highs[active]]
        return lows

    def search(self, items: _BenchmarkBlock) -> Iterator[_MatchStep]:
        """Search for all item suffixes at once, yielding one step per match length until no matches remain."""
        shard_word_ids = (
            pc.index_in(items.vocabulary, value_set=self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )
        query_tokens = shard_word_ids[items.words]
        item_ends = np.repeat(items.bounds[1:], np.diff(items.bounds))
        suffixes = np.flatnonzero(query_tokens != _UNKNOWN_WORD_ID)
        depth = 1
        lows = self._first_entries[query_tokens[suffixes]]
        highs = self._first_entries[query_tokens[suffixes] + 1]
        while len(suffixes):
            yield _MatchStep(depth, suffixes, lows, highs)
            tokens = np.where(
                suffixes + depth < item_ends[suffixes],
                query_tokens.take(suffixes + depth, mode="clip"),
                _UNKNOWN_WORD_ID,
            )
            lows = self._bisect(lows, highs, depth, tokens)
            highs = self._bisect(lows, highs, depth, tokens + 1)
            has_match = lows < highs
            suffixes = suffixes[has_match]
            lows = lows[has_match]
            highs = highs[has_match]
            depth = depth + 1

    def _split(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_indices = np.searchsorted(self._bounds, positions, "right") - 1
        return doc_indices, positions - self._bounds[doc_indices]

    def locate(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and word offset of each suffix array entry."""
        return self._split(self._order[entries])

    def longest(
        self, items: _BenchmarkBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each item suffix's longest match length, and the document and word offset of its first occurrence."""
        lengths, lows, highs = np.zeros((3, len(items.words)), np.int64)
        for step in self.search(items):
            lengths[step.suffixes], lows[step.suffixes], highs[step.suffixes] = (
                step.depth,
                step.lows,
                step.highs,
            )
        unique_ranges, inverse = np.unique(
            np.column_stack([lows, highs]), axis=0, return_inverse=True
        )
        first_positions = np.minimum.reduceat(
            np.append(self._order, 0), unique_ranges.ravel()
        )[::2]
        return lengths, *self._split(first_positions[inverse])


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) + right), 1 << 32)


class _HitCollector:
    """Accumulates the matches between a shard of documents and a block of benchmark items."""

    def __init__(self, shard: _ShardIndex, items: _BenchmarkBlock, window: int):
        self._shard, self._items = shard, items
        self._windows = np.minimum(np.diff(items.bounds), window)
        empty = np.zeros(0, np.int64)
        self._spans: list[Spans] = [(empty, empty, empty)]
        self._held = [(empty, empty)]
        # The longest match per document: its length, its start offset in the document and the item suffix.
        self._longest = np.zeros((3, len(shard.word_counts)), np.int32)

    def add(self, step: _MatchStep) -> None:
        """Record the step's matches that are at least one window long. Identical n-grams are looked up only once."""
        item_indices = self._items.locate(step.suffixes)[0]
        eligible = np.flatnonzero(self._windows[item_indices] <= step.depth)
        if not len(eligible):
            return
        lows, first_indices, match_ngrams = np.unique(
            step.lows[eligible], return_index=True, return_inverse=True
        )
        sizes = step.highs[eligible[first_indices]] - lows
        ngram_indices, (doc_indices, starts) = sizes_to_row_indices(
            sizes
        ), self._shard.locate(concat_ranges(lows, sizes))
        order = np.lexsort((starts, doc_indices))
        earliest = order[run_starts(doc_indices[order])]
        self._longest[0, doc_indices[earliest]] = step.depth
        self._longest[1:, doc_indices[earliest]] = (
            starts[earliest],
            step.suffixes[eligible[first_indices]][ngram_indices[earliest]],
        )

        is_window = self._windows[item_indices[eligible]] == step.depth
        if is_window.any():
            self._spans.append(merge_spans(doc_indices, starts, starts + step.depth))
            doc_ngrams, matched_docs = _distinct_pairs(ngram_indices, doc_indices)
            item_ngrams, item_indices = _distinct_pairs(
                match_ngrams[is_window], item_indices[eligible[is_window]]
            )
            run_start, run_end = (
                np.searchsorted(doc_ngrams, item_ngrams, side)
                for side in ("left", "right")
            )
            self._held.append(
                (
                    matched_docs[concat_ranges(run_start, run_end - run_start)],
                    np.repeat(item_indices, run_end - run_start),
                )
            )

    def columns(self) -> list:
        """Return the result columns defined by ``_HITS_SCHEMA``."""
        n_rows = len(self._shard.word_counts)
        item_ids = self._items.ids
        spans = merge_spans(*map(np.concatenate, zip(*self._spans)))
        matched_docs, matched_items = _distinct_pairs(
            *map(np.concatenate, zip(*self._held))
        )
        lengths, starts, suffixes = self._longest
        item_indices, item_starts = self._items.locate(suffixes)
        longest = pa.StructArray.from_arrays(
            [
                lengths,
                starts,
                item_ids.take(pa.array(item_indices, mask=lengths == 0)),
                item_starts.astype(np.int32),
            ],
            ["n_words", "start", "item_id", "item_start"],
            mask=pa.array(lengths == 0),
        )
        return [
            self._shard.word_counts,
            to_span_array(spans, n_rows),
            to_list_array(item_ids.take(matched_items), matched_docs, n_rows),
            longest,
        ]


def _scan_shard(texts: pa.Array, items: _BenchmarkBlock, window: int) -> list:
    shard = _ShardIndex(texts)
    collector = _HitCollector(shard, items, window)
    for step in shard.search(items):
        collector.add(step)
    return collector.columns()


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark in one or more blocks, each verified to hold at most ``block_bytes`` or a single item."""
    pending = [
        (
            benchmark.select(
                F.col("item_id").cast("string"), text_or_empty().alias("text")
            ).distinct(),
            0,
        )
    ]
    while pending:
        block_df, level = pending.pop()
        n_items, n_bytes = block_df.agg(
            F.count("*"), F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()
        if n_items > 1 and n_bytes > block_bytes:
            n_buckets = math.ceil(1.25 * n_bytes / block_bytes)
            bucket = F.pmod(
                F.xxhash64(F.lit(level), F.isnull("item_id"), "item_id", "text"),
                F.lit(n_buckets),
            )
            pending += [
                (block_df.filter(bucket == bucket_id), level + 1)
                for bucket_id in range(n_buckets)
            ]
        elif n_items or not level:
            table = block_df.toArrow().sort_by("item_id", null_placement="at_start")
            ids = table["item_id"].combine_chunks()
            words = _tokenize(table["text"].combine_chunks())
            yield _BenchmarkBlock(ids, *words.numbered(), words.bounds)


def _row_key() -> Column:
    return F.md5(F.concat_ws(" ", F.col("doc_id").cast("string"), text_or_empty()))


def _merge_block_hits(
    scanned_df: DataFrame, other_hit_dfs: list[DataFrame]
) -> DataFrame:
    hits_col = generate_unique_name("hits")
    grouped_df = (
        reduce(DataFrame.unionByName, other_hit_dfs)
        .groupBy("key")
        .agg(F.collect_list("hits").alias("hits"))
    )
    joined_df = scanned_df.join(
        grouped_df.select(F.struct("*").alias(hits_col)),
        _row_key() == F.col(hits_col)["key"],
        "left",
    )
    hits = F.array_append(F.coalesce(F.col(hits_col)["hits"], F.array()), _hit_struct())
    matches = F.array_compact(hits["longest_match"])
    longest = F.filter(
        matches, lambda match: match["n_words"] == F.array_max(matches["n_words"])
    )
    combined_df = joined_df.withColumns(
        {
            "hit_spans": F.flatten(hits["hit_spans"]),
            "item_ids": F.flatten(hits["item_ids"]),
            "longest_match": F.array_min(longest),
        }
    )

    def merge_hit_spans(_: pa.Array, spans: pa.Array, word_counts: pa.Array) -> list:
        return [to_span_array(maximal_spans(spans, word_counts.to_numpy()), len(spans))]

    inputs = [F.lit(""), F.col("hit_spans"), F.col("n_words")]
    return with_arrow_columns(
        combined_df, merge_hit_spans, f"hit_spans {SPANS_TYPE}", inputs
    ).select(*columns_except(scanned_df))


def _hit_struct() -> Column:
    return F.struct("hit_spans", "item_ids", "longest_match")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the word spans in each document that match a window of ``benchmark`` (``item_id``, ``text``).

    Texts are split into words on ASCII punctuation, spaces and control characters, and A-Z is lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if shorter. Items without words never match. Adds:

    - ``n_words``, ``n_hit`` and the merged ``hit_spans`` (word offsets, end exclusive);
    - ``item_ids``: the distinct matching ids, sorted as strings. Items with a null id match but are not listed;
    - ``longest_match``: the length and the document and item positions of the longest verbatim match of at least one
      window, or null if there is none. Ties are broken by earliest start, then by lowest item id;
    - ``contaminated``: true if any words match and they make up at least ``min_percent`` percent of the document.

    The corpus is scanned once per benchmark block. ``block_bytes`` limits the size of the block sent to each task.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    scans = (
        with_arrow_columns(
            docs,
            partial(_scan_shard, items=items, window=window),
            _HITS_SCHEMA,
            batch_bytes=SHARD_BYTES,
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    scanned_df = next(scans)
    hit_columns = [_row_key().alias("key"), _hit_struct().alias("hits")]
    if other_hit_dfs := [
        materialize(
            scan.filter(F.size("hit_spans") > 0).select(*hit_columns).distinct()
        )
        for scan in scans
    ]:
        scanned_df = _merge_block_hits(scanned_df, other_hit_dfs)
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return scanned_df.withColumns({"item_ids": item_ids, "n_hit": n_hit}).withColumn(
        "contaminated", is_contaminated
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim corpus match starting at each word of each benchmark item.

    Returns ``item_id`` (as a string), ``item_start``, ``n_words``, and the lowest ``doc_id`` and ``start`` at which
    the match occurs. Documents with a null id are ignored, and words with no match produce no row.
    """

    def find_partition_matches(
        batches: Iterator[pa.RecordBatch], items: _BenchmarkBlock
    ) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, len(items.words)), np.int64)
        for batch in split_batches(batches, SHARD_BYTES):
            batch = batch.sort_by("doc_id")
            lengths, doc_indices, starts = _ShardIndex(batch["text"]).longest(items)
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            is_better = (lengths > best[0]) | (
                (lengths == best[0]) & (doc_ids < best[1])
            )
            best = np.where(is_better, [lengths, doc_ids, starts], best)
        suffixes = np.flatnonzero(best[0])
        item_indices, item_starts = items.locate(suffixes)
        columns = [
            items.ids.take(item_indices),
            item_starts,
            *best.take(suffixes, axis=1),
        ]
        yield pa.record_batch(
            columns, ["item_id", "item_start", "n_words", "doc_id", "start"]
        )

    texts_df = select_texts_with_id(docs)
    schema = "item_id string, item_start long, n_words long, doc_id long, start long"
    match_dfs = [
        texts_df.mapInArrow(partial(find_partition_matches, items=items), schema)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    best = F.min_by(
        F.struct("n_words", "doc_id", "start"),
        F.struct(-F.col("n_words"), "doc_id", "start"),
    )
    best_matches_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("item_id", "item_start")
        .agg(best.alias("best"))
    )
    return best_matches_df.select("item_id", "item_start", "best.*")
