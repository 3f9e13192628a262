"""Pack large numbers of small records into a few Spark rows for shuffling.

With one row per suffix or window, the row overhead would exceed the data size. Instead, each task packs its records
for a bucket into one compressed row (a block), and Spark groups the blocks by bucket. With very many buckets, a
block holds only a few records. Such blocks are left uncompressed and rely on Spark's shuffle compression.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linegauge.llm.arrays import (
    to_binary_array,
    bytes_and_offsets,
    find_sorted,
    splitmix64,
    run_starts,
)
from linegauge.llm.frames import split_batches
from linegauge.session import get_shuffle_partitions

PACKED_BLOCK_SCHEMA = (
    "bucket int, is_compressed boolean, records binary, payload binary"
)
# Target text size per bucket. The number of buckets scales with the corpus.
BUCKET_TEXT_BYTES = 8 << 20
_MIN_RECORDS_TO_COMPRESS = 16

SAMPLED_SHARE = 0.01
MIN_SAMPLED_KEYS = 16
_HOT_KEYS_PER_BUCKET = 16
# Caps the hot key list at 8 MB, since it is sent to every task.
_MAX_HOT_KEYS = 1_000_000


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns 64-bit keys to buckets. This affects only how work is distributed, never the results."""

    count: int
    hot_keys: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id of each key."""
        return (splitmix64(keys) % self.count).astype(np.min_scalar_type(self.count))

    def is_hot(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the hot keys, whose records need a finer-grained partition key to avoid skew."""
        return find_sorted(self.hot_keys, keys) >= 0


def plan_buckets(
    texts: DataFrame, key_fn: Callable[[pa.Array], np.ndarray], bytes_per_key: float
) -> BucketPartitioner:
    """Choose the bucket count from the total size of ``texts``, and detect hot keys from a sample."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * max(
        math.ceil(total_bytes / (BUCKET_TEXT_BYTES * n_partitions)), 1
    )

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys, counts = np.unique(key_fn(batch["text"]), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "seen": counts})

    min_count = max(
        MIN_SAMPLED_KEYS,
        SAMPLED_SHARE
        * total_bytes
        / (bytes_per_key * n_buckets * _HOT_KEYS_PER_BUCKET),
    )
    hot_keys = (
        texts.sample(SAMPLED_SHARE, seed=0)
        .mapInArrow(count_keys, "key long, seen long")
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"))
        .filter(F.col("seen") >= min_count)
        .orderBy(F.desc("seen"))
        .limit(min(_HOT_KEYS_PER_BUCKET * n_buckets, _MAX_HOT_KEYS))
        .toArrow()
    )
    return BucketPartitioner(
        n_buckets, np.sort(hot_keys["key"].to_numpy().view(np.uint64))
    )


def group_by_bucket(blocks: DataFrame) -> GroupedData:
    """Group blocks by bucket. Buckets are assigned to partitions round-robin, since hash partitioning causes skew."""
    return blocks.repartitionById(
        get_shuffle_partitions(blocks.sparkSession), F.col("bucket")
    ).groupBy("bucket")


def make_records(
    layout: np.dtype, n_records: int, **fields: np.ndarray | int
) -> np.ndarray:
    """Create a structured array of ``n_records`` records with the given fields set and all others zeroed."""
    records = np.zeros(n_records, layout)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(
    buckets: np.ndarray, records: np.ndarray, payloads: pa.Array | None = None
) -> pa.RecordBatch:
    """Pack fixed-size ``records``, each with an optional binary payload, into one block per bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    bounds = np.append(starts, len(order))
    compress = zstandard.ZstdCompressor().compress
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    packed, blobs = to_binary_array(
        record_bytes.ravel(), bounds * records.itemsize
    ), pa.nulls(len(starts), pa.binary())
    if payloads is not None:
        data, offsets = bytes_and_offsets(payloads.take(order))
        blobs = to_binary_array(data, offsets[bounds])
    if is_compressed := len(order) >= _MIN_RECORDS_TO_COMPRESS * len(starts):
        # Transpose the bytes (byte shuffle) so the high bytes of ids and positions compress to almost nothing.
        packed = [
            compress(record_bytes[start:end].T.tobytes())
            for start, end in pairwise(bounds)
        ]
        blobs = (
            blobs
            if payloads is None
            else [compress(blob.as_buffer()) for blob in blobs]
        )
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "is_compressed": np.full(len(starts), is_compressed),
            "records": pa.array(packed, pa.binary()),
            "payload": pa.array(blobs, pa.binary()),
        }
    )


def unpack_records(blocks: pa.Table, layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a bucket's blocks into records and, in the same order, payload bytes followed by eight zero bytes."""
    decompress = zstandard.ZstdDecompressor().decompress
    records, data = bytearray(), bytearray()
    for batch in blocks.to_batches():
        uncompressed = batch.filter(pc.invert(batch["is_compressed"]))
        compressed = batch.filter(batch["is_compressed"])
        records += bytes_and_offsets(uncompressed["records"])[0].data
        data += bytes_and_offsets(uncompressed["payload"])[0].data
        for packed in compressed["records"]:
            records += (
                np.frombuffer(decompress(packed.as_buffer()), np.uint8)
                .reshape(layout.itemsize, -1)
                .T.tobytes()
            )
        for packed in compressed["payload"].drop_null():
            data += decompress(packed.as_buffer())
    data += bytes(8)
    return np.frombuffer(records, layout), np.frombuffer(data, np.uint8)
