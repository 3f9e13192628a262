"""Data skew handling: hot key detection, pre-aggregation, salting and range bucketing.

These helpers only affect how rows are distributed across tasks. They never change query results.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.session import get_shuffle_partitions

SAMPLED_SHARE = 0.01
# Keys below this sample count have only a few thousand rows in total.
MIN_SAMPLED_ROWS = 25
_HOT_KEYS_PER_PARTITION = 4
_SALTS_PER_PARTITION = 8
# Maximum number and length of hot key values inlined as literals in a filter.
_MOST_LITERALS, _LONGEST_LITERAL = 16, 64

_ROWS_PER_BUCKET = 250_000
_FEWEST_PIECES, _MOST_PIECES = 16, 16_384
_SAMPLES_PER_BUCKET = 50


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], *extra_columns: Column
) -> pa.Table:
    """Sample ``rows`` and return the most frequent keys, at most four per shuffle partition.

    The result contains ``_key_hash``, ``extra_columns`` and the sample count ``_sampled``.
    """
    return (
        rows.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"), *extra_columns)
        .agg(F.count("*").alias("_sampled"))
        .filter(F.col("_sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("_sampled"))
        .limit(_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
        .toArrow()
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the most frequent values of ``keys``, including null, or None if no key is hot.

    The predicate works on any table with the same key columns. A small set of short strings, such as gauge body VINs,
    is inlined as literals to allow predicate pushdown. Otherwise it uses a broadcast join on the hot key hashes. Any
    key it does not match fills at most about a quarter of an average shuffle partition.
    """
    is_string_key = [dtype for _, dtype in rows.select(*keys).dtypes] == ["string"]
    key = F.col(keys[0]).cast("string")
    can_inline = F.lit(is_string_key) & (
        F.coalesce(F.length(key), F.lit(0)) <= _LONGEST_LITERAL
    )
    top_keys = _sample_hot_keys(
        rows, keys, can_inline.alias("is_named"), F.when(can_inline, key).alias("value")
    )
    if not len(top_keys):
        return None
    if len(top_keys) <= _MOST_LITERALS and all(top_keys["is_named"].to_pylist()):
        return reduce(or_, map(key.eqNullSafe, top_keys["value"].to_pylist()))
    return F.xxhash64(*keys).isin(
        F.broadcast(rows.sparkSession.createDataFrame(top_keys.select(["_key_hash"])))
    )


def preaggregate_hot_keys(
    rows: DataFrame, keys: Sequence[str], combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate hot keys with ``combine``, which must preserve the columns, and pass other rows through.

    Spark runs a partial aggregation before the shuffle. For rare keys, that only loads a task's entire input into a
    hash table. Hot keys need it, because a ``repartition`` by ``keys`` would otherwise send all their rows to one task.
    """
    is_hot = hot_keys(rows, keys)
    return (
        rows
        if is_hot is None
        else rows.filter(~is_hot).unionByName(combine(rows.filter(is_hot)))
    )


def compute_salt_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's ``_key_hash`` and salt count ``_salts``, proportional to the key's frequency.

    The total salt count is a small multiple of the shuffle partition count. This limits replication of the other
    side of a join while still balancing the tasks.
    """
    top_keys = _sample_hot_keys(rows, keys)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    counts = top_keys["_sampled"].to_numpy()
    salt_counts = np.ceil(
        counts * (_SALTS_PER_PARTITION * num_partitions / max(counts.sum(), 1))
    ).astype(np.int32)
    return rows.sparkSession.createDataFrame(
        pa.table({"_key_hash": top_keys["_key_hash"], "_salts": salt_counts})
    )


def compute_range_boundaries(
    rows: DataFrame, column: str, num_buckets: int
) -> list[float]:
    """Return ascending boundaries that split a numeric column into ranges with similar row counts.

    There are at most ``num_buckets`` ranges, which should be a small number.
    """
    if num_buckets < 2:
        return []
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    return sorted(
        set(
            rows.approxQuantile(
                column, probabilities, relativeError=min(0.01, 0.5 / num_buckets)
            )
        )
    )


def with_range_bucket(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add a bucket index ``name`` that increases with ``column``. Each bucket holds a small fraction of the rows.

    The bucket count scales with the row count, and the boundaries are estimated from a sample of bounded size.
    """
    values = rows.select(F.col(column).cast("double")).dropna()
    row_count = max(values.count(), 1)
    num_buckets = min(
        max(math.ceil(row_count / _ROWS_PER_BUCKET), _FEWEST_PIECES), _MOST_PIECES
    )
    sample = (
        values.sample(min(num_buckets * _SAMPLES_PER_BUCKET / row_count, 1.0), seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    boundaries = np.unique(np.sort(sample)[::_SAMPLES_PER_BUCKET]).tolist()
    splits = [float("-inf"), *(boundaries or [0.0]), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol=name, handleInvalid="keep"
    ).transform(rows)
    return bucketed.withColumn(name, F.col(name).cast("int"))
