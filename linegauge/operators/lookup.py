"""Skew-safe joins between a large table and a lookup table whose size isn't known in advance."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.operators.skew import hot_keys, compute_salt_counts
from linegauge.sources.scratch import materialize
from linegauge.sources.sizes import estimate_output_bytes

# Code or station tables up to this size are broadcast even if the session disables automatic broadcast joins.
ALWAYS_BROADCAST_BYTES = 32 << 10
# A stream can't be sampled for hot keys, so every key is salted across this many tasks.
_STREAM_SALTS = 16
_SALT = "_salt"


def _get_broadcast_threshold(rows: DataFrame) -> int:
    setting = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return max(
        int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit),
        ALWAYS_BROADCAST_BYTES,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate, based on the input files, is within the session's broadcast threshold."""
    return estimate_output_bytes(rows) <= _get_broadcast_threshold(rows)


def materialize_for_broadcast(lookup_df: DataFrame) -> DataFrame:
    """Materialize ``lookup_df`` to get its actual size if its estimated size is too large to broadcast.

    Spark estimates a filter or an aggregate to be as large as its input, however few rows it returns.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def distinct_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate ``keys`` for use as a lookup table, avoiding a shuffle if it is small enough to broadcast."""
    return (keys.coalesce(1) if fits_broadcast(keys) else keys).distinct()


def _join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str, nulls_match: bool
) -> DataFrame:
    key_aliases = {key: f"_master_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on the shared join ``keys``, handling skew in ``rows``.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: rows with hot
    keys are salted across many tasks and only their lookup rows are replicated. The salt comes from the
    input partition ID, so it separates even identical rows and is stable across task retries.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Unless ``nulls_match`` is set, a shuffle join
    runs in at least ``tasks`` tasks, which also limits the rows per task in downstream steps.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in keys if row_types[key] != lookup_types[key]]:
        raise TypeError(f"both sides need the same type for {', '.join(mismatched)}")
    if fits_broadcast(lookup_df):
        return _join(rows, F.broadcast(lookup_df), keys, how, nulls_match)

    salt_counts = (
        None if rows.isStreaming else F.broadcast(compute_salt_counts(rows, keys))
    )

    def with_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        if salt_counts is None:
            return df.withColumn(_SALT, salt_fn(F.lit(_STREAM_SALTS)))
        joined = df.join(salt_counts, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        return joined.withColumn(_SALT, salt_fn(F.coalesce("_salts", F.lit(1)))).drop(
            *salt_counts.columns
        )

    salted = with_salt(rows, lambda num_salts: F.spark_partition_id() % num_salts)
    if tasks and not nulls_match:
        salted = salted.repartition(tasks, *keys, _SALT)
    replicated = with_salt(
        lookup_df, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join(salted, replicated, [*keys, _SALT], how, nulls_match).drop(_SALT)


def fan_out_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup` against a lookup table that may itself have hot keys.

    For those keys the join sides are swapped, so the lookup rows and the output are distributed across many tasks.
    """
    is_hot = (
        None
        if fits_broadcast(lookup_df)
        else hot_keys(lookup_df.dropna(subset=[key]), [key])
    )
    if is_hot is None:
        return lookup(rows, lookup_df, key)
    hot_lookup_df = lookup_df.filter(is_hot)
    non_hot_rows = lookup(
        rows,
        materialize_for_broadcast(hot_lookup_df.select(key).distinct()),
        key,
        "left_anti",
    )
    return lookup(non_hot_rows, lookup_df.filter(~is_hot), key).unionByName(
        lookup(hot_lookup_df, rows.filter(is_hot), key, "inner")
    )
