"""Helpers for deduplicating rows by key, unioning DataFrames and preventing filter pushdown."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_min_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row per key, comparing the non-key columns from left to right with nulls last.

    Partial aggregation reduces the rows before the shuffle, so a key may have any number of rows.
    """
    value_cols = [name for name in df.columns if name not in keys]
    sort_fields = [
        field
        for name in value_cols
        for field in (F.col(name).isNull().alias(f"_no_{name}"), F.col(name))
    ]
    min_rows = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("_row"))
    return min_rows.select(*keys, "_row.*").select(df.columns)


def get_latest_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key: the maximum by the ``order`` columns, with nulls sorting lowest."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_row")
    )
    return latest_rows.select(*keys, "_row.*").select(df.columns)


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union ``dfs`` by column name, skipping ``None`` entries and filling missing columns with null."""
    provided_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), provided_dfs
    )


def prevent_filter_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Return the same rows, preventing an expensive derived ``column`` from being inlined into downstream filters.

    Spark pushes a filter down by copying the column's expression into it, and then evaluates every copy. It
    doesn't do so for the output of a generator.
    """
    return df.withColumn(column, F.explode(F.array(column)))
