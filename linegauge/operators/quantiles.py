"""Exact quantiles of integer values, computed from a histogram rather than from sorted rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.operators.ordered import with_running_aggregates

_VALUES_PER_BUCKET = 1 << 16


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count`` and exact nearest-rank percentiles of ``value_col`` per key, including null keys.

    ``percentiles`` maps each output column name to a percentage. The result is the smallest value with at least
    that percentage of rows at or below it. Null values are ignored.

    Only one row per distinct value is shuffled, and no task sorts more than 65,536 values of a key.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"))
        .select(F.struct(*keys).alias("key"), value_col, "occurrences")
    )
    cumulative = with_running_aggregates(
        histogram,
        keys=["key"],
        piece=F.floor(F.col(value_col) / _VALUES_PER_BUCKET),
        order=[value_col],
        measures={"at_or_below": (F.sum, F.col("occurrences"))},
    )
    row_counts = histogram.groupBy("key").agg(
        F.sum("occurrences").alias("row_count"),
        F.collect_set(F.floor(F.col(value_col) / _VALUES_PER_BUCKET)).alias("pieces"),
    )
    row_counts = row_counts.select(
        "key", "row_count", F.explode("pieces").alias("piece")
    )
    quantiles = [
        F.min(
            F.when(
                F.col("at_or_below") * 100 >= F.col("row_count") * percent,
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        cumulative.withColumn("piece", F.floor(F.col(value_col) / _VALUES_PER_BUCKET))
        .join(row_counts, ["key", "piece"])
        .groupBy("key", "row_count")
        .agg(*quantiles)
        .select("key.*", "row_count", *percentiles)
    )
