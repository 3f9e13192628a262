"""Count, ratio and comparison expressions shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linegauge.schemas import CRITICAL, NO_DEFECT, UNKNOWN


def is_defective() -> Column:
    """Check whether a cleaned row has a defect. Unknown codes count as defects."""
    return F.col("defect_id") != NO_DEFECT


def is_known_defect() -> Column:
    """Check whether a cleaned row has a defect that exists in the defect master table."""
    return ~F.col("defect_id").isin(NO_DEFECT, UNKNOWN)


def is_critical() -> Column:
    """Check whether a cleaned row has a critical defect. Requires ``severity_level`` and never returns null."""
    return is_defective() & F.col("severity_level").eqNullSafe(CRITICAL)


def severity_label() -> Column:
    """Return ``severity_level`` with nulls replaced by UNKNOWN."""
    return F.coalesce("severity_level", F.lit(UNKNOWN)).alias("severity_level")


def outcome_counts() -> list[Column]:
    """Return the ``inspections`` and ``defective`` count aggregates for cleaned rows."""
    return [
        F.count("*").alias("inspections"),
        F.count_if(is_defective()).alias("defective"),
    ]


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Apply :func:`sum_or_zero` to each column, keeping the column names."""
    return [sum_or_zero(name).alias(name) for name in names]


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal so that products of counts don't overflow or lose precision."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios of counts exactly, for denominators up to 10^12."""
    remainder = numerator % denominator
    quotient = F.call_function("div", numerator, denominator)
    fraction = remainder.cast("decimal(38,25)") / denominator.cast("decimal(13,0)")
    return F.struct(quotient.alias("whole"), fraction.alias("fraction"))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, preserving order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
