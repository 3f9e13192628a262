"""Define and evaluate row-level quality rules, and split a log into accepted and rejected rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import join_matching_names
from linegauge.operators.rows import prevent_filter_pushdown
from linegauge.schemas import DURATION, VIN_LENGTH
from linegauge.sources.raw import UNPARSED_CELLS
from linegauge.warehouse.cleansing import clean_log


@dataclass(frozen=True)
class Rule:
    """A named check on one column. Nulls fail unless ``null_passes`` is set."""

    name: str
    column: str
    check: Callable[[Column], Column]
    null_passes: bool = False

    def passes(self) -> Column:
        """Return a non-null boolean column indicating whether each row passes."""
        value = F.col(self.column)
        return F.when(value.isNull(), self.null_passes).otherwise(
            self.check(value).eqNullSafe(True)
        )


def is_complete(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"{column}_complete", column, F.isnotnull)


def has_length(column: str, length: int, null_passes: bool = False) -> Rule:
    """Require the column to have exactly ``length`` characters, including whitespace."""
    return Rule(
        f"{column}_length", column, lambda value: F.length(value) == length, null_passes
    )


def is_nonnegative(
    column: str, name: str | None = None, null_passes: bool = False
) -> Rule:
    """Require the column to be at least 0."""
    return Rule(
        name or f"{column}_nonnegative", column, lambda value: value >= 0, null_passes
    )


def was_readable(part: str) -> Rule:
    """Require that the CSV reader parsed ``part``, which is either a column or the whole record."""
    return Rule(
        f"{part}_readable",
        UNPARSED_CELLS,
        lambda unparsed: ~F.map_contains_key(unparsed, part),
        null_passes=True,
    )


LOG_RULES = (
    is_complete("vin"),
    has_length("vin", VIN_LENGTH),
    is_complete("timestamp"),
    is_nonnegative(DURATION, name="duration_nonnegative"),
)


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule] = LOG_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate all rules in a single aggregation, returning one row per rule and optional ``by`` group."""
    if not rules:
        raise ValueError("at least one rule is needed")
    outcomes = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.column).alias("column_name"),
            F.count("*").alias("rows_total"),
            F.count_if(rule.passes()).alias("rows_ok"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*by, F.inline("outcomes"))
        .withColumn("passed", F.col("rows_ok") == F.col("rows_total"))
    )


def split_by_rules(
    raw_log: DataFrame,
    defects: DataFrame,
    rules: Sequence[Rule] = LOG_RULES,
    keep_unread: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned rows that pass all rules, and the raw rejected rows with their ``failed_rules``."""
    cleaned = clean_log(
        raw_log.withColumn("_raw", F.struct("*")), defects, keep_unread=keep_unread
    )
    failed_rules = join_matching_names({rule.name: ~rule.passes() for rule in rules})
    checked = prevent_filter_pushdown(cleaned, "timestamp").withColumn(
        "failed_rules", failed_rules
    )
    accepted = checked.filter(F.col("failed_rules") == "").drop("_raw", "failed_rules")
    rejected = checked.filter(F.col("failed_rules") != "").select(
        "_raw.*", "failed_rules"
    )
    return accepted, rejected
