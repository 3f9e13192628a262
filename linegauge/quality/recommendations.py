"""Recommend cleansing steps and quality rules based on the contents of the raw tables.

A *rule* is proposed when nearly all rows of a column already satisfy it, so the rest are likely errors.
A *cleansing* step is proposed when it would repair rows. All proposals are derived from each column's
value counts; no column names are hard-coded.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.csv_text import is_decimal_text
from linegauge.functions.measures import sum_or_zero, sum_columns
from linegauge.functions.timestamps import (
    RECOVERY_LAYOUTS,
    STANDARD_LAYOUTS,
    parse_time,
)
from linegauge.operators.rows import prevent_filter_pushdown, union_by_name
from linegauge.operators.tasks import task_count
from linegauge.quality.profiling import value_counts
from linegauge.quality.rules import Rule, has_length, is_complete, is_nonnegative
from linegauge.sources.scratch import materialize

RULE = "rule"
CLEANSING = "cleansing"

# Strings commonly entered in place of a missing value.
_NULL_PLACEHOLDERS = ("NONE", "NULL", "N/A", "NA", "-")
_TIMESTAMP_LAYOUTS = (*STANDARD_LAYOUTS, *RECOVERY_LAYOUTS)
_COLUMN_KEYS = ["table_name", "column_name"]
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def _build_proposal(
    kind: str, action: str, rows: Column, reason: str, parameter: Column | str | None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(action).alias("action"),
        F.lit(parameter).cast("string").alias("parameter"),
        rows.alias("rows_affected"),
        sum_or_zero("rows").alias("rows_total"),
        F.lit(reason).alias("reason"),
    )


def _propose_cleansing_step(
    action: str,
    changed_count: Column,
    reason: str,
    parameter: Column | str | None = None,
) -> Column:
    return F.when(
        changed_count > 0,
        _build_proposal(CLEANSING, action, changed_count, reason, parameter),
    )


def _propose_rule(
    action: str,
    failure_count: Column,
    tolerance: float,
    reason: str,
    parameter: Column | str | None = None,
) -> Column:
    return F.when(
        _is_within_tolerance(failure_count, tolerance),
        _build_proposal(RULE, action, failure_count, reason, parameter),
    )


def _is_within_tolerance(rows: Column, tolerance: float) -> Column:
    return (sum_or_zero("filled") > 0) & (rows <= tolerance * sum_or_zero("filled"))


def _aggregate_proposals(counts: DataFrame, *proposals: Column) -> DataFrame:
    """Aggregate ``counts``, which holds ``rows`` (total) and ``filled`` (non-null), into proposals per column."""
    per_column = counts.groupBy(_COLUMN_KEYS).agg(
        F.array(*proposals).alias("proposals")
    )
    return per_column.select(*_COLUMN_KEYS, F.inline(F.array_compact("proposals")))


def _count_value_categories(
    tables: Mapping[str, DataFrame], keys: Collection[str]
) -> DataFrame:
    """Count ``rows``, ``filled`` (non-null) rows and distinct ``values`` per column and value category.

    Numbers and timestamps are nearly unique per row, so they are grouped only by their features. Other strings,
    and all values of the ``keys`` columns, keep their exact ``spelling``. Each of those is its own category, so
    they bypass the aggregation, where they would only inflate the hash tables.
    """
    value = F.col("value")
    features = {
        "length": F.length(value),
        "is_number": is_decimal_text(value),
        "is_negative": value.startswith("-"),
        "is_padded": value != F.trim(value),
        "layout": F.coalesce(
            *[
                F.when(parse_time(value, [fmt]).isNotNull(), fmt)
                for fmt in _TIMESTAMP_LAYOUTS
            ]
        ),
    }
    is_text = ~F.col("is_number") & F.col("layout").isNull()
    spelling = F.when(is_text | F.col("column_name").isin(list(keys)), value)
    values_df = prevent_filter_pushdown(
        value_counts(tables).withColumns(features).withColumn("spelling", spelling),
        "spelling",
    )
    category_keys = [*_COLUMN_KEYS, *features, "spelling"]
    has_spelling = F.col("spelling").isNotNull()
    by_features = (
        values_df.filter(~has_spelling)
        .groupBy(*category_keys)
        .agg(
            *sum_columns("rows"),
            sum_or_zero("rows", where=value.isNotNull()).alias("filled"),
            F.count(value).alias("values"),
        )
    )
    # Filtering by the names of columns that can hold text avoids a second scan of the ID columns.
    non_integer_columns = [
        name
        for df in tables.values()
        for name, dtype in df.dtypes
        if dtype not in _INTEGER_TYPES
    ]
    by_spelling = values_df.filter(
        has_spelling & F.col("column_name").isin([*keys, *non_integer_columns])
    )
    return union_by_name(
        [
            by_features,
            by_spelling.select(
                *category_keys,
                "rows",
                F.col("rows").alias("filled"),
                F.lit(1).alias("values"),
            ),
        ]
    )


def _propose_from_values(category_counts: DataFrame, tolerance: float) -> DataFrame:
    """Build proposals for completeness, uniqueness, padding, numeric signs and timestamp formats."""
    layout = F.col("layout")
    is_numeric = sum_or_zero("filled", where=~F.col("is_number")) == 0
    is_timestamp = _is_within_tolerance(
        sum_or_zero("filled", where=layout.isNull()), tolerance
    )
    negative_count = sum_or_zero("rows", where=F.col("is_negative"))
    return _aggregate_proposals(
        category_counts,
        _propose_rule(
            "is_complete",
            sum_or_zero("rows") - sum_or_zero("filled"),
            tolerance,
            "nearly every row has a value",
        ),
        F.when(
            ~is_timestamp,
            _propose_rule(
                "is_unique",
                sum_or_zero("filled") - sum_or_zero("values"),
                tolerance,
                "values hardly repeat",
            ),
        ),
        _propose_cleansing_step(
            "trim",
            sum_or_zero("rows", where=F.col("is_padded")),
            "values are padded with spaces",
        ),
        F.when(
            is_numeric,
            _propose_rule(
                "is_nonnegative",
                negative_count,
                tolerance,
                "nearly no number is negative",
            ),
        ),
        F.when(
            is_numeric & _is_within_tolerance(negative_count, tolerance),
            _propose_cleansing_step(
                "absolute_value",
                negative_count,
                "a few numbers are negative, which suggests flipped signs",
            ),
        ),
        *[
            F.when(
                is_timestamp,
                _propose_cleansing_step(
                    "parse_time",
                    sum_or_zero("rows", where=layout == fmt),
                    "times are sent as text",
                    fmt,
                ),
            )
            for fmt in _TIMESTAMP_LAYOUTS
        ],
    )


def _propose_from_lengths(category_counts: DataFrame, tolerance: float) -> DataFrame:
    """Propose a length rule for text columns in which nearly all values have the same length."""
    is_text = F.bool_or(~F.col("is_number")).alias("is_text")
    length_counts = category_counts.groupBy(*_COLUMN_KEYS, "length").agg(
        *sum_columns("rows", "filled"), is_text
    )
    most_frequent = F.max(F.struct("filled", "length"))
    failure_count = sum_or_zero("filled") - most_frequent["filled"]
    rule = _propose_rule(
        "has_length",
        failure_count,
        tolerance,
        "nearly every value has this length",
        most_frequent["length"],
    )
    return _aggregate_proposals(length_counts, F.when(F.bool_or("is_text"), rule))


def _propose_from_spellings(word_counts: DataFrame) -> DataFrame:
    """Propose normalizing inconsistent case, and filling nulls in columns that also use a null placeholder."""
    placeholder = F.max(
        F.when(F.col("word").isin(*_NULL_PLACEHOLDERS), F.struct("rows", "word"))
    )["word"]
    null_count = F.when(
        placeholder.isNotNull(), sum_or_zero("rows") - sum_or_zero("filled")
    )
    case_variant_count = sum_or_zero(
        F.col("rows") - F.col("usual_spelling"), where=F.col("word").isNotNull()
    )
    return _aggregate_proposals(
        word_counts,
        _propose_cleansing_step(
            "unify_case", case_variant_count, "some values differ only in case"
        ),
        _propose_cleansing_step(
            "fill_missing",
            null_count,
            "blanks occur beside a word that means the same",
            placeholder,
        ),
    )


def _propose_from_master(
    word_counts: DataFrame, table: str, master: str, key: str, tolerance: float
) -> DataFrame:
    """Build referential integrity proposals by matching ``key`` values against ``master``, ignoring case."""
    key_values = word_counts.filter(F.col("column_name") == key)
    master_keys = key_values.filter(F.col("table_name") == master).select(
        "word", F.lit(True).alias("listed")
    )
    orphan_count = sum_or_zero("filled", where=F.col("listed").isNull())
    return _aggregate_proposals(
        key_values.filter(F.col("table_name") == table).join(
            master_keys, "word", "left"
        ),
        _propose_rule(
            "is_listed",
            orphan_count,
            tolerance,
            "nearly every value is in this master",
            master,
        ),
        _propose_cleansing_step(
            "label_unlisted",
            orphan_count,
            "an inner join to this master would lose these rows",
            master,
        ),
    )


def recommend(tables: Mapping[str, DataFrame], tolerance: float = 0.05) -> DataFrame:
    """Return one row per proposal. ``rows_affected`` counts rows that fail the rule or that the step would change.

    A rule is proposed if its failures are at most ``tolerance`` of the column's non-null rows. A column
    with the same name as another table's first column is treated as a foreign key to that table.
    """
    foreign_keys = [
        (table, master, master_df.columns[0])
        for master, master_df in tables.items()
        for table, df in tables.items()
        if table != master and master_df.columns[0] in df.columns
    ]
    category_counts = materialize(
        _count_value_categories(tables, {key for _, _, key in foreign_keys})
    )
    # "word" has high cardinality (one value per VIN). Reuse one shuffle for the aggregation and the master joins.
    word_counts = (
        category_counts.withColumn("word", F.upper("spelling"))
        .repartition(max(map(task_count, tables.values())), "word")
        .groupBy(*_COLUMN_KEYS, "word")
        .agg(*sum_columns("rows", "filled"), F.max("rows").alias("usual_spelling"))
    )
    column_proposals = [
        _propose_from_values(category_counts, tolerance),
        _propose_from_lengths(category_counts, tolerance),
        _propose_from_spellings(word_counts),
    ]
    return union_by_name(
        [
            *column_proposals,
            *[
                _propose_from_master(word_counts, *foreign_key, tolerance)
                for foreign_key in foreign_keys
            ],
        ]
    )


def to_rules(proposals: DataFrame, table: str) -> list[Rule]:
    """Convert the row-level rule proposals for ``table`` into rules that can be evaluated or used to gate a load."""
    rule_factories = {
        "is_complete": lambda row: is_complete(row.column_name),
        "has_length": lambda row: has_length(
            row.column_name, int(row.parameter), null_passes=True
        ),
        "is_nonnegative": lambda row: is_nonnegative(row.column_name, null_passes=True),
    }
    supported_proposals = proposals.filter(
        (F.col("table_name") == table) & F.col("action").isin(*rule_factories)
    )
    return [
        rule_factories[row.action](row)
        for row in supported_proposals.orderBy("column_name", "action").collect()
    ]
