"""Data profiling of the raw tables, to identify the issues that cleansing must handle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.functions.measures import sum_or_zero, sum_columns
from linegauge.functions.timestamps import (
    STANDARD_LAYOUTS,
    digit_shape,
    layout_shape,
    parse_time,
)
from linegauge.operators.lookup import lookup
from linegauge.operators.rows import union_by_name
from linegauge.operators.skew import preaggregate_hot_keys
from linegauge.operators.tasks import task_count
from linegauge.schemas import DURATION, MASTERS, NO_DEFECT
from linegauge.session import get_shuffle_partitions
from linegauge.sources.raw import RawTables, quote_name
from linegauge.sources.scratch import materialize
from linegauge.sources.sizes import estimate_input_bytes

# A frequent-items sketch that tracks m values has an error of at most 2.7 / m of the total row count.
_SKETCH_ITEMS_PER_HEAVY_HITTER = 30

# Up to this table size, one shuffle per column costs more than counting all values as strings in a single pass.
SMALL_TABLE_BYTES = 16 << 20
# Values of these types are equal if and only if their string representations are equal.
_TYPES_WITH_CANONICAL_STRING = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
    "timestamp_ntz",
)
# Minimum average number of rows per value at which aggregating before the shuffle is worthwhile.
_PREAGGREGATION_THRESHOLD = 4


def _as_text(column: str) -> Column:
    return F.col(quote_name(column)).cast("string")


def _most_frequent(value: Column, rows: Column) -> Column:
    """Aggregate to the ``(value, rows)`` of the most frequent non-null value, breaking ties by smallest value."""
    top = F.min(
        F.when(value.isNotNull(), F.struct((-rows).alias("rank"), value.alias("value")))
    )
    return F.struct(
        top["value"].alias("value"), F.coalesce(-top["rank"], F.lit(0)).alias("rows")
    )


def _with_is_orphan(rows: DataFrame, defects: DataFrame) -> DataFrame:
    """Add ``is_orphan``: whether the upper-case ``code`` is a defect missing from the master, ignoring case."""
    known_codes = defects.select(
        F.upper("defect_id").alias("code"), F.lit(True).alias("_known")
    ).distinct()
    is_orphan = (
        F.col("code").isNotNull()
        & (F.col("code") != NO_DEFECT)
        & F.col("_known").isNull()
    )
    return (
        lookup(rows, known_codes, "code")
        .withColumn("is_orphan", is_orphan)
        .drop("_known")
    )


def _report_entry(name: str, item: Column, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("section"),
        item.alias("item"),
        value.cast("double").alias("value"),
    )


def _explode_report_entries(rows: DataFrame, *entries: Column) -> DataFrame:
    return rows.select(F.inline(F.array_compact(F.array(*entries))))


def build_profile_report(raw: RawTables) -> DataFrame:
    """Report row counts, log, master and orphan codes, duration statistics and slash dates in long format."""
    log_stats = raw.log.agg(
        F.count("*").alias("count"),
        F.min(DURATION).alias("min"),
        F.max(DURATION).alias("max"),
        F.round(F.avg(DURATION), 2).alias("avg"),
        F.count_if(F.col("timestamp").contains("/")).alias("with_slash"),
    )
    code, count = F.col("defect_id"), F.col("count")
    log_codes = _with_is_orphan(
        raw.log.groupBy(code).count().withColumn("code", F.upper(code)), raw.defects
    )
    return union_by_name(
        [
            _explode_report_entries(
                log_stats,
                _report_entry("row_count", F.lit("inspection_logs"), count),
                *[
                    _report_entry("duration", F.lit(name), F.col(name))
                    for name in ("min", "max", "avg")
                ],
                _report_entry("timestamp", F.lit("with_slash"), F.col("with_slash")),
            ),
            *[
                _explode_report_entries(
                    raw.table(name).groupBy().count(),
                    _report_entry("row_count", F.lit(name), count),
                )
                for name in MASTERS
            ],
            _explode_report_entries(
                log_codes,
                _report_entry("log_code", code, count),
                F.when(F.col("is_orphan"), _report_entry("orphan_code", code, count)),
            ),
            _explode_report_entries(
                raw.defects.groupBy(code).count(),
                _report_entry("master_code", code, count),
            ),
        ]
    )


def describe_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, position and data type of every column in ``tables``."""
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
        )
        for name, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*columns)))


def build_column_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`describe_columns`, with each table's ``row_count`` and each column's ``null_count``."""

    def build_table_inventory(name: str, rows: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(quote_name(column)).isNull()).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(rows.dtypes, start=1)
        ]
        column_stats = rows.agg(F.array(*columns).alias("columns"))
        return column_stats.select(F.lit(name).alias("table_name"), F.inline("columns"))

    return union_by_name(build_table_inventory(name, df) for name, df in tables.items())


def slash_timestamps(raw_log: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` raw timestamps that contain a slash and are therefore not in ISO format."""
    return (
        raw_log.select("timestamp")
        .filter(F.col("timestamp").contains("/"))
        .limit(limit)
    )


def _count_values_single_pass(rows: DataFrame) -> DataFrame:
    """Compute value counts for all columns with one scan and one shuffle."""
    string_values = F.array(*map(_as_text, rows.columns))
    counts = (
        rows.select(F.posexplode(string_values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
    )
    name = F.lit(rows.columns)[F.col("index")]
    return counts.select(
        name.alias("column_name"), "value", F.col("count").alias("rows")
    )


def _count_values_by_column(rows: DataFrame) -> DataFrame:
    """Compute value counts for a large table column by column, casting to string after aggregation where possible.

    High-cardinality columns are repartitioned into small tasks before aggregation. Text input is materialized
    in a columnar format first, so that it is parsed only once.
    """
    if not all(file.endswith(".parquet") for file in rows.inputFiles()):
        rows = materialize(rows)
    value_exprs = {
        name: (
            F.col(quote_name(name))
            if dtype in _TYPES_WITH_CANONICAL_STRING
            else _as_text(name)
        )
        for name, dtype in rows.dtypes
    }
    row_count, *cardinalities = rows.agg(
        F.count("*"), *map(F.approx_count_distinct, value_exprs.values())
    ).first()

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("value").agg(*sum_columns("rows"))

    def count_column_values(name: str, cardinality: int) -> DataFrame:
        values_df = rows.select(
            value_exprs[name].alias("value"), F.lit(1).alias("rows")
        )
        if cardinality * _PREAGGREGATION_THRESHOLD > row_count:
            values_df = preaggregate_hot_keys(
                values_df, ["value"], sum_counts
            ).repartition(task_count(rows), "value")
        return sum_counts(values_df).select(
            F.lit(name).alias("column_name"), _as_text("value").alias("value"), "rows"
        )

    return union_by_name(map(count_column_values, value_exprs, cardinalities))


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact number of ``rows`` for each ``value`` (cast to string) of every column."""

    def count_table_values(name: str, rows: DataFrame) -> DataFrame:
        counts = (
            _count_values_single_pass(rows)
            if estimate_input_bytes(rows) <= SMALL_TABLE_BYTES
            else _count_values_by_column(rows)
        )
        return counts.select(F.lit(name).alias("table_name"), "*")

    return union_by_name(count_table_values(name, df) for name, df in tables.items())


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count, exact distinct count, length range and most frequent value of every column."""
    value, row_count = F.col("value"), F.col("rows")
    # These placeholder rows don't affect the counts. They keep the columns of empty tables in the result.
    all_columns = describe_columns(spark, tables).select("table_name", "column_name")
    top = _most_frequent(value, row_count)
    return (
        union_by_name([value_counts(tables), all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(row_count, where=value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            top["value"].alias("top_value"),
            top["rows"].alias("top_count"),
        )
    )


def code_spellings(raw_log: DataFrame, defects: DataFrame) -> DataFrame:
    """Count rows, raw spellings and stations per upper-cased code, and flag codes missing from the master."""
    spelling = F.col("defect_id")
    station = F.col("station_id")
    row_count = F.col("rows")
    code = F.col("code")
    per_spelling_or_station = (
        raw_log.groupBy(spelling, station)
        .count()
        .withColumn("code", F.upper(spelling))
        .groupingSets([[code, spelling], [code, station]], code, spelling, station)
        .agg(F.sum("count").alias("rows"), F.grouping(station).alias("by_spelling"))
    )
    per_code = per_spelling_or_station.groupBy(code).agg(
        sum_or_zero(row_count, where=F.col("by_spelling") == 1).alias("row_count"),
        F.count(spelling).alias("spellings"),
        _most_frequent(spelling, row_count)["value"].alias("top_spelling"),
        F.count(station).alias("station_count"),
    )
    return _with_is_orphan(per_code, defects)


def timestamp_formats(raw_log: DataFrame) -> DataFrame:
    """Count rows, parsed rows and stations per raw timestamp format, with an example that failed to parse."""
    raw_timestamp = F.col("timestamp")
    parsed_as = F.col("parsed_as")
    shapes = [
        F.when(parse_time(raw_timestamp, [layout]).isNotNull(), layout_shape(layout))
        for layout in STANDARD_LAYOUTS
    ]
    return (
        raw_log.withColumn("parsed_as", F.coalesce(*shapes))
        .groupBy(
            parsed_as,
            "station_id",
            F.when(parsed_as.isNull(), raw_timestamp).alias("lost"),
        )
        .count()
        .groupBy(F.coalesce(parsed_as, digit_shape(F.col("lost"))).alias("shape"))
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero("count", where=parsed_as.isNotNull()).alias("parsed_rows"),
            F.count_distinct("station_id").alias("station_count"),
            F.min("lost").alias("unparsed_example"),
        )
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of ``columns`` that occur in at least ``min_share`` of all rows, with approximate counts.

    A single pass builds a fixed-size frequent-items sketch per column, so the shuffle stays small regardless
    of cardinality. The estimation error is less than a tenth of ``min_share``. There are no false negatives,
    and no value below four fifths of ``min_share`` is reported.
    """
    max_items_tracked = math.ceil(_SKETCH_ITEMS_PER_HEAVY_HITTER / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", _as_text(column), F.lit(max_items_tracked)
            ).alias("sketch"),
        )
        for column in columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    # Merge the per-task sketches in groups first, so that the final task doesn't receive them all.
    merge_group = F.spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
    return (
        rows.withColumn("_group", merge_group)
        .groupBy("_group")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k)).alias(
                "top"
            ),
            sum_or_zero("rows").alias("total_rows"),
        )
        .select(
            "column_name", F.inline("top").alias("value", "approx_rows"), "total_rows"
        )
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_rows") >= F.col("total_rows") * (0.9 * min_share))
        )
    )


def compute_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact non-null distinct counts per table and column, including empty tables."""
    column_keys = ["table_name", "column_name"]
    all_columns = describe_columns(
        next(iter(tables.values())).sparkSession, tables
    ).select(*column_keys)
    return (
        union_by_name([value_counts(tables), all_columns])
        .groupBy(*column_keys)
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero("rows", where=F.col("value").isNull()).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
