"""Audits that trace bad data to its source and show how it distorts the reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import date_key
from linegauge.functions.measures import join_matching_names, sum_or_zero, sum_columns
from linegauge.functions.timestamps import STANDARD_LAYOUTS, parse_time
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.rows import union_by_name
from linegauge.schemas import DURATION
from linegauge.sources.raw import RawTables
from linegauge.warehouse.cleansing import (
    repair_duration,
    normalize_code,
    with_listed_code,
)


def measure_cleansing_impact(raw_log: DataFrame, defects: DataFrame) -> DataFrame:
    """Count the rows changed by each cleansing step, per station."""
    code = F.col("defect_id")
    duration = F.col(DURATION)
    raw_timestamp = F.col("timestamp")
    parsed_by_fallback = F.when(
        parse_time(raw_timestamp, STANDARD_LAYOUTS[:1]).isNull(),
        parse_time(raw_timestamp, STANDARD_LAYOUTS[1:]).isNotNull(),
    )
    return (
        with_listed_code(raw_log, defects)
        .withColumn("by_fallback", parsed_by_fallback)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(code.isNull()).alias("codes_filled"),
            F.count_if(code != F.upper(code)).alias("codes_recased"),
            F.count_if(F.col("listed_code").isNull()).alias("codes_unknown"),
            F.count_if(duration < 0).alias("signs_repaired"),
            F.count_if("by_fallback").alias("fallback_times"),
            F.count_if(~F.col("by_fallback")).alias("missing_times"),
            F.avg(duration).alias("raw_avg_seconds"),
            F.avg(repair_duration(duration)).alias("clean_avg_seconds"),
        )
    )


def _count_key_matches(
    master_name: str, log_keys: DataFrame, master_keys: DataFrame
) -> DataFrame:
    """Compare two key columns by counting both in a single aggregation, which avoids skew from hot keys."""
    log_count = F.col("in_log")
    master_count = F.col("in_master")
    has_key = F.col("key").isNotNull()
    tagged_dfs = [
        log_keys.toDF("key").withColumn("in_log", F.lit(1)),
        master_keys.toDF("key").withColumn("in_master", F.lit(1)),
    ]
    is_matched = has_key & (master_count > 0)
    is_orphan = has_key & (master_count == 0)
    return (
        union_by_name(tagged_dfs)
        .groupBy("key")
        .agg(*sum_columns("in_log", "in_master"))
        .agg(
            F.lit(master_name).alias("master"),
            sum_or_zero(log_count, where=~has_key).alias("null_rows"),
            sum_or_zero(log_count, where=is_matched).alias("matched_rows"),
            sum_or_zero(log_count, where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            F.count_if(has_key & (log_count == 0)).alias("unused_keys"),
            sum_or_zero(log_count * (master_count - 1), where=is_matched).alias(
                "extra_rows"
            ),
        )
    )


def check_referential_integrity(raw: RawTables) -> DataFrame:
    """Count matched and unmatched log rows, unused keys and extra rows from join fan-out, per master table."""
    defect_codes = raw.log.select(normalize_code(F.col("defect_id")))
    return union_by_name(
        [
            _count_key_matches(
                "vehicles", raw.log.select("vin"), raw.vehicles.select("vin")
            ),
            _count_key_matches(
                "stations",
                raw.log.select("station_id"),
                raw.stations.select("station_id"),
            ),
            _count_key_matches(
                "defects", defect_codes, raw.defects.select("defect_id")
            ),
        ]
    )


def _has_conflicting_values(column: str) -> Column:
    """Return an aggregate expression that is true if ``column`` varies within a group, treating null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def find_duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return the duplicate values of ``key`` and the columns in which their rows differ.

    Keys are counted on their own first, so only rows with duplicate keys are compared in full.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = materialize_for_broadcast(
        keyed_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    return (
        lookup(keyed_df, duplicate_keys, key, "left_semi")
        .groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(
            sum_or_zero("count").alias("copies"),
            F.count("*").alias("variants"),
            join_matching_names(
                {
                    name: _has_conflicting_values(name)
                    for name in df.columns
                    if name != key
                }
            ).alias("differing"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "copies",
            "variants",
            F.col("differing").alias("differing_columns"),
        )
    )


def reconcile_layers(
    silver_log: DataFrame, gold_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return daily row and defect counts across silver, the fact table and the marts, and whether they match."""

    def select_measures(table_name: str, **measures: Column) -> DataFrame:
        return gold_tables[table_name].select(
            "date_key", *[expr.alias(name) for name, expr in measures.items()]
        )

    layer_counts = union_by_name(
        [
            silver_log.select(
                date_key(F.col("timestamp")).alias("date_key"),
                F.lit(1).alias("silver_rows"),
            ),
            select_measures(
                "fact_inspections",
                fact_rows=F.lit(1),
                fact_defective=F.col("is_defective_flag"),
            ),
            select_measures(
                "agg_shift_performance",
                shift_inspected=F.col("total_cars_inspected"),
                shift_defective=F.col("total_defective_cars"),
            ),
            select_measures(
                "agg_daily_defects_by_model", model_defects=F.col("total_defects")
            ),
            select_measures(
                "agg_quality_by_color", color_defects=F.col("defect_count")
            ),
        ]
    )
    row_count_cols = ("silver_rows", "fact_rows", "shift_inspected")
    defect_count_cols = (
        "fact_defective",
        "shift_defective",
        "model_defects",
        "color_defects",
    )
    rows_match, defects_match = (
        F.least(*cols) == F.greatest(*cols)
        for cols in (row_count_cols, defect_count_cols)
    )
    daily_totals = layer_counts.groupBy("date_key").agg(
        *sum_columns(*layer_counts.columns[1:])
    )
    return daily_totals.withColumn("balanced", rows_match & defects_match)
