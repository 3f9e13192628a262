"""Named entry points for the batch jobs.

Each runs a job on the raw tables in ``data_dir``, writes to a new lake in the shared checkpoint
directory, and returns the job's persisted output.
"""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.analytics.estimates import distinct_vehicles
from linegauge.functions.measures import sum_or_zero, sum_columns
from linegauge.operators.rows import union_by_name
from linegauge.plans import backfill, bronze, dimensions, publish, workflow
from linegauge.plans import gold as gold_jobs
from linegauge.plans import silver as silver_jobs
from linegauge.plans.lake import FACT, Gold, Layer, Silver
from linegauge.quality.audits import reconcile_layers
from linegauge.quality.csv_exports import OK
from linegauge.quality.profiling import compute_column_counts, build_column_inventory
from linegauge.quality.rules import evaluate_rules
from linegauge.schemas import DURATION, INSPECTION_LOGS, LOG
from linegauge.session import run_concurrently
from linegauge.sources.catalog import read_tables, register_tables
from linegauge.sources.scratch import (
    materialize,
    new_scratch_path,
    generate_unique_name,
)
from linegauge.warehouse.marts import SHIFT_KEYS
from linegauge.warehouse.plant import Plant

# Names of the defect count and duration columns across the gold tables.
_DEFECT_COUNTS = (
    "is_defective_flag",
    "total_defects",
    "defect_count",
    "total_defective_cars",
)
_DURATIONS = (DURATION, "avg_inspection_time", "avg_processing_time_sec")


def _create_layers(spark: SparkSession) -> tuple[Silver, Gold]:
    lake_path = new_scratch_path(spark, "lake")
    return Silver.of_lake(spark, lake_path), Gold.of_lake(spark, lake_path)


def _load_silver(spark: SparkSession, data_dir: str) -> tuple[Silver, Gold]:
    silver, gold = _create_layers(spark)
    silver_jobs.load_silver(Plant.open(spark, data_dir), silver)
    return silver, gold


def _build_layers(
    spark: SparkSession, data_dir: str, deduplicate: bool = False
) -> tuple[Silver, Gold]:
    silver, gold = _load_silver(spark, data_dir)
    gold_jobs.silver_to_gold(spark, silver.folder, gold.folder, deduplicate)
    return silver, gold


def _compute_daily_totals(gold: Gold, table_names: Sequence[str]) -> DataFrame:
    """Return the row count, defect total and duration total per date for each of the given gold tables."""

    def aggregate_table(table_name: str) -> DataFrame:
        df = gold.table(table_name).read()

        def sum_first_present(candidates: Sequence[str]) -> Column:
            return next(
                (F.sum(column) for column in candidates if column in df.columns),
                F.lit(None),
            )

        return df.groupBy(F.lit(table_name).alias("table_name"), "date_key").agg(
            F.count("*").alias("row_count"),
            sum_first_present(_DEFECT_COUNTS).cast("long").alias("defect_total"),
            sum_first_present(_DURATIONS).cast("double").alias("seconds_total"),
        )

    return union_by_name(map(aggregate_table, table_names))


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports and return every data line, either parsed by header name or marked as rejected."""
    lines = Plant.open(spark, data_dir).csv_lines
    accepted, rejected = bronze.ingest_lines(
        lines, Layer(spark, new_scratch_path(spark, "bronze"))
    )
    ingested_df = union_by_name(
        [accepted.read().withColumn("status", F.lit(OK)), rejected.read()]
    )
    return ingested_df.select("line_id", "file_id", "status", *INSPECTION_LOGS.names)


def bronze_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables: row counts, distinct and orphan codes, min/max durations and nonstandard timestamps."""
    return bronze.store_profile(
        Plant.open(spark, data_dir), Layer(spark, new_scratch_path(spark, "profile"))
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleansing job on CSV exports of the raw tables and return the silver log."""
    export_path = new_scratch_path(spark, "bronze")
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    Plant.open(spark, data_dir).export_csv(export_path)
    silver_jobs.bronze_to_silver(spark, export_path, silver.folder)
    return silver.read_log()


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on the cleaned log and return the published results."""
    results = evaluate_rules(Plant.open(spark, data_dir).timed_log)
    metrics_table = Silver(spark, new_scratch_path(spark, "silver")).metrics()
    return silver_jobs.publish_rule_results(
        metrics_table, results, LOG, generate_unique_name("run")
    )


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver under the quarantine policy and return the rejected raw rows with their failed rules."""
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    silver_jobs.load_silver(
        Plant.open(spark, data_dir), silver, silver_jobs.QualityPolicy.QUARANTINE
    )
    return silver.quarantine(LOG).read()


def silver_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections into the silver log and return the updated log."""
    plant, (silver, _) = Plant.open(spark, data_dir), _load_silver(spark, data_dir)
    silver_jobs.apply_silver_corrections(silver, plant.corrections, plant.defects)
    return silver.read_log()


def csv_exports_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the additional CSV exports into the silver log and return the updated log."""
    silver, _ = _load_silver(spark, data_dir)
    bronze.load_exports(Plant.open(spark, data_dir).csv_lines, silver)
    return silver.read_log()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the modelling job and return the columns, row count and defect total of each of its nine tables."""

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        defect_total = next(
            (sum_or_zero(column) for column in _DEFECT_COUNTS if column in df.columns),
            F.lit(None),
        )
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            defect_total.cast("long").alias("defect_total"),
        )

    _, gold = _build_layers(spark, data_dir)
    return union_by_name(
        summarize_table(name, df)
        for name, df in read_tables(spark, gold.folder).items()
    )


def gold_catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover and register the gold tables, then list their columns as exposed by the catalog."""
    _, gold = _build_layers(spark, data_dir)
    database = generate_unique_name("gold")
    table_names = register_tables(spark, gold.folder, database)
    return build_column_inventory(
        {name: spark.table(f"{database}.{name}") for name in table_names}
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row and defect counts across the stored silver log, fact table and marts."""
    silver, gold = _build_layers(spark, data_dir)
    return reconcile_layers(silver.read_log(), read_tables(spark, gold.folder))


def bronze_to_gold_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the workflow after silver, resume it, and return monthly shift totals from the registered mart."""
    lake_path = new_scratch_path(spark, "lake")
    database = generate_unique_name("gold")
    run_id = generate_unique_name("run")
    Plant.open(spark, data_dir).export_csv(posixpath.join(lake_path, "bronze"))
    workflow.run_workflow(spark, lake_path, run_id, database, last_stage="silver")
    workflow.run_workflow(spark, lake_path, run_id, database)
    return (
        spark.table(f"{database}.agg_shift_performance")
        .groupBy(
            (F.col("date_key") / 100).cast("int").alias("month_key"), "shift_number"
        )
        .agg(
            F.count("*").alias("days"),
            *sum_columns("total_cars_inspected", "total_defective_cars"),
        )
    )


def quality_gated_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the silver, quarantine and gold row counts under each quality policy."""
    plant = Plant.open(spark, data_dir)

    def run_with_policy(policy: silver_jobs.QualityPolicy) -> DataFrame:
        silver, gold = _create_layers(spark)
        workflow.run_with_quality_gate(plant, silver, gold.folder, policy)
        tables = {
            "silver_rows": silver.log(),
            "quarantined_rows": silver.quarantine(LOG),
            "fact_rows": gold.fact(),
        }
        counts = {
            name: table.read().count() if table.exists else 0
            for name, table in tables.items()
        }
        return (
            silver.metrics()
            .read()
            .agg(
                F.lit(policy.value).alias("policy"),
                F.count_if(~F.col("passed")).cast("int").alias("failed_rules"),
                *[
                    F.lit(count).cast("long").alias(name)
                    for name, count in counts.items()
                ],
                F.lit(tables["fact_rows"].exists).alias("gold_built"),
            )
        )

    return union_by_name(
        run_concurrently(
            spark,
            *[partial(run_with_policy, policy) for policy in silver_jobs.QualityPolicy],
        )
    )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station bottleneck mart after monthly correction batches, each refreshing only affected dates."""
    (_, gold), mart = _build_layers(spark, data_dir), "agg_station_bottlenecks"
    gold_jobs.apply_correction_batches(
        gold, Plant.open(spark, data_dir).corrections, [mart]
    )
    return gold.table(mart).read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate monthly silver corrections to gold by date and return daily totals of the date-keyed tables."""
    silver, gold = _build_layers(spark, data_dir)
    gold_jobs.apply_lake_corrections(
        silver, gold, Plant.open(spark, data_dir).corrections
    )
    return _compute_daily_totals(gold, [FACT, *gold_jobs.SUMMARIES])


def gold_deduplicated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from deduplicated inspections and return daily totals of the fact table and marts."""
    _, gold = _build_layers(spark, data_dir, deduplicate=True)
    return _compute_daily_totals(gold, [FACT, *gold_jobs.MARTS])


def gold_vehicle_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marts' daily defects by model and by colour before and after the vehicle master is revised."""
    _, gold = _build_layers(spark, data_dir)
    mart_measures = {
        "model": ("agg_daily_defects_by_model", "total_defects"),
        "color": ("agg_quality_by_color", "defect_count"),
    }

    def read_mart_snapshots(measure_alias: str) -> list[DataFrame]:
        return [
            gold.table(mart)
            .read()
            .select(F.lit(attribute), "date_key", attribute, measure)
            .toDF("attribute", "date_key", "value", measure_alias)
            for attribute, (mart, measure) in mart_measures.items()
        ]

    before_dfs = read_mart_snapshots("defects_before")
    gold_jobs.restate_vehicles(gold, Plant.open(spark, data_dir).revisions)
    combined_df = union_by_name([*before_dfs, *read_mart_snapshots("defects_after")])
    return combined_df.groupBy("attribute", "date_key", "value").agg(
        *sum_columns("defects_before", "defects_after")
    )


def open_format_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column counts of the published tables, read as plain Parquet, before and after corrections."""
    plant, (silver, gold) = Plant.open(spark, data_dir), _load_silver(spark, data_dir)

    def build_and_publish(load_number: int) -> DataFrame:
        gold_jobs.silver_to_gold(spark, silver.folder, gold.folder)
        table_paths = publish.publish_lake(spark, posixpath.dirname(silver.folder))
        counts = compute_column_counts(
            {name: spark.read.parquet(path) for name, path in table_paths.items()}
        )
        return materialize(counts.select(F.lit(load_number).alias("load_number"), "*"))

    initial_counts = build_and_publish(1)
    silver_jobs.apply_silver_corrections(silver, plant.corrections, plant.defects)
    return initial_counts.unionByName(build_and_publish(2))


def fact_timestamp_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per day and shift before and after a backfill that accepts more timestamp formats."""
    plant = Plant.open(spark, data_dir)
    fact = Gold(spark, new_scratch_path(spark, "gold")).fact()
    backfill.store_recoverable_fact(fact, plant.log, plant.defects)
    before_df = fact.read().select(*SHIFT_KEYS, F.lit(1).alias("rows_before"))
    backfill.backfill_timestamps(fact)
    after_df = fact.read().select(*SHIFT_KEYS, F.lit(1).alias("rows_after"))
    return (
        union_by_name([before_df, after_df])
        .groupBy(*SHIFT_KEYS)
        .agg(*sum_columns("rows_before", "rows_after"))
    )


def dim_vehicle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revisions into the vehicle dimension and return the current row for each VIN."""
    plant = Plant.open(spark, data_dir)
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    return dimensions.merge_vehicle_revisions(
        gold, plant.vehicles, plant.revisions
    ).read()


def dim_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each vehicle with its validity period (SCD Type 2)."""
    plant = Plant.open(spark, data_dir)
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    return dimensions.store_vehicle_history(
        gold, plant.vehicles, plant.revisions
    ).read()


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per zone by day, week and month from stored daily sketches."""
    plant = Plant.open(spark, data_dir)
    gold = Gold(spark, new_scratch_path(spark, "gold"))
    return distinct_vehicles(
        dimensions.store_vehicle_summaries(gold, plant.timed_log, plant.stations).read()
    )
