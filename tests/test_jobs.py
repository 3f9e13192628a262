"""Tests for batch job outputs, incremental updates and crash recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from linegauge.plans import backfill, dimensions
from linegauge.plans.bronze import ingest_lines, load_exports, store_profile
from linegauge.plans.gold import (
    MARTS,
    SUMMARIES,
    apply_correction_batches,
    apply_fact_corrections,
    apply_lake_corrections,
    refresh_gold,
    refresh_summaries,
    restate_vehicles,
    silver_to_gold,
)
from linegauge.plans.housekeeping import list_unreferenced_folders
from linegauge.plans.lake import FACT, Gold, Layer, Silver
from linegauge.plans.silver import (
    LoadRefusedError,
    QualityPolicy,
    bronze_to_silver,
    apply_silver_corrections,
    load_silver,
)
from linegauge.plans.workflow import run_with_quality_gate, run_workflow
from linegauge.quality.rules import is_complete
from linegauge.registry import QUERIES
from linegauge.schemas import (
    EXPORTS,
    INSPECTION_CORRECTIONS,
    INSPECTION_LOGS,
    LOG,
    MASTERS,
    VEHICLE_REVISIONS,
)
from linegauge.sources.catalog import read_tables
from linegauge.sources.raw import RawTables, write_csv
from linegauge.sources.scratch import generate_unique_name
from linegauge.sources.tables import SchemaChangeError
from linegauge.warehouse.star import dim_date, fact_inspections
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_changed_partitions,
    create_df,
    stopped_before_publishing,
    vin,
)


@pytest.fixture
def silver(spark, tmp_path) -> Silver:
    return Silver.of_lake(spark, str(tmp_path))


@pytest.fixture
def gold(spark, tmp_path) -> Gold:
    return Gold.of_lake(spark, str(tmp_path))


def override_tables(raw: RawTables, **overrides) -> RawTables:
    return RawTables(
        lambda name: overrides[name] if name in overrides else raw.table(name)
    )


def create_correction_df(
    spark, correction_id: int, inspection_id: int, timestamp: str | None
):
    row = (
        correction_id,
        datetime(2024, 4, 1),
        inspection_id,
        vin(1),
        "S1",
        "D1",
        timestamp,
        77,
    )
    return create_df(spark, [row], INSPECTION_CORRECTIONS)


def assert_summaries_current(gold: Gold) -> None:
    tables = read_tables(gold.spark, gold.folder)
    for name, summary in SUMMARIES.items():
        aggregated_df = summary.tally(tables[FACT], tables["dim_vehicle"])
        assert_same_rows(
            tables[name],
            summary.build(aggregated_df, *[tables[dim] for dim in summary.dimensions]),
        )


def test_load_persists_master_tables_and_quality_metrics_per_run(odd_plant, silver):
    for run_id in ("first", "second", "second"):
        assert load_silver(odd_plant, silver, run_id=run_id).accepted
    for name in MASTERS:
        assert_same_rows(silver.table(name).read(), odd_plant.table(name))
    assert_same_rows(silver.read_log(), odd_plant.cleaned_log)
    metric_counts_df = silver.metrics().read().groupBy("context", "run_id").count()
    assert_same_rows(metric_counts_df, [(LOG, "first", 4), (LOG, "second", 4)])


def test_schema_change_is_rejected_before_any_table_changes(odd_plant, silver):
    load_silver(odd_plant, silver)
    manifests = [silver.table(name).current for name in EXPORTS]
    with pytest.raises(SchemaChangeError):
        load_silver(
            override_tables(
                odd_plant, stations=odd_plant.stations.withColumn("floor", F.lit(1))
            ),
            silver,
        )
    assert [silver.table(name).current for name in EXPORTS] == manifests


def test_quarantine_policy_splits_valid_and_invalid_rows(odd_plant, silver):
    load_silver(odd_plant, silver, QualityPolicy.QUARANTINE)
    valid_df = odd_plant.cleaned_log.filter(F.length("vin") == 17).dropna(
        subset=odd_plant.cleaned_log.columns[-2:]
    )
    assert_same_rows(silver.read_log(), valid_df)
    assert (
        valid_df.count() + silver.quarantine(LOG).read().count()
        == odd_plant.log.count()
    )


def test_rejected_load_publishes_metrics_and_leaves_tables_unchanged(
    odd_plant, silver, gold
):
    valid_tables = override_tables(
        odd_plant,
        inspection_logs=odd_plant.log.filter(
            F.col("inspection_id").between(10_000, 10_099)
        ),
    )
    assert run_with_quality_gate(valid_tables, silver, gold.folder, "strict").accepted
    silver_manifests = [silver.table(name).current for name in EXPORTS]
    fact_manifest = gold.fact().current
    rejected_load = run_with_quality_gate(odd_plant, silver, gold.folder, "strict")
    assert not rejected_load.accepted and len(rejected_load.failed_rules) == 4
    assert [silver.table(name).current for name in EXPORTS] == silver_manifests
    assert list_unreferenced_folders(silver.log()) == []
    assert gold.fact().current == fact_manifest and gold.fact().read().count() == 100
    assert_same_rows(
        silver.metrics().read().groupBy("passed").count(), [(True, 4), (False, 4)]
    )


def test_quality_gate_accepts_custom_rules(odd_plant, silver):
    assert load_silver(
        odd_plant, silver, QualityPolicy.STRICT, [is_complete("defect_id")]
    ).accepted


def test_workflow_resumes_after_gold_crash_without_reloading_silver(
    spark, odd_plant, tmp_path, silver, gold
):
    lake = str(tmp_path)
    database = generate_unique_name("gold")
    odd_plant.export_csv(f"{lake}/bronze")
    with pytest.raises(LoadRefusedError):
        run_workflow(spark, lake, "night", database, QualityPolicy.STRICT)
    assert not silver.log().exists and not gold.fact().exists

    with stopped_before_publishing("agg_quality_by_color"):
        run_workflow(spark, lake, "night", database)
    log_manifest = silver.log().current
    assert run_workflow(spark, lake, "night", database) == ["gold", "catalog"]
    assert run_workflow(spark, lake, "night", database) == []
    assert silver.log().current == log_manifest and silver.metrics().read().count() == 7
    assert_summaries_current(gold)
    tables = read_tables(spark, gold.folder)
    assert len(tables) == 9
    for name, df in tables.items():
        assert_same_rows(spark.table(f"{database}.{name}"), df)


def test_correction_upsert_is_order_independent_crash_safe_and_idempotent(
    odd_plant, odd_dir, silver, gold
):
    load_silver(odd_plant, silver)
    corrections_df = odd_plant.corrections
    is_newer = F.col("correction_id") >= 75
    with stopped_before_publishing(LOG):
        apply_silver_corrections(silver, corrections_df, odd_plant.defects)
    assert_same_rows(silver.read_log().drop("correction_id"), odd_plant.cleaned_log)

    for batch_df in (corrections_df.filter(is_newer), corrections_df.filter(~is_newer)):
        apply_silver_corrections(silver, batch_df, odd_plant.defects)
    merged_manifest = silver.log().current
    apply_silver_corrections(silver, corrections_df, odd_plant.defects)
    assert get_changed_partitions(silver.log(), merged_manifest) == set()
    assert_matches_sql(QUERIES["silver_upsert_corrections"], silver.read_log(), odd_dir)
    null_key_df = corrections_df.filter(F.col("inspection_id").isNull()).distinct()
    assert null_key_df.count() > 0
    assert_same_rows(silver.quarantine("corrections").read(), null_key_df)

    silver_to_gold(silver.spark, silver.folder, gold.folder)
    assert_matches_sql(QUERIES["stream_apply_corrections"], gold.fact().read(), odd_dir)
    assert load_silver(odd_plant, silver).accepted


def test_refresh_overwrites_only_old_and_new_partitions_of_moved_row(
    spark, odd_plant, silver, gold
):
    run_with_quality_gate(odd_plant, silver, gold.folder, "report")
    apply_fact_corrections(
        gold,
        create_correction_df(spark, 1, 10_001, "2024-05-05T10:00:00"),
        odd_plant.defects,
    )
    refresh_summaries(gold)
    table_names = (FACT, *SUMMARIES)
    manifests = {name: gold.table(name).current for name in table_names}

    apply_fact_corrections(
        gold, create_correction_df(spark, 2, 10_001, None), odd_plant.defects
    )
    refresh_summaries(gold)
    for name in table_names:
        assert get_changed_partitions(gold.table(name), manifests[name]) == {
            "20240505",
            None,
        }
        assert "20240505" not in gold.table(name).partitions()
    assert_summaries_current(gold)

    gold.table("dim_vehicle").overwrite(odd_plant.vehicles.limit(0))
    refresh_summaries(gold)
    assert_summaries_current(gold)


def test_correction_batches_resume_after_crash_between_fact_and_mart(
    odd_plant, odd_dir, silver, gold
):
    mart = "agg_station_bottlenecks"
    run_with_quality_gate(odd_plant, silver, gold.folder, "report")
    with stopped_before_publishing(mart):
        apply_correction_batches(gold, odd_plant.corrections, [mart])
    partial_corrections_df = odd_plant.corrections.filter(
        F.dayofmonth("received_at") != 2
    )
    assert apply_correction_batches(gold, partial_corrections_df, [mart]) == [202403]
    assert apply_correction_batches(gold, odd_plant.corrections, [mart]) == [202403]
    assert apply_correction_batches(gold, odd_plant.corrections, [mart]) == []
    assert_matches_sql(
        QUERIES["mart_incremental_refresh"], gold.table(mart).read(), odd_dir
    )


def test_backfill_appends_to_date_partitions_and_is_crash_safe_and_idempotent(
    odd_plant, gold
):
    fact = gold.fact()
    backfill.store_recoverable_fact(fact, odd_plant.log, odd_plant.defects)
    initial_manifest = fact.current
    with stopped_before_publishing(FACT):
        backfill.backfill_timestamps(fact)
    assert gold.fact().current == initial_manifest

    assert backfill.backfill_timestamps(fact, extra_layouts=[]) > 0
    assert get_changed_partitions(fact, initial_manifest) == {
        None,
        "20240228",
        "20240229",
    }
    assert backfill.backfill_timestamps(fact) > 0
    assert backfill.backfill_timestamps(fact) == 0
    assert set(initial_manifest.folders) - set(fact.current.folders) == set(
        initial_manifest.folders_of([None])
    )
    unchanged_columns = [
        "inspection_id",
        "vin",
        "station_id",
        "defect_id",
        "inspection_duration_seconds",
    ]
    assert_same_rows(
        fact.read().select(unchanged_columns), odd_plant.fact.select(unchanged_columns)
    )


def test_silver_corrections_and_backfills_propagate_to_gold_incrementally(
    spark, odd_plant, silver, gold
):
    load_silver(odd_plant, silver)
    silver_to_gold(spark, silver.folder, gold.folder)
    initial_manifest = gold.fact().current

    apply_silver_corrections(
        silver,
        create_correction_df(spark, 1, 30_000, "2024/06/07 15:00"),
        odd_plant.defects,
    )
    backfill.backfill_timestamps(silver.log(), ["yyyy/MM/dd HH:mm"])
    with stopped_before_publishing(FACT):
        refresh_gold(spark, silver.folder, gold.folder)
    refresh_gold(spark, silver.folder, gold.folder)
    assert get_changed_partitions(gold.fact(), initial_manifest) == {
        None,
        "20240228",
        "20240229",
        "20240607",
    }
    assert_same_rows(
        gold.fact().read([20240607]),
        [(30_000, vin(1), "S1", "D1", 20240607, 2, 77, 1, 1)],
    )
    assert_same_rows(
        gold.fact().read(), fact_inspections(silver.read_log(), keep=["correction_id"])
    )

    refreshed_manifest = gold.fact().current
    refresh_gold(spark, silver.folder, gold.folder)
    assert gold.fact().current == refreshed_manifest


def test_first_correction_after_workflow_rewrites_only_affected_partitions(
    spark, odd_plant, tmp_path, silver, gold
):
    odd_plant.export_csv(f"{tmp_path}/bronze")
    run_workflow(spark, str(tmp_path), "night", last_stage="gold")
    tables = [silver.log(), *map(gold.table, (FACT, *SUMMARIES))]
    with stopped_before_publishing("agg_shift_performance"):
        apply_lake_corrections(
            silver, gold, create_correction_df(spark, 1, 10_001, "2024-05-05T10:00:00")
        )
    refresh_gold(spark, silver.folder, gold.folder)
    for table in tables:
        assert get_changed_partitions(table.reopen(), table.current) == {
            "20240229",
            "20240505",
        }
    assert_summaries_current(gold)


def test_malformed_export_retains_all_rows_and_counts_parse_errors(
    spark, odd_plant, tmp_path, silver
):
    # Synthetic export with an unclosed quote, a non-numeric ID and two non-numeric durations.
    lines = [
        f"{n},{vin(n)},S1,,2024-01-01T07:00:00,{'long' if n > 998 else 30}"
        for n in range(1, 1001)
    ]
    lines[9], lines[19] = (
        f'10,"{vin(10)},S1,,2024-01-01T07:00:00,30',
        f"twenty{lines[19][2:]}",
    )
    (tmp_path / f"{LOG}.csv").write_text(
        "\n".join([",".join(INSPECTION_LOGS.names), *lines])
    )
    for name in MASTERS:
        write_csv(odd_plant.table(name), f"{tmp_path}/{name}.csv")

    assert (
        "record_readable"
        in bronze_to_silver(spark, str(tmp_path), silver.folder).failed_rules
    )
    assert silver.read_log().count() == 1000
    timestamped_vins_df = silver.read_log().dropna(subset="timestamp").select("vin")
    assert_same_rows(
        timestamped_vins_df, [(vin(n),) for n in range(1, 1001) if n != 10]
    )
    parse_errors_df = (
        silver.metrics()
        .read()
        .filter("rule LIKE '%readable'")
        .selectExpr("rule", "rows_total - rows_ok")
    )
    expected_counts = {
        "record": 1,
        "inspection_id": 1,
        "inspection_duration_seconds": 2,
    }
    assert_same_rows(
        parse_errors_df,
        [(f"{prefix}_readable", count) for prefix, count in expected_counts.items()],
    )
    assert silver.log().read().filter("inspection_id IS NULL").first().unread_cells == {
        "inspection_id": "twenty"
    }

    bronze_to_silver(spark, str(tmp_path), silver.folder, QualityPolicy.QUARANTINE)
    assert (silver.read_log().count(), silver.quarantine(LOG).read().count()) == (
        996,
        4,
    )


def test_duplicate_rows_leave_deduplicated_gold_tables_unchanged(
    spark, odd_plant, silver, gold
):
    load_silver(odd_plant, silver)
    silver_to_gold(spark, silver.folder, gold.folder, deduplicate=True)
    initial_tables = read_tables(spark, gold.folder)
    assert_same_rows(initial_tables["dim_date"], dim_date(odd_plant.fact))

    duplicated_log_df = odd_plant.log.union(
        odd_plant.log.filter("inspection_id % 3 = 0")
    )
    load_silver(override_tables(odd_plant, inspection_logs=duplicated_log_df), silver)
    refresh_gold(spark, silver.folder, gold.folder)
    for name, df in read_tables(spark, gold.folder).items():
        assert_same_rows(df, initial_tables[name])


def test_vehicle_revision_restates_only_affected_partitions_and_leaves_fact_unchanged(
    spark, odd_plant, silver, gold
):
    def create_revision_df(revision_id: int, day: int, color: str):
        return create_df(
            spark,
            [(revision_id, datetime(2024, 4, day), vin(101), "Brio", None, color)],
            VEHICLE_REVISIONS,
        )

    run_with_quality_gate(odd_plant, silver, gold.folder, "report")
    fact, marts = gold.fact(), list(map(gold.table, MARTS))
    with stopped_before_publishing("agg_quality_by_color"):
        restate_vehicles(gold, create_revision_df(1, 9, "Teal"))
    restate_vehicles(gold, create_revision_df(1, 9, "Teal"))
    assert [get_changed_partitions(mart.reopen(), mart.current) for mart in marts] == [
        {"20240229"}
    ] * 4

    marts = [mart.reopen() for mart in marts]
    restate_vehicles(gold, create_revision_df(2, 8, "Outdated"))
    assert [mart.reopen().current for mart in marts] == [mart.current for mart in marts]
    restate_vehicles(gold, odd_plant.revisions)
    assert (
        gold.table("dim_vehicle").read().filter(F.col("vin") == vin(101)).first().color
        == "Teal"
    )
    assert gold.fact().current == fact.current
    assert_summaries_current(gold)


def test_reports_accept_csv_exports_and_silver_as_sources(
    spark, small_dir, tmp_path, silver
):
    raw = RawTables.open(spark, small_dir)
    export_dir = str(tmp_path / "bronze")
    raw.export_csv(export_dir)
    load_silver(raw, silver)
    for name in ("agg_daily_defects_by_model", "zone_shift_bottlenecks"):
        for source_dir in (export_dir, silver.folder):
            assert_matches_sql(
                QUERIES[name], QUERIES[name](spark, source_dir), small_dir
            )
    with pytest.raises(ValueError, match="raw log"):
        QUERIES["cleansing_impact_audit"](spark, silver.folder)


def test_vehicle_revision_upsert_is_independent_of_batching(odd_plant, odd_dir, gold):
    for remainder in (2, 0, 1, 0):
        batch_df = odd_plant.revisions.filter(F.col("revision_id") % 3 == remainder)
        table = dimensions.merge_vehicle_revisions(gold, odd_plant.vehicles, batch_df)
    assert_matches_sql(QUERIES["dim_vehicle_upsert"], table.read(), odd_dir)


def test_vehicle_summaries_overwrite_only_the_input_day(odd_plant, gold):
    log_df = odd_plant.timed_log
    before_df = (
        dimensions.store_vehicle_summaries(gold, log_df, odd_plant.stations)
        .read()
        .drop("vins")
    )
    leap_day_gate_df = log_df.filter("station_id = 'S5' AND day(timestamp) = 29")
    after_df = (
        dimensions.store_vehicle_summaries(gold, leap_day_gate_df, odd_plant.stations)
        .read()
        .drop("vins")
    )
    assert_same_rows(after_df, before_df.filter("day(day) <> 29 OR zone_name = 'Gate'"))


def test_rejected_lines_preserve_raw_text(spark, odd_plant, tmp_path):
    accepted, rejected = ingest_lines(odd_plant.csv_lines, Layer(spark, str(tmp_path)))
    rejected_df = rejected.read().drop("status")
    assert rejected_df.count() > 10 and accepted.read().count() > 10
    assert_same_rows(
        rejected_df, odd_plant.csv_lines.join(rejected_df, "line_id", "left_semi")
    )


def test_profiling_writes_side_outputs(spark, odd_plant, tmp_path):
    output = Layer(spark, str(tmp_path))
    store_profile(odd_plant, output)
    assert output.table("columns").read().count() == 16
    assert [output.table(f"sample_{name}").read().count() for name in EXPORTS] == [
        5
    ] * 4
    assert [
        "/" in row.timestamp
        for row in output.table("slash_timestamps").read().collect()
    ] == [True] * 10
