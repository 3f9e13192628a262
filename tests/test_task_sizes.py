"""Task count, not task size, scales with the input log, and results are independent of the task count."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.analytics import flow
from linegauge.analytics.pace import busy_time
from linegauge.models import inspections, routes
from linegauge.operators import tasks
from linegauge.operators.skew import preaggregate_hot_keys
from linegauge.plans.silver import bronze_to_silver
from linegauge.quality import profiling, recommendations
from linegauge.quality.recommendations import recommend
from linegauge.registry import QUERIES
from linegauge.session import get_shuffle_partitions
from linegauge.sources.raw import write_csv
from linegauge.sources.sizes import estimate_input_bytes
from tests.support import (
    CLEANED_LOG_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
    vin,
)


@pytest.fixture
def small_tasks(spark, odd_plant, monkeypatch) -> int:
    """Lower the bytes per task so the edge-case log needs more tasks than cores, and return the minimum task count."""
    min_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        tasks, "INPUT_BYTES_PER_TASK", estimate_input_bytes(odd_plant.log) // min_tasks
    )
    return min_tasks


def get_fixed_shuffle_partition_counts(df: DataFrame, key: str) -> list[int]:
    """Return the partition counts of shuffles whose first key is ``key`` and that AQE cannot coalesce."""
    return list(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#.*, (\d+)\), REPARTITION_BY_NUM",
                get_physical_plan(df),
            ),
        )
    )


def test_task_count_scales_with_input_size(spark):
    rows_per_task = tasks.INPUT_BYTES_PER_TASK // 8
    task_counts = [
        tasks.task_count(spark.range(rows_per_task * count))
        for count in (0, 1000, 6000)
    ]
    assert task_counts == [spark.sparkContext.defaultParallelism, 1000, 6000]
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert tasks.task_count(unknown_size_df) == get_shuffle_partitions(spark)


def test_only_hot_keys_are_preaggregated_before_shuffle(spark):
    id_col = F.col("id")
    df = spark.range(20_000).select(
        F.when(id_col < 2, "rare").when(id_col % 2 == 0, "hot").alias("key")
    )
    preaggregated_df = preaggregate_hot_keys(
        df, ["key"], lambda hot_df: hot_df.distinct()
    )
    assert_same_rows(preaggregated_df, [("rare",), ("rare",), ("hot",), (None,)])


def test_cube_does_not_expand_vehicle_rows_for_subtotals(spark, odd_dir, small_tasks):
    query = QUERIES["plant_kpi_cube"]
    cube_df = query(spark, odd_dir)
    assert not re.search(
        r"\) (Generate|Expand).*\nInput .*\bvin#", get_physical_plan(cube_df)
    )
    assert min(get_fixed_shuffle_partition_counts(cube_df, "vin")) >= small_tasks
    assert_matches_sql(query, cube_df, odd_dir)


def test_risk_examples_are_enriched_with_history_and_vehicle_data_in_small_tasks(
    odd_plant, request
):
    tables = odd_plant.cleaned_log, odd_plant.vehicles, odd_plant.stations
    expected = collect_rows(inspections.build_risk_examples(*tables))
    min_tasks = request.getfixturevalue("small_tasks")
    request.getfixturevalue("cluster_plans")
    with patch.object(
        inspections, "materialize", wraps=inspections.materialize
    ) as materialize_spy:
        examples_df = inspections.build_risk_examples(*tables)
    assert (
        min(
            get_fixed_shuffle_partition_counts(
                materialize_spy.call_args_list[0].args[0], "vin"
            )
        )
        >= min_tasks
    )
    assert (
        min(get_fixed_shuffle_partition_counts(examples_df, "vin"))
        >= examples_df.sparkSession.sparkContext.defaultParallelism
    )
    assert_same_rows(examples_df, expected)


def test_transitions_are_computed_in_small_tasks(spark, odd_dir, small_tasks):
    query = QUERIES["station_transitions"]
    transitions_df = query(spark, odd_dir)
    assert min(get_fixed_shuffle_partition_counts(transitions_df, "vin")) >= small_tasks
    assert_matches_sql(query, transitions_df, odd_dir)


def test_skewed_vin_is_deduplicated_and_sorted_in_small_tasks(spark, monkeypatch):
    reports = [
        (0, vin(0), "AB"[n % 2], "NONE", 1, timestamp_at(30 * n)) for n in range(6000)
    ]
    log_df = create_df(spark, reports * 2, CLEANED_LOG_SCHEMA)
    min_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        tasks, "INPUT_BYTES_PER_TASK", estimate_input_bytes(log_df) // min_tasks
    )
    transitions_df = flow.station_transitions(log_df)
    shuffles = re.findall(
        r"hashpartitioning\(vin#.*(timestamp|_piece)#\w+, (\d+)\), (\w+)",
        get_physical_plan(transitions_df),
    )
    assert {key for key, _, _ in shuffles} == {"timestamp", "_piece"}
    assert all(
        int(num_partitions) >= min_tasks and origin == "REPARTITION_BY_NUM"
        for _, num_partitions, origin in shuffles
    )
    expected = [("A", "B", 3000, 1, 30.0, 30), ("B", "A", 2999, 1, 30.0, 30)]
    assert_same_rows(transitions_df, expected)
    assert_same_rows(
        flow.station_transitions(
            create_df(spark, reports + reports[:1] * 6000, CLEANED_LOG_SCHEMA)
        ),
        expected,
    )


def test_remaining_visits_computes_transitions_in_small_tasks(spark, monkeypatch):
    vehicle_routes = ["AB", "ABAB"]
    reports = [
        (0, vin(car), station, "NONE", 1, timestamp_at(n))
        for car, route in enumerate(vehicle_routes)
        for n, station in enumerate(route)
    ]
    log_df = create_df(spark, reports * 20, CLEANED_LOG_SCHEMA)
    min_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        tasks, "INPUT_BYTES_PER_TASK", estimate_input_bytes(log_df) // min_tasks
    )
    with patch.object(
        routes, "materialize", wraps=routes.materialize
    ) as materialize_spy:
        assert_same_rows(
            routes.remaining_visits(log_df), [("A", 3, 0, 2.0), ("B", 3, 2, 1.0)]
        )
    assert (
        min(
            get_fixed_shuffle_partition_counts(
                materialize_spy.call_args_list[0].args[0], "vin"
            )
        )
        >= min_tasks
    )


def test_single_day_of_skewed_vin_is_split_into_buckets_for_sorting(spark):
    reports = [
        (0, vin(0), "AB"[n % 2], "NONE", 1, timestamp_at(10 * n)) for n in range(8640)
    ]
    with patch.object(
        flow, "with_neighbour", wraps=flow.with_neighbour
    ) as with_neighbour_spy:
        remaining_df = routes.remaining_visits(
            create_df(spark, reports, CLEANED_LOG_SCHEMA)
        )
    visits_df, _, bucket_col, *_ = with_neighbour_spy.call_args.args
    assert (
        max(count for _, count in visits_df.groupBy(bucket_col).count().collect())
        <= len(reports) // 24
    )
    assert_same_rows(remaining_df, [("A", 4320, 0, 8639.0), ("B", 4320, 1, 8638.0)])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_column_counts_avoid_explode_for_large_tables(
    spark, tmp_path, monkeypatch, file_format
):
    schema = "id long, `shop.note` string, time timestamp_ntz, share double"
    path = str(tmp_path / "rows")
    rows = [
        (i, [None, "", "a", "A"][i % 4], timestamp_at(i // 2), None) for i in range(40)
    ]
    create_df(spark, [*rows, (None, "a", None, 0.5)], schema).write.save(
        path, file_format
    )
    df = spark.read.load(path, file_format, schema)
    monkeypatch.setattr(profiling, "SMALL_TABLE_BYTES", -1)
    counts_df = profiling.compute_column_counts(
        {"full": df, "empty": df.filter("id < 0")}
    )
    assert "explode" not in get_physical_plan(counts_df)
    expected = [
        ("id", 41, 1, 40),
        ("shop.note", 41, 10, 3),
        ("time", 41, 1, 20),
        ("share", 41, 40, 1),
    ]
    assert_same_rows(
        counts_df,
        [("full", *row) for row in expected]
        + [("empty", row[0], 0, 0, 0) for row in expected],
    )


def test_busy_time_is_computed_in_small_tasks(spark, odd_dir, small_tasks):
    query = QUERIES["station_busy_time"]
    busy_time_df = query(spark, odd_dir)
    assert min(
        get_fixed_shuffle_partition_counts(busy_time_df, "station_id")
    ) >= small_tasks and "ENSURE_REQUIREMENTS" not in get_physical_plan(busy_time_df)
    assert_matches_sql(query, busy_time_df, odd_dir)


def test_back_to_back_inspections_do_not_increase_peak_concurrency(spark):
    reports = [
        (0, vin(car), "A", "NONE", 60, timestamp_at(3540 + 60 * (car // 20)))
        for car in range(40)
    ]
    log_df = create_df(
        spark,
        [*reports, *reports, (0, None, "A", "NONE", 5, timestamp_at(3700))],
        CLEANED_LOG_SCHEMA,
    )
    assert_same_rows(
        busy_time(log_df), [("A", timestamp_at(0).date(), 41, 125, 40, 20)]
    )


def test_high_cardinality_values_are_counted_in_small_tasks(
    odd_plant, small_tasks, monkeypatch
):
    tables = odd_plant.exports()
    expected_counts = collect_rows(profiling.value_counts(tables))
    expected_recommendations = collect_rows(recommend(tables))
    monkeypatch.setattr(profiling, "SMALL_TABLE_BYTES", -1)
    counts_df = profiling.value_counts(tables)
    assert max(get_fixed_shuffle_partition_counts(counts_df, "value")) >= small_tasks
    assert_same_rows(counts_df, expected_counts)
    assert_same_rows(recommend(tables), expected_recommendations)


def test_string_values_are_grouped_once_in_small_tasks(spark, monkeypatch):
    vins = [vin(car) for car in range(60)]
    reports = list(enumerate([*vins, *vins, vin(0).lower(), vin(99), None]))
    cars_df = create_df(spark, [(known_vin,) for known_vin in vins], "vin string")
    log_df = create_df(spark, reports, "id long, vin string")
    min_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(
        tasks, "INPUT_BYTES_PER_TASK", estimate_input_bytes(log_df) // min_tasks
    )
    with patch.object(
        recommendations, "materialize", wraps=recommendations.materialize
    ) as materialize_spy:
        recommendations_df = recommend({"log": log_df, "cars": cars_df})
    shuffles = re.findall(
        r"hashpartitioning\(.*(?:word|_groupingexpression)#\d+, (\d+)\), (\w+)",
        get_physical_plan(recommendations_df),
    )
    assert shuffles and all(
        int(num_partitions) >= min_tasks and origin == "REPARTITION_BY_NUM"
        for num_partitions, origin in shuffles
    )
    assert "Condition : isnull(spelling#" in get_physical_plan(
        materialize_spy.call_args.args[0]
    )
    string_recommendations_df = recommendations_df.filter(
        F.col("action").isin("unify_case", "is_listed", "label_unlisted")
    )
    assert_same_rows(
        string_recommendations_df.select(
            "table_name", "column_name", "action", "rows_affected", "rows_total"
        ),
        [
            ("log", "vin", action, 1, 123)
            for action in ("unify_case", "is_listed", "label_unlisted")
        ],
    )


def test_integer_keys_are_checked_against_master_table(spark):
    parts_df = create_df(
        spark, [(f"part {i}", i) for i in range(41)], "name string, bin long"
    )
    recommendations_df = recommend(
        {"parts": parts_df, "bins": spark.range(40).toDF("bin")}
    ).filter("action = 'is_listed'")
    assert_same_rows(
        recommendations_df.select("column_name", "parameter", "rows_affected"),
        [("bin", "bins", 1)],
    )


def test_write_csv_limits_records_per_file_within_a_partition(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1), str(tmp_path / "rows"))
    record_counts = [
        len(file.read_text().splitlines()) - 1
        for file in (tmp_path / "rows").glob("*.csv")
    ]
    assert sum(record_counts) == 600_000 and max(record_counts) <= 250_000


def test_audit_sample_is_independent_of_task_count(spark, odd_dir, request):
    query = QUERIES["stratified_audit_sample"]
    expected = collect_rows(query(spark, odd_dir))
    min_tasks = request.getfixturevalue("small_tasks")
    request.getfixturevalue("cluster_plans")
    sample_df = query(spark, odd_dir)
    assert min(get_fixed_shuffle_partition_counts(sample_df, "stratum")) >= min_tasks
    assert_same_rows(sample_df, expected)
