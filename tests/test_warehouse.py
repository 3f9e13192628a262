"""Test the data model against hand-computed results and check its physical plans."""

import pytest
from pyspark.sql import functions as F

from linegauge.quality.rules import Rule, evaluate_rules, has_length, split_by_rules
from linegauge.registry import QUERIES
from linegauge.schemas import RAW_SCHEMAS
from linegauge.warehouse import marts, star
from linegauge.warehouse.cleansing import clean_log
from linegauge.warehouse.plant import Plant
from tests.support import assert_same_rows, create_df, get_physical_plan, vin

DATE_KEY = 20250102
# Synthetic rows, one for each data quality issue a report can have.
TABLES = {
    "inspection_logs": [
        (1, vin(1), "ST-1", "d1", "2025-01-02T06:00:00", 100),
        (2, vin(1), "ST-1", None, "02/01/2025 22:00:00", -500),
        (3, vin(2), "ST-2", None, "2025-01-02T05:59:59", 40),
        (4, vin(2), "ST-2", "none", "2025-01-02T13:59:59", 41),
        (5, vin(2), "ST-9", "null", "2025-01-02T14:00:00", 42),
        (6, "SHORT", "ST-2", "ERR-9", "2025-01-02T08:00:00.123", 43),
        (7, None, "ST-2", " D2 ", "31/02/2025 08:00:00", None),
        (8, vin(99), None, "D3", "02/01/2025 21:59:59", 7),
        (9, vin(1), "ST-1", "D3", "not-a-time", -9),
        (10, vin(1), "ST-1", "D2", None, 9),
    ],
    "vehicles": [(vin(1), "M1", "T1", "Red"), (vin(2), "M2", "T1", "Blue")],
    "stations": [("ST-1", "Frame", "automated"), ("ST-2", "Coat", "manual")],
    "defects": [
        ("NONE", None, "NONE"),
        ("D1", None, "MINOR"),
        ("D2", None, "MINOR"),
        ("D3", None, "CRITICAL"),
    ],
}


@pytest.fixture(scope="module")
def plant(spark) -> Plant:
    return Plant(lambda name: create_df(spark, TABLES[name], RAW_SCHEMAS[name]))


def test_fact(plant):
    assert_same_rows(
        plant.fact.drop("vin", "station_id"),
        [
            (1, "D1", DATE_KEY, 1, 100, 1),
            (2, "NONE", DATE_KEY, 3, 500, 0),
            (3, "NONE", DATE_KEY, 3, 40, 0),
            (4, "NONE", DATE_KEY, 1, 41, 0),
            (5, "UNKNOWN", DATE_KEY, 2, 42, 1),
            (6, "UNKNOWN", None, 3, 43, 1),
            (7, "UNKNOWN", None, 3, None, 1),
            (8, "D3", DATE_KEY, 2, 7, 1),
            (9, "D3", None, 3, 9, 1),
            (10, "D2", None, 3, 9, 1),
        ],
    )


def test_date_dimension_has_a_row_for_undated_inspections(plant):
    dated_rows = [(DATE_KEY, 2025, 1, 2, shift) for shift in (1, 2, 3)]
    assert_same_rows(
        star.dim_date(plant.fact), [*dated_rows, (None, None, None, None, 3)]
    )


def test_defect_marts(plant):
    defect_counts_df = marts.defect_tally(plant.fact, plant.vehicles)
    assert_same_rows(
        marts.daily_defects_by_model(defect_counts_df, plant.defects),
        [
            (DATE_KEY, "M1", 0, 1, 0, 1),
            (DATE_KEY, "M2", 0, 0, 1, 1),
            (DATE_KEY, None, 1, 0, 0, 1),
            (None, "M1", 1, 1, 0, 2),
            (None, None, 0, 0, 2, 2),
        ],
    )
    assert_same_rows(
        marts.quality_by_color(defect_counts_df, plant.defects),
        [
            (DATE_KEY, "Blue", "UNKNOWN", 1),
            (DATE_KEY, "Red", "MINOR", 1),
            (DATE_KEY, None, "CRITICAL", 1),
            (None, "Red", "CRITICAL", 1),
            (None, "Red", "MINOR", 1),
            (None, None, "UNKNOWN", 2),
        ],
    )


def test_unmatched_stations_are_grouped_into_one_bottleneck_row(plant):
    mart_df = marts.station_bottlenecks(
        marts.work_tally(plant.fact, plant.vehicles), plant.stations
    )
    assert mart_df.count() == 7
    assert_same_rows(
        mart_df.filter(F.col("station_id").isNull()),
        [(DATE_KEY, None, None, 2, 24.5, 7, 42)],
    )


def test_shift_performance_counts_fact_row_once_per_matching_master_row(plant):
    assert_same_rows(
        marts.shift_performance(marts.work_tally(plant.fact, plant.vehicles)),
        [
            (DATE_KEY, 1, 2, 1, 70.5),
            (DATE_KEY, 2, 2, 2, 24.5),
            (DATE_KEY, 3, 2, 0, 270.0),
            (None, 3, 4, 4, 20.33),
        ],
    )
    vehicles_with_duplicate_df = plant.vehicles.union(
        plant.vehicles.filter(F.col("vin") == vin(1))
    )
    mart_df = marts.shift_performance(
        marts.work_tally(plant.fact, vehicles_with_duplicate_df)
    )
    assert_same_rows(mart_df.filter("shift_number = 1"), [(DATE_KEY, 1, 3, 2, 80.33)])


def test_mean_rounds_half_up_to_two_decimals(spark, plant):
    reports = [
        (n, vin(1), "ST-1", None, "2025-01-02T06:00:00", 1 + (n == 0))
        for n in range(200)
    ]
    fact_df = star.fact_inspections(
        clean_log(
            create_df(spark, reports, RAW_SCHEMAS["inspection_logs"]), plant.defects
        )
    )
    assert (
        marts.shift_performance(marts.work_tally(fact_df, plant.vehicles))
        .first()
        .avg_processing_time_sec
        == 1.01
    )


def test_duplicate_master_codes_do_not_fan_out_log_rows(plant):
    assert_same_rows(
        clean_log(plant.log, plant.defects.union(plant.defects)), plant.cleaned_log
    )


def test_default_rules_evaluate_and_split_rows(plant):
    results_df = evaluate_rules(plant.cleaned_log).select("rule", "rows_ok")
    expected = {
        "vin_complete": 9,
        "vin_length": 8,
        "timestamp_complete": 6,
        "duration_nonnegative": 9,
    }
    assert_same_rows(results_df, expected.items())
    accepted_df, rejected_df = split_by_rules(plant.log, plant.defects)
    assert_same_rows(
        accepted_df,
        plant.cleaned_log.filter(F.col("inspection_id").isin(1, 2, 3, 4, 5, 8)),
    )
    assert_same_rows(
        rejected_df.drop("failed_rules"),
        plant.log.filter(F.col("inspection_id").isin(6, 7, 9, 10)),
    )


def test_custom_rules(plant):
    rules = [
        has_length("station_id", 4, null_passes=True),
        Rule("known_code", "defect_id", lambda c: c != "UNKNOWN"),
    ]
    assert_same_rows(
        evaluate_rules(plant.cleaned_log, rules),
        [
            ("station_id_length", "station_id", 10, 10, True),
            ("known_code", "defect_id", 10, 7, False),
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dim_date", "timestamp:string"),
        ("shift_defect_rate", "defect_id:string,timestamp:string"),
        (
            "agg_quality_by_color",
            "inspection_id:bigint,vin:string,defect_id:string,timestamp:string",
        ),
        (
            "agg_station_bottlenecks",
            "vin:string,station_id:string,timestamp:string,inspection_duration_seconds:int",
        ),
    ],
)
def test_log_is_scanned_once_with_column_pruning_and_no_sort_merge_join(
    spark, small_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert plan.count("inspection_logs.parquet") == 1
    assert f"ReadSchema: struct<{columns}>" in plan
    assert "SortMergeJoin" not in plan
