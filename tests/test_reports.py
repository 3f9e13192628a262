"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from linegauge.analytics.containment import containment_suspects
from linegauge.analytics.pace import busy_time
from linegauge.analytics.segments import kpi_cube
from linegauge.analytics.throughput import (
    direct_run_rate,
    lead_times,
    repair_effectiveness,
)
from linegauge.functions.calendar import DAY, HOUR
from linegauge.models.inspections import build_risk_examples
from linegauge.quality.devices import (
    find_double_scans,
    compute_gauge_metrics,
    measure_late_arrivals,
)
from linegauge.schemas import VEHICLES
from tests.support import (
    CLEANED_LOG_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    vin,
)

NOON = 12 * HOUR
MONDAY = date(2024, 1, 1)
FRIDAY = date(2024, 1, 5)
GAUGE_VIN_NUMBER = 99


def make_cleaned_report(
    vehicle, station="S1", second=NOON, code="NONE", seconds=30, number=1
) -> tuple:
    """Build a cleaned log row. ``vehicle`` is an integer to generate a VIN from, or the VIN as scanned."""
    scanned_vin = vin(vehicle) if isinstance(vehicle, int) else vehicle
    return (
        number,
        scanned_vin,
        station,
        code,
        seconds,
        None if second is None else timestamp_at(second),
    )


GAUGE_RUNS = [
    make_cleaned_report(
        GAUGE_VIN_NUMBER,
        "S1",
        NOON + day * DAY,
        "D3" if day == 0 else "NONE",
        number=day,
    )
    for day in range(5)
]


@pytest.fixture
def log_of(spark):
    return lambda *rows: create_df(spark, rows, CLEANED_LOG_SCHEMA)


@pytest.fixture
def vehicles(spark):
    return create_df(
        spark,
        [
            (vin(vin_number), "Aster", None, None)
            for vin_number in (1, 2, 3, 4, GAUGE_VIN_NUMBER)
        ],
        VEHICLES,
    )


def test_only_listed_vehicles_reaching_exit_zone_are_finished(
    log_of, vehicles, odd_plant
):
    defect_free_rows = [
        make_cleaned_report(1),
        make_cleaned_report(1, "S5", NOON + 100),
        make_cleaned_report(4),
        make_cleaned_report(4, "S5", NOON + 300),
    ]
    undated_defect_rows = [
        make_cleaned_report(2),
        make_cleaned_report(2, "S2", None, "D3"),
        make_cleaned_report(2, "S5", NOON + 500),
    ]
    log_df = log_of(
        *defect_free_rows,
        *undated_defect_rows,
        make_cleaned_report(3),
        make_cleaned_report(vin(1)[:9], "S5"),
        make_cleaned_report("NO TIME", second=None),
        *GAUGE_RUNS
    )
    assert_same_rows(
        direct_run_rate(log_df, vehicles, odd_plant.stations),
        [
            (MONDAY, "Aster", "finished", 3, 2, 2 / 3),
            (MONDAY, "Aster", "unfinished", 1, 1, 1.0),
            (MONDAY, None, "unlisted", 1, 1, 1.0),
            (None, None, "unlisted", 1, 1, 1.0),
            (FRIDAY, "Aster", "gauge_body", 1, 0, 0.0),
        ],
    )
    assert_same_rows(
        lead_times(log_df, vehicles, odd_plant.stations, exit_zone="Gate"),
        [
            ("Aster", "finished", False, 2, 100, 300),
            ("Aster", "finished", True, 1, 500, 500),
            ("Aster", "unfinished", False, 1, 0, 0),
            (None, "unlisted", False, 1, 0, 0),
            ("Aster", "gauge_body", True, 1, 4 * DAY, 4 * DAY),
        ],
    )


def test_repair_effectiveness_counts_each_defect_code_and_only_its_first_repair(
    log_of, odd_plant
):
    multi_defect_rows = [
        make_cleaned_report(1, code="D1"),
        make_cleaned_report(1, code="D3"),
        make_cleaned_report(1, code="D3"),
    ]
    second_repair_rows = [
        make_cleaned_report(1, second=NOON + 10, code="D3"),
        make_cleaned_report(1, second=NOON + 20),
    ]
    not_reinspected_rows = [
        make_cleaned_report(2, code="D1"),
        make_cleaned_report(2, "S2", NOON + 10),
    ]
    assert_same_rows(
        repair_effectiveness(
            log_of(
                *multi_defect_rows,
                *second_repair_rows,
                *not_reinspected_rows,
                *GAUGE_RUNS
            ),
            odd_plant.defects,
        ),
        [
            ("D1", "CRITICAL", False, 2, 1, 1, 0, 0, 1.0),
            ("D3", "MINOR", False, 1, 1, 0, 1, 1, 0.0),
            ("D3", "MINOR", True, 1, 1, 1, 0, 0, 1.0),
        ],
    )


def test_duplicates_do_not_affect_gauge_body_detection_or_false_alarm_count(log_of):
    lowercase_vin_rows = [
        (inspection_id, scanned_vin.lower(), *rest)
        for inspection_id, scanned_vin, *rest in GAUGE_RUNS
    ]
    log_df = log_of(
        *[make_cleaned_report(1, "S2", code="D1")] * 100,
        *GAUGE_RUNS,
        GAUGE_RUNS[0],
        *lowercase_vin_rows
    )
    assert_same_rows(compute_gauge_metrics(log_df), [("S1", 5, 1, 0.2, 30.0, 0.0)])
    assert_same_rows(
        compute_gauge_metrics(log_df, [vin(1)]), [("S2", 1, 1, 1.0, 30.0, 0.0)]
    )


def test_history_features_exclude_visits_with_same_timestamp(
    log_of, vehicles, odd_plant
):
    log_df = log_of(
        make_cleaned_report(1, "S1", code="D1"),
        make_cleaned_report(1, "S2"),
        make_cleaned_report(1, "S3"),
        make_cleaned_report(1, "S5", NOON + 1),
    )
    examples_df = build_risk_examples(log_df, vehicles, odd_plant.stations).select(
        "timestamp", "visits_so_far", "earlier_defects"
    )
    assert_same_rows(
        examples_df,
        [(timestamp_at(NOON), "0", "0")] * 3 + [(timestamp_at(NOON + 1), "2", "1")],
    )


def test_busy_time_merges_overlaps_and_assigns_intervals_to_start_date(log_of):
    adjacent_rows = [
        make_cleaned_report(1, second=0, seconds=10),
        make_cleaned_report(1, second=0, seconds=10),
        make_cleaned_report(2, second=10, seconds=10),
    ]
    nested_rows = [
        make_cleaned_report(None, second=100, seconds=50),
        make_cleaned_report(None, second=100, seconds=50),
        make_cleaned_report(3, second=110, seconds=5),
    ]
    ignored_rows = [
        make_cleaned_report(4, second=50, seconds=0),
        make_cleaned_report(4, second=None),
        make_cleaned_report(4, None),
        make_cleaned_report(4, seconds=None),
    ]
    log_df = log_of(
        *adjacent_rows,
        *nested_rows,
        *ignored_rows,
        make_cleaned_report(5, "S2", DAY - 1, seconds=60),
        make_cleaned_report(6, "S2", DAY)
    )
    assert_same_rows(
        busy_time(log_df),
        [
            ("S1", MONDAY, 4, 70, 80, 2),
            ("S2", MONDAY, 1, 60, 0, 1),
            ("S2", date(2024, 1, 2), 1, 30, 0, 1),
        ],
    )


def test_containment_flags_passes_within_hour_before_critical_defect_on_another_vehicle(
    log_of, odd_plant
):
    defect_rows = [
        make_cleaned_report(1, second=DAY, code="D1"),
        make_cleaned_report(1, second=DAY, code="D2"),
        make_cleaned_report(2, second=DAY + 10, code="D1"),
    ]
    passed_rows = [
        make_cleaned_report(vin_number, second=DAY - seconds_before)
        for vin_number, seconds_before in [
            (3, HOUR + 1),
            (4, HOUR),
            (5, 5),
            (5, 5),
            (1, 5),
            (6, 0),
        ]
    ]
    log_df = log_of(
        *defect_rows,
        *passed_rows,
        make_cleaned_report(7, "S2", DAY - 5),
        make_cleaned_report(8, "S2", DAY, "D3")
    )
    assert_same_rows(
        containment_suspects(log_df, odd_plant.defects),
        [
            (vin(vin_number), "S1", timestamp_at(DAY - seconds_before), count)
            for vin_number, seconds_before, count in [
                (4, HOUR, 1),
                (5, 5, 2),
                (1, 5, 1),
                (6, 0, 1),
            ]
        ],
    )


def test_late_arrival_lag_uses_strictly_smaller_ids_and_exclusive_thresholds(log_of):
    lags = [
        (1, 0),
        (1, 2 * DAY),
        (2, 0),
        (3, HOUR),
        (3, HOUR),
        (4, HOUR + 1),
        (5, DAY),
        (6, DAY + 1),
    ]
    reports = [
        make_cleaned_report(1, second=3 * DAY - lag, number=inspection_id)
        for inspection_id, lag in lags
    ]
    log_df = log_of(
        *reports,
        make_cleaned_report(1, number=None),
        make_cleaned_report(1, second=None, number=7),
        make_cleaned_report(1, None, 0, number=8)
    )
    assert_same_rows(
        measure_late_arrivals(log_df),
        [("S1", 8, 5, 3, 1, DAY + 1), (None, 1, 0, 0, 0, 0)],
    )


def test_kpi_cube_counts_distinct_vehicles_and_distinguishes_nulls_from_subtotals(
    log_of, vehicles, odd_plant
):
    log_df = log_of(
        make_cleaned_report(1, seconds=10),
        make_cleaned_report(1, "S5", code="D1", seconds=20),
        make_cleaned_report(None, "S77", None, seconds=None),
    )
    cube_df = kpi_cube(log_df, vehicles, odd_plant.stations)
    assert cube_df.count() == 8 * 3 + 7 * 2 + 1
    assert_same_rows(
        cube_df.filter("rollup_mask IN (2, 13, 15)"),
        [
            (2, 202401, 1, None, "Aster", 2, 1, 1, 15.0),
            (2, None, 3, None, None, 1, 0, 0, None),
            (13, None, None, "Body", None, 1, 0, 1, 10.0),
            (13, None, None, "Gate", None, 1, 1, 1, 20.0),
            (13, None, None, None, None, 1, 0, 0, None),
            (15, None, None, None, None, 3, 1, 1, 15.0),
        ],
    )


def test_double_scan_requires_two_distinct_ids_for_one_visit(log_of):
    double_scan_rows = [
        make_cleaned_report(1, number=5),
        make_cleaned_report(1, number=5),
        make_cleaned_report(1, code="D3", number=9),
    ]
    ignored_rows = [
        make_cleaned_report(2),
        make_cleaned_report(2),
        make_cleaned_report(2, number=None),
        make_cleaned_report(3, second=None),
        make_cleaned_report(3, second=None, number=2),
    ]
    assert_same_rows(
        find_double_scans(log_of(*double_scan_rows, *ignored_rows)),
        [(vin(1), "S1", timestamp_at(NOON), 5, 9, 3, True)],
    )
