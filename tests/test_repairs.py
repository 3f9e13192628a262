"""Test VIN repair, timestamp imputation and station outage detection using synthetic cases and held-out timestamps."""

import random

from pyspark.sql import functions as F

from linegauge.functions.calendar import HOUR, MINUTE, seconds_between
from linegauge.quality.devices import detect_station_outages
from linegauge.quality.repairs import estimate_missing_timestamps, propose_vin_repairs
from linegauge.warehouse.plant import Plant
from tests.support import assert_same_rows, timestamp_at, create_df


def test_malformed_vin_is_repaired_only_on_unique_match(spark):
    # Synthetic VINs and deliberately corrupted scans of them.
    vin_a = "ABCDEFGH000000011"
    vin_b = "ABCDEFGH000000012"
    vin_c = "ZYXWVUTS000000099"
    expected = {
        f" {vin_a.lower()} ": ("case_or_padding", "repaired", vin_a),
        f"{vin_c}|{vin_c}|ZYX": ("extra_text", "repaired", vin_c),
        f"{vin_a}|{vin_c}": ("extra_text", "ambiguous", None),
        vin_b[5:]: ("cut_short", "repaired", vin_b),
        vin_c[:12]: ("cut_short", "repaired", vin_c),
        vin_a[:16]: ("cut_short", "ambiguous", None),
        vin_c[6:]: ("cut_short", "repaired", vin_c),
        "": ("cut_short", "unmatched", None),
        f"I{vin_b}": ("extra_text", "repaired", vin_b),
        "ABCØØFGH000000011": ("garbled", "repaired", vin_a),
        "ØBCDEFGH00000Ø011": ("garbled", "repaired", vin_a),
        "ABCDEFGH000000013": ("none", "unmatched", None),
    }
    log_df = create_df(
        spark, [(scan,) for scan in [*expected, *expected, vin_a, None]], "vin string"
    )
    vehicles_df = create_df(
        spark, [(vin_a,), (vin_a,), (vin_b,), (vin_c,), (None,)], "vin string"
    )
    assert_same_rows(
        propose_vin_repairs(log_df, vehicles_df),
        [(scan, 2, *outcome) for scan, outcome in expected.items()],
    )


def test_held_out_timestamps_are_estimated_within_tolerance(spark, medium_dir):
    log_df = Plant.open(spark, medium_dir).timed_log
    timestamp = F.col("timestamp")
    is_held_out = F.pmod(F.xxhash64("inspection_id"), 50) == 0
    estimates_df = estimate_missing_timestamps(
        log_df.withColumn("timestamp", F.when(~is_held_out, timestamp))
    )
    is_close = F.abs(seconds_between(F.col("estimated_at"), timestamp)) <= 15 * MINUTE
    comparison_df = log_df.filter(is_held_out).join(estimates_df, "inspection_id")
    row_count, accuracy = comparison_df.agg(
        F.count(is_close), F.avg(is_close.cast("int"))
    ).first()
    assert row_count > 500 and accuracy > 0.9


def test_timestamp_estimation_ignores_clock_resets(spark):
    reports = [
        (1, timestamp_at(0)),
        (2, timestamp_at(-700_000_000)),
        (3, None),
        (4, timestamp_at(5 * MINUTE)),
        (5, None),
    ]
    log_df = create_df(spark, reports, "inspection_id long, timestamp timestamp_ntz")
    assert_same_rows(
        estimate_missing_timestamps(log_df),
        [(3, 1, timestamp_at(0)), (5, 1, timestamp_at(5 * MINUTE))],
    )


def test_only_an_outage_raises_an_alarm(spark, odd_plant):
    rng = random.Random(1)
    schema = "station_id string, timestamp timestamp_ntz"
    reports = [
        (rng.choice(["S1", "S1", "S1", "S2"]), timestamp_at(n * 20 * MINUTE))
        for n in range(6000)
    ]
    assert (
        detect_station_outages(create_df(spark, reports, schema), odd_plant.stations)
        .filter("is_alarm")
        .count()
        == 0
    )
    reports_with_outage = [
        row for n, row in enumerate(reports) if row[0] == "S1" or not 3000 <= n < 3144
    ]
    alarms_df = detect_station_outages(
        create_df(spark, reports_with_outage, schema), odd_plant.stations
    ).filter("is_alarm")
    assert_same_rows(alarms_df.select("station_id"), [("S2",)])


def test_outage_duration_counts_only_active_zone_hours(spark, odd_plant):
    active_hours = [*range(20), *range(100, 120)]
    outage_hours = {*range(3, 10), *range(12, 16), *range(110, 120)}
    reports = [("S1", timestamp_at(hour * HOUR)) for hour in active_hours]
    reports += [
        ("S2", timestamp_at(hour * HOUR))
        for hour in active_hours
        if hour not in outage_hours
    ] * 2
    log_df = create_df(spark, reports, "station_id string, timestamp timestamp_ntz")
    assert_same_rows(
        detect_station_outages(log_df, odd_plant.stations),
        [
            (
                "S2",
                "Body",
                timestamp_at(3 * HOUR),
                timestamp_at(10 * HOUR),
                7,
                6.65,
                38 * (40 / 78) ** 7,
                False,
            ),
            (
                "S2",
                "Body",
                timestamp_at(110 * HOUR),
                None,
                10,
                9.5,
                38 * (40 / 78) ** 10,
                False,
            ),
        ],
    )
