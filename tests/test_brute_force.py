"""Check queries that can't be expressed in SQL against brute-force Python implementations."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from linegauge.analytics import containment, estimates
from linegauge.models import limits, mix, routes
from linegauge.operators.iteration import SMALL_ROW_THRESHOLD
from linegauge.quality.profiling import find_heavy_hitters
from linegauge.registry import QUERIES
from linegauge.warehouse.masters import deduplicate_vehicles
from linegauge.warehouse.plant import Plant
from tests.support import (
    CLEANED_LOG_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    get_physical_plan,
    collect_rows,
    vin,
)


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def plant(spark, data_dir) -> Plant:
    return Plant.open(spark, data_dir)


@pytest.fixture(scope="module")
def log(plant) -> list:
    return plant.cleaned_log.collect()


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def filter_valid_visits(log: list) -> list:
    return [row for row in log if None not in (row.vin, row.station_id, row.timestamp)]


def expected_outbreaks(log: list, defects_df) -> list[tuple]:
    critical_ids = {
        row.defect_id
        for row in defects_df.collect()
        if row.severity_level == "CRITICAL"
    }
    findings = [
        row for row in filter_valid_visits(log) if row.defect_id in critical_ids
    ]
    components = {row.vin: {row.vin} for row in findings}
    for candidates in group_by_key(
        ((row.station_id, row.defect_id), row) for row in findings
    ).values():
        for left, right in combinations(candidates, 2):
            if abs(left.timestamp - right.timestamp) <= timedelta(hours=4):
                merged = components[left.vin] | components[right.vin]
                components.update(dict.fromkeys(merged, merged))
    return [
        (member, min(component), len(component))
        for member, component in components.items()
    ]


def test_outbreak_groups(spark, data_dir, plant, log):
    assert_same_rows(
        QUERIES["defect_outbreak_groups"](spark, data_dir),
        expected_outbreaks(log, plant.defects),
    )


def test_outbreaks_link_across_stations_only_within_time_window(
    spark, odd_plant, cluster_plans
):
    chain = [
        (0, vin(50 - n - step), f"L{n}", "D1", 1, timestamp_at(step * 14_400))
        for n in range(20)
        for step in (0, 1)
    ]
    isolated = [
        (0, vin(1), "L0", "D1", 1, timestamp_at(28_801)),
        (0, vin(2), "L0", "D2", 1, timestamp_at(0)),
    ]
    log_df = create_df(spark, chain + isolated, CLEANED_LOG_SCHEMA)
    expected = expected_outbreaks(log_df.collect(), odd_plant.defects)
    assert {size for *_, size in expected} == {1, 21}
    assert_same_rows(containment.outbreak_groups(log_df, odd_plant.defects), expected)


def expected_limits(log: list) -> list[tuple]:
    station_durations = [
        (row.station_id, row.inspection_duration_seconds) for row in log
    ]
    results = []
    for station, durations in group_by_key(
        pair for pair in station_durations if pair[1] is not None
    ).items():
        inliers, iterations = durations, 0
        while True:
            mean = Fraction(sum(inliers), len(inliers))
            variance = (
                Fraction(sum(value * value for value in inliers), len(inliers))
                - mean**2
            )
            outliers = {
                value for value in set(inliers) if (value - mean) ** 2 > 9 * variance
            }
            if not outliers:
                break
            inliers, iterations = [
                value for value in inliers if value not in outliers
            ], iterations + 1
        stddev = math.sqrt(variance)
        results.append(
            (
                station,
                len(durations),
                len(inliers),
                iterations,
                float(mean),
                stddev,
                mean + 3 * stddev,
            )
        )
    return results


def test_trimmed_limits(spark, data_dir, log):
    assert_same_rows(
        QUERIES["duration_limits_trimmed"](spark, data_dir), expected_limits(log)
    )


@pytest.mark.parametrize("small_rows", [0, SMALL_ROW_THRESHOLD])
def test_trimming_keeps_boundary_values_and_runs_to_convergence(spark, small_rows):
    durations = {
        "on the limit": [2**31 - 11] * 9 + [2**31 - 1],
        "just beyond": [2**31 - 11] * 10 + [2**31 - 1],
        "constant": [5] * 3,
        None: [1] * 30 + [4**power for power in range(1, 13)],
    }
    rows = [
        (0, None, station, "NONE", value, None)
        for station, values in durations.items()
        for value in values
    ]
    log_df = create_df(spark, rows, CLEANED_LOG_SCHEMA)
    expected = expected_limits(log_df.collect())
    assert [row[3] for row in expected] == [0, 1, 0, 12]
    assert_same_rows(
        limits.compute_trimmed_duration_limits(log_df, small_rows=small_rows), expected
    )


def expected_remaining_visits(log: list) -> list[tuple]:
    visits = sorted(
        {(row.vin, row.timestamp, row.station_id) for row in filter_valid_visits(log)}
    )
    counts = Counter(station for *_, station in visits)
    index = {station: position for position, station in enumerate(counts)}
    transitions = np.zeros((len(index), len(index)))
    for (vehicle, _, source), (next_vehicle, _, target) in pairwise(visits):
        transitions[index[source], index[target]] += vehicle == next_vehicle
    outgoing = transitions.sum(axis=1)
    solution = np.linalg.solve(np.diag(list(counts.values())) - transitions, outgoing)
    return [
        (name, counts[name], counts[name] - int(outgoing[i]), float(solution[i]))
        for name, i in index.items()
    ]


def test_remaining_visits(spark, data_dir, log):
    assert_same_rows(
        QUERIES["station_remaining_visits"](spark, data_dir),
        expected_remaining_visits(log),
    )


def test_non_core_stations_are_solved_exactly_in_few_iterations_despite_long_loops(
    spark,
):
    paths = ["ABC"] * 200 + ["ABBABC"] * 50 + ["AxBC", "AyyzC", "q", "uv" * 150]
    rows = [
        (0, vin(i), station, "NONE", 1, timestamp_at(n))
        for i, path in enumerate(paths)
        for n, station in enumerate(path)
    ]
    log_df = create_df(spark, rows, CLEANED_LOG_SCHEMA)
    with patch.object(
        routes, "_substitute", wraps=routes._substitute
    ) as substitute_spy:
        assert_same_rows(
            routes.remaining_visits(log_df, core_size=3),
            expected_remaining_visits(log_df.collect()),
        )
    assert substitute_spy.call_count <= 2


def expected_mix(log: list, vehicles_df, iterations: int) -> list[tuple]:
    models = {row.vin: row.model for row in deduplicate_vehicles(vehicles_df).collect()}

    def get_cell_key(row) -> tuple:
        hour = row.timestamp.hour if row.timestamp else 0
        return (
            row.station_id,
            models.get(row.vin),
            1 if 6 <= hour < 14 else 2 if 14 <= hour < 22 else 3,
        )

    outcomes = group_by_key((get_cell_key(row), row.defect_id != "NONE") for row in log)
    fitted = {key: float(len(defect_flags)) for key, defect_flags in outcomes.items()}
    for factor in (0, 1, 2) * iterations:
        for keys in group_by_key((key[factor], key) for key in fitted).values():
            target_total, fitted_total = sum(sum(outcomes[key]) for key in keys), sum(
                fitted[key] for key in keys
            )
            fitted.update(
                {
                    key: (
                        fitted[key] * target_total / fitted_total
                        if target_total
                        else 0.0
                    )
                    for key in keys
                }
            )
    return [
        (*key, len(defect_flags), sum(defect_flags), fitted[key])
        for key, defect_flags in outcomes.items()
    ]


def test_mix_adjustment(spark, data_dir, plant, log):
    assert_same_rows(
        QUERIES["mix_adjusted_defects"](spark, data_dir),
        expected_mix(log, plant.vehicles, 20),
    )


def test_distributed_mix_adjustment(odd_plant):
    result_df = mix.mix_adjusted_defects(
        odd_plant.cleaned_log, odd_plant.vehicles, sweeps=3, small_rows=0
    )
    assert_same_rows(
        result_df, expected_mix(odd_plant.cleaned_log.collect(), odd_plant.vehicles, 3)
    )


def test_distinct_vehicle_estimates(spark, data_dir, plant, log):
    zones = {row.station_id: row.zone_name for row in plant.stations.collect()}
    vins = defaultdict(list)
    for row in log:
        if row.vin is not None and row.timestamp:
            day = row.timestamp.date()
            period_starts = {
                "day": day,
                "week": day - timedelta(days=day.weekday()),
                "month": day.replace(day=1),
            }
            for period, start in period_starts.items():
                vins[period, start, zones.get(row.station_id)].append(row.vin)
    result = collect_rows(QUERIES["approx_distinct_vehicles"](spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(group_vins)) for key, group_vins in vins.items()],
    )
    for *key, _, estimate in result:
        exact_count = len(set(vins[tuple(key)]))
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_percentile_estimates(spark, data_dir, plant, log):
    zones = {row.station_id: row.zone_name for row in plant.stations.collect()}
    durations = defaultdict(list)
    for row in log:
        if row.inspection_duration_seconds is not None:
            zone = zones.get(row.station_id)
            for key in (
                ("station", zone, row.station_id),
                ("zone", zone, None),
                ("plant", None, None),
            ):
                durations[key].append(row.inspection_duration_seconds)
    result = collect_rows(QUERIES["approx_duration_percentiles"](spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(values)) for key, values in durations.items()],
    )
    for row in result:
        values, percentiles = np.array(durations[row[:3]]), row[4:]
        assert list(percentiles) == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert estimate in values
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1


def test_audit_sample_is_complete_unbiased_and_deterministic(
    spark, data_dir, plant, log
):
    members = {
        ((row.station_id, int(row.defect_id != "NONE")), row.inspection_id)
        for row in log
    }
    strata = group_by_key(member for member in members if member[1] is not None)
    sample_df = QUERIES["stratified_audit_sample"](spark, data_dir)
    assert "WindowGroupLimit" in get_physical_plan(sample_df)
    samples = group_by_key((row[:2], row[2:]) for row in collect_rows(sample_df))
    assert samples.keys() == strata.keys()
    below_median = []
    for key, ids in strata.items():
        sampled_ids, sample_size, median_id = (
            {row[0] for row in samples[key]},
            min(20, len(ids)),
            statistics.median(ids),
        )
        assert len(sampled_ids) == len(
            samples[key]
        ) == sample_size and sampled_ids <= set(ids)
        assert {row[1:] for row in samples[key]} == {(len(ids), len(ids) / sample_size)}
        below_median += [member < median_id for member in sampled_ids if len(ids) > 20]
    assert abs(statistics.mean(below_median) - 0.5) <= 0.03 + 2 / math.sqrt(
        len(below_median)
    )
    assert_same_rows(
        estimates.audit_sample(
            plant.cleaned_log.union(plant.cleaned_log).repartition(7)
        ),
        sample_df,
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, odd_plant):
    log_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("vin"),
        F.lit("S1").alias("station_id"),
        F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + INTERVAL 1 SECOND * id").alias(
            "timestamp"
        ),
    )
    sketches_df = estimates.daily_vehicle_summaries(log_df, odd_plant.stations)
    assert sketches_df.agg(F.max(F.length("vins"))).first()[0] < 17_000
    weekly_row = (
        estimates.distinct_vehicles(sketches_df).filter("period = 'week'").first()
    )
    assert weekly_row.approx_cars == pytest.approx(200_000, rel=0.05)


def assert_heavy_keys(result_df, rows: list, columns: list[str]) -> None:
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in columns
        if row[column] is not None
    )
    heavy_hitters = collect_rows(result_df)
    assert len({row[:2] for row in heavy_hitters}) == len(heavy_hitters)
    assert {row[:2] for row in heavy_hitters} >= {
        key for key, count in counts.items() if count * 100 >= len(rows)
    }
    for column, value, estimate, total_rows in heavy_hitters:
        assert total_rows == len(rows) and counts[column, value] >= 0.008 * len(rows)
        assert abs(estimate - counts[column, value]) <= 0.001 * len(rows)


def test_heavy_hitters(spark, data_dir, plant):
    result_df = QUERIES["approx_heavy_keys"](spark, data_dir)
    assert result_df.columns == ["column_name", "value", "approx_rows", "total_rows"]
    assert_heavy_keys(
        result_df, plant.log.collect(), ["vin", "station_id", "defect_id"]
    )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    key = (
        F.when(row_id % 100 < 40, row_id % 100)
        .when(row_id % 200 == 50, -1)
        .otherwise(row_id + 100)
    )
    df = spark.range(200_000, numPartitions=9).select(key.cast("string").alias("key"))
    assert_heavy_keys(find_heavy_hitters(df, ["key"]), df.collect(), ["key"])
