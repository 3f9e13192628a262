"""ML model tests: holdout accuracy, no leakage of future data, and default predictions without training rows."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linegauge.models import drift, forecast, regimes
from linegauge.models.queries import HOLDOUT_START
from linegauge.quality import recommendations
from linegauge.quality.rules import evaluate_rules
from linegauge.registry import QUERIES
from linegauge.sources.tables import Table
from linegauge.warehouse.masters import with_station
from linegauge.warehouse.plant import Plant
from tests.odd_tables import HOT_VIN, generate_edge_case_tables
from tests.support import (
    CLEANED_LOG_SCHEMA,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    vin,
    write_tables,
)

HOLDOUT_FILTER = f"timestamp >= TIMESTAMP_NTZ'{HOLDOUT_START}'"
VISIT_KEY_COLUMNS = ["vin", "station_id", "timestamp"]


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def write_tables_with_log(folder, log_rows: list[tuple]) -> str:
    return write_tables(
        folder, {**generate_edge_case_tables(), "inspection_logs": log_rows}
    )


def test_risk_model_separates_defects_and_is_calibrated(spark, medium_dir):
    result = to_pandas(QUERIES["defect_risk_model"](spark, medium_dir))
    assert len(result) > 5000 and result.risk.between(0, 1).all()
    assert compute_roc_auc(result.defective, result.risk) >= 0.65
    assert abs(result.risk.mean() - result.defective.mean()) <= 0.02


def test_risk_model_scores_every_visit_without_label_leakage(
    spark, tmp_path, cluster_plans
):
    results = {}
    for code in ("NONE", "D1"):
        latest_rows = [
            (1, HOT_VIN, station, code, f"2024-03-20T10:00:0{second}", 9)
            for station in "AB"
            for second in (0, 1)
        ]
        data_dir = write_tables_with_log(
            tmp_path / code,
            generate_edge_case_tables()["inspection_logs"] + latest_rows,
        )
        results[code] = QUERIES["defect_risk_model"](spark, data_dir)
    visits = (
        Plant.open(spark, data_dir)
        .cleaned_log.dropna(subset=VISIT_KEY_COLUMNS)
        .where(HOLDOUT_FILTER)
        .groupBy(VISIT_KEY_COLUMNS)
    )
    assert_same_rows(
        results["D1"].drop("risk"),
        visits.agg(F.max((F.col("defect_id") != "NONE").cast("int"))),
    )
    baseline_risks, defect_risks = (
        {row[:3]: row[4] for row in collect_rows(result)} for result in results.values()
    )
    changed_timestamps = {
        timestamp.isoformat()
        for (*key, timestamp), risk in baseline_risks.items()
        if abs(risk - defect_risks[*key, timestamp]) > 1e-9
    }
    assert changed_timestamps <= {"2024-03-20T10:00:01"}


def test_duration_model_beats_median_baseline(spark, medium_dir):
    result = to_pandas(QUERIES["inspection_duration_model"](spark, medium_dir))
    train_df = (
        Plant.open(spark, medium_dir)
        .timed_log.dropna(subset=VISIT_KEY_COLUMNS)
        .where(f"NOT {HOLDOUT_FILTER}")
    )
    median = train_df.agg(F.median("inspection_duration_seconds")).first()[0]
    mae = (result.predicted_seconds - result.actual_seconds).abs().mean()
    assert (
        len(result) > 5000
        and mae <= 0.5 * (result.actual_seconds - median).abs().mean()
    )


def test_duration_model_scores_every_timed_visit_once(spark, odd_dir, odd_plant):
    result = QUERIES["inspection_duration_model"](spark, odd_dir)
    visits_df = (
        odd_plant.timed_log.where(HOLDOUT_FILTER)
        .groupBy(VISIT_KEY_COLUMNS)
        .agg(F.min("inspection_duration_seconds"))
        .dropna()
    )
    assert_same_rows(result.drop("predicted_seconds"), visits_df)
    assert to_pandas(result).predicted_seconds.between(0, 2**31).all()


def test_severity_model_separates_critical_from_minor(spark, medium_dir):
    result = to_pandas(QUERIES["unknown_severity_model"](spark, medium_dir))
    labelled = result.dropna()
    assert len(labelled) > 500 and result.p_critical.between(0, 1).all()
    assert compute_roc_auc(labelled.is_critical, labelled.p_critical) >= 0.8


def test_severity_model_scores_holdout_and_unknown_cases_without_using_defect_code(
    spark, tmp_path
):
    same_visit_rows = [
        (1, vin(1), "S1", code, "2024-03-20T10:00:00", 50)
        for code in ("D1", "D3", "what?")
    ]
    data_dir = write_tables_with_log(
        tmp_path, generate_edge_case_tables()["inspection_logs"] + same_visit_rows
    )
    result = QUERIES["unknown_severity_model"](spark, data_dir)
    cases_df = Plant.open(spark, data_dir).cleaned_log.select(
        *VISIT_KEY_COLUMNS, "defect_id", "inspection_duration_seconds"
    )
    scoring_filter = f"defect_id = 'UNKNOWN' OR ({HOLDOUT_FILTER} AND defect_id IN ('D1', 'D2', 'D3', 'TÜRE'))"
    assert_same_rows(
        result.drop("is_critical", "p_critical"),
        cases_df.dropna().where(scoring_filter).distinct(),
    )
    scored_rows = result.where("day(inspected_at) = 20").collect()
    assert {row.is_critical for row in scored_rows} == {1, 0, None} and len(
        {row.p_critical for row in scored_rows}
    ) == 1


@pytest.mark.parametrize(
    ("name", "default"),
    [
        ("defect_risk_model", 0.5),
        ("inspection_duration_model", 0.0),
        ("unknown_severity_model", 0.5),
    ],
)
def test_models_predict_with_zero_or_one_training_row(spark, tmp_path, name, default):
    holdout_row, train_row = (
        (1, vin(1), "S1", "D1", timestamp, 50)
        for timestamp in ("2024-03-01T00:00:00", "2024-02-29T23:59:59")
    )
    [untrained_prediction] = collect_rows(
        QUERIES[name](spark, write_tables_with_log(tmp_path / "none", [holdout_row]))
    )
    assert untrained_prediction[-1] == default
    [trained_prediction] = collect_rows(
        QUERIES[name](
            spark, write_tables_with_log(tmp_path / "one", [holdout_row, train_row])
        )
    )
    assert default < trained_prediction[-1] <= 50


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    plant = Plant.open(spark, medium_dir)
    defects_df = with_station(
        plant.cleaned_log.where("defect_id <> 'NONE'"), plant.stations, "zone_name"
    )
    daily_counts_df = defects_df.groupBy(
        "zone_name", F.col("timestamp").cast("date")
    ).count()
    counts = {(zone, day): count for zone, day, count in daily_counts_df.collect()}
    result = QUERIES["daily_defect_forecast"](spark, medium_dir)
    error = naive_error = 0
    for zone, day, actual, predicted in result.collect():
        assert actual == counts.get((zone, day), 0) and predicted >= 0
        same_weekday = HOLDOUT_START + timedelta(
            days=(day - HOLDOUT_START).days % 7 - 7
        )
        error += abs(actual - predicted)
        naive_error += abs(actual - counts.get((zone, same_weekday), 0))
    assert result.count() == 14 * len(
        {zone for zone, day in counts if day and day < HOLDOUT_START}
    )
    assert error <= naive_error
    train_only_result = forecast.forecast_daily_defects(
        plant.cleaned_log.where(f"NOT {HOLDOUT_FILTER}"), plant.stations, HOLDOUT_START
    )
    assert_same_rows(
        train_only_result.drop("actual_defects"), result.drop("actual_defects")
    )


def test_forecast_repeats_weekly_pattern_despite_clock_reset(spark, odd_plant):
    weekly_pattern = [4, 4, 4, 4, 2, 1, 0]
    reports = [
        (0, None, "S1", "D1", 1, timestamp_at(day * 86_400))
        for day in range(28)
        for _ in range(weekly_pattern[day % 7])
    ]
    invalid_timestamp_reports = [
        (0, None, "S77", "D1", 1, timestamp_at(-3_000_000_000)),
        (0, None, "S5", "D1", 1, None),
    ]
    log_df = create_df(spark, reports + invalid_timestamp_reports, CLEANED_LOG_SCHEMA)
    result = forecast.forecast_daily_defects(
        log_df, odd_plant.stations, date(2024, 1, 29)
    )
    forecasts_by_zone = (
        to_pandas(result.fillna("none").orderBy("day"))
        .groupby("zone_name")
        .forecast_defects.agg(list)
    )
    assert forecasts_by_zone.to_dict() == {
        "Body": pytest.approx(weekly_pattern * 2),
        "none": pytest.approx([0] * 14),
    }


def test_clusters_are_compact_and_centroids_are_persisted(spark, medium_dir, tmp_path):
    centroids_table = Table(spark, str(tmp_path / "means"))
    result = to_pandas(
        regimes.cluster_station_days(
            Plant.open(spark, medium_dir).cleaned_log, centroids_table
        )
    )
    features = result[["avg_seconds", "defect_rate"]]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(result.cluster).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_squared_distances = squared_distances[
        np.arange(len(points)), result.cluster
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert assigned_squared_distances.sum() <= 0.4 * (points**2).to_numpy().sum()
    stored_df = centroids_table.read().select(
        "cluster", "standard_avg_seconds", "standard_defect_rate"
    )
    assert_same_rows(stored_df, centroids.itertuples(name=None))


@pytest.mark.parametrize("durations", [[30], [30, 30], [30, 90]])
def test_clustering_handles_fewer_points_than_clusters(spark, tmp_path, durations):
    reports = [
        (0, None, f"S{n}", None, "2024-01-01T00:00:00", -seconds)
        for n, seconds in enumerate(durations)
    ]
    result = QUERIES["station_day_clusters"](
        spark, write_tables_with_log(tmp_path, [*reports, (None,) * 6])
    ).collect()
    assert sorted(row.avg_seconds for row in result) == durations
    assert len({row.cluster for row in result}) == len(set(durations))


def test_drift_detection_finds_only_injected_episodes(spark, odd_plant):
    rng = random.Random(8)
    reports = [
        (0, None, None, "D1", None, timestamp_at(0)),
        (0, None, "S1", "D1", 5, None),
    ]
    reports.append((0, None, "S5", "NONE", 10**6, timestamp_at(9)))
    for station in ("S1", "S2", "S5"):
        for second in range(0, 480 * 3600, 400):
            has_defect_drift = station == "S1" and 100 <= second / 3600 < 130
            has_duration_drift = station == "S2" and second / 3600 >= 450
            code = (
                "D2"
                if has_defect_drift and rng.random() < 0.3
                else rng.choices(["NONE", "D1", "D3"], [90, 5, 5])[0]
            )
            reports.append(
                (
                    0,
                    None,
                    station,
                    code,
                    round(rng.lognormvariate(4.5 if has_duration_drift else 4, 0.3)),
                    timestamp_at(second),
                )
            )
    episodes_df = drift.detect_drift_episodes(
        create_df(spark, reports, CLEANED_LOG_SCHEMA), odd_plant.stations
    ).orderBy("station_id")
    defect_episode, duration_episode = episodes_df.collect()

    def is_near_hour(timestamp, hour: int) -> bool:
        return abs(timestamp - timestamp_at(hour * 3600)) <= timedelta(hours=3)

    assert (
        defect_episode.station_id,
        defect_episode.zone_name,
        defect_episode.signal,
    ) == ("S1", "Body", drift.MORE_DEFECTS)
    assert (
        is_near_hour(defect_episode.started_at, 100)
        and is_near_hour(defect_episode.ended_at, 130)
        and not defect_episode.is_ongoing
    )
    assert (
        defect_episode.leading_code == "D2"
        and defect_episode.episode_level > 2.5 * defect_episode.usual_level
    )
    assert (
        duration_episode.station_id,
        duration_episode.signal,
        duration_episode.is_ongoing,
    ) == ("S2", drift.SLOWER_WORK, True)
    assert is_near_hour(
        duration_episode.started_at, 450
    ) and duration_episode.episode_level == pytest.approx(90, rel=0.1)


def test_drift_episodes_do_not_overlap(spark, medium_dir):
    episodes = to_pandas(
        QUERIES["station_drift_episodes"](spark, medium_dir)
    ).sort_values("started_at")
    assert len(episodes) > 10 and (episodes.episode_level > episodes.usual_level).all()
    assert not (
        episodes.groupby(["station_id", "signal"]).ended_at.shift()
        > episodes.started_at
    ).any()


def test_recommendations_include_existing_cleansing_steps_and_rules(spark, small_dir):
    recommendations_df = QUERIES["quality_rule_recommendation"](spark, small_dir).where(
        "table_name = 'inspection_logs'"
    )
    recommended_actions = set(
        collect_rows(recommendations_df.select("column_name", "action", "parameter"))
    )
    assert recommended_actions >= {
        ("vin", "is_complete", None),
        ("vin", "has_length", "17"),
        ("timestamp", "is_complete", None),
        ("timestamp", "parse_time", "dd/MM/yyyy HH:mm:ss"),
        ("inspection_duration_seconds", "is_nonnegative", None),
        ("inspection_duration_seconds", "absolute_value", None),
        ("defect_id", "fill_missing", "NONE"),
        ("defect_id", "unify_case", None),
        ("defect_id", "label_unlisted", "defects"),
    }
    assert not recommended_actions & {
        ("defect_id", "is_complete", None),
        ("vin", "is_unique", None),
    }


def test_recommended_rule_failure_counts_match_rows_affected(spark):
    rows = [(f"K{n:03d}", n, n - 50, None) for n in range(100)] + [
        (None, -1, 0, None),
        (" k001", None, 0, None),
    ]
    parts_df = create_df(
        spark, rows, "code string, weight int, offset int, remark string"
    )
    recommendations_df = recommendations.recommend({"parts": parts_df})
    assert_same_rows(
        recommendations_df.where("action <> 'is_unique'").select(
            "column_name", "action", "rows_affected"
        ),
        [
            ("code", "is_complete", 1),
            ("code", "has_length", 1),
            ("code", "trim", 1),
            ("weight", "is_complete", 1),
            ("weight", "is_nonnegative", 1),
            ("weight", "absolute_value", 1),
            ("offset", "is_complete", 0),
        ],
    )
    results = evaluate_rules(
        parts_df, recommendations.to_rules(recommendations_df, "parts")
    )
    expected_failures = {
        "code_complete": 1,
        "code_length": 1,
        "weight_complete": 1,
        "weight_nonnegative": 1,
    }
    assert_same_rows(
        results.where("NOT passed").selectExpr("rule", "rows_total - rows_ok"),
        expected_failures.items(),
    )
