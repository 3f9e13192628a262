"""Named queries that run the models. ``data_dir`` holds the raw tables or a silver layer.

Supervised models are trained on the rows before :data:`HOLDOUT_START` and saved in the shared checkpoint directory.
They then score the rows from that day onwards, returning predictions alongside the actual outcomes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.models import drift, forecast, inspections, limits, mix, regimes, routes
from linegauge.sources.scratch import new_scratch_path
from linegauge.sources.tables import Table
from linegauge.warehouse.plant import Plant

HOLDOUT_START = date(2024, 3, 1)


def _train_and_score(
    spark: SparkSession, data_dir: str, kind: str, also_scored: Column | bool = False
) -> DataFrame:
    model = inspections.MODELS[kind]
    model_path = new_scratch_path(spark, f"{kind}_model")
    examples = model.examples(Plant.open(spark, data_dir))
    is_held_out = inspections.starts_on_or_after(HOLDOUT_START)
    model.train(examples.filter(~is_held_out), model_path)
    return model.score(examples.filter(is_held_out | also_scored), model_path)


def defect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each inspection finds a defect, from data available before it starts."""
    return _train_and_score(spark, data_dir, "risk")


def inspection_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each inspection from its station, vehicle and shift."""
    return _train_and_score(spark, data_dir, "duration")


def unknown_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a defect is critical, for unknown codes and held-out defects of known severity."""
    return _train_and_score(
        spark, data_dir, "severity", also_scored=F.col("is_critical").isNull()
    )


def daily_defect_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily defects two weeks ahead."""
    plant = Plant.open(spark, data_dir)
    return forecast.forecast_daily_defects(
        plant.cleaned_log, plant.stations, HOLDOUT_START
    )


def station_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station days into five operating regimes by average duration and defect rate."""
    centroid_table = Table(spark, new_scratch_path(spark, "regime_means"))
    return regimes.cluster_station_days(
        Plant.open(spark, data_dir).cleaned_log, centroid_table
    )


def mix_adjusted_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed defects with those expected from station, model and shift effects alone."""
    plant = Plant.open(spark, data_dir)
    return mix.mix_adjusted_defects(plant.cleaned_log, plant.vehicles)


def duration_limits_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's duration limits after iteratively trimming three-sigma outliers."""
    return limits.compute_trimmed_duration_limits(Plant.open(spark, data_dir).timed_log)


def station_remaining_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of remaining inspections for a vehicle at each station."""
    return routes.remaining_visits(Plant.open(spark, data_dir).timed_log)


def station_drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each station's episodes of longer durations or more defects, with their start, end and top defect code."""
    plant = Plant.open(spark, data_dir)
    return drift.detect_drift_episodes(plant.cleaned_log, plant.stations)
