"""Inspection-level models: defect risk, inspection duration, and the severity of unknown defect codes.

Each model has three functions: one builds examples from the cleaned log, one trains and saves the model,
and one scores examples with a saved model.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegauge.analytics.flow import apply_vehicle_windows
from linegauge.functions.calendar import HOUR, shift_number, time_slot
from linegauge.functions.measures import is_defective, is_known_defect, sum_columns
from linegauge.models.training import train_classifier, train_regressor, with_prediction
from linegauge.operators.lookup import lookup
from linegauge.operators.ordered import with_running_aggregates
from linegauge.operators.tasks import task_count
from linegauge.schemas import CRITICAL, DURATION, MINOR, UNKNOWN
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import VISIT_KEYS, filter_visits
from linegauge.warehouse.masters import with_severity, with_station, with_vehicle
from linegauge.warehouse.plant import Plant

CONTEXT_FEATURES = (
    "station_id",
    "zone_name",
    "inspection_type",
    "model",
    "trim",
    "shift",
)
RISK_FEATURES = (
    *CONTEXT_FEATURES,
    "paint_in_zone",
    "earlier_defects",
    "visits_so_far",
    "station_trend",
)
SEVERITY_FEATURES = (*CONTEXT_FEATURES, "log_seconds")

_TREND_HOURS = 8
_MAX_EARLIER_DEFECTS = 4


def starts_on_or_after(day: date) -> Column:
    """Return a predicate that matches examples timestamped on or after ``day``."""
    return F.col("timestamp") >= F.lit(day).cast("timestamp_ntz")


def _with_context_features(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add the vehicle, station and shift features available before the inspection starts."""
    vehicle_log = with_vehicle(
        log, vehicles, "model", "trim", "color", tasks=task_count(log)
    )
    enriched = with_station(vehicle_log, stations, "zone_name", "inspection_type")
    return enriched.withColumns(
        {
            "shift": shift_number(F.col("timestamp")).cast("string"),
            "paint_in_zone": F.concat("color", F.lit(" in "), "zone_name"),
        }
    )


def _compute_station_trends(visits: DataFrame) -> DataFrame:
    """Compute the log ratio of recent defects to the historical baseline, per station and hour."""
    by_hour = Window.partitionBy("station_id").orderBy("hour")
    recent = by_hour.rangeBetween(-_TREND_HOURS, -1)
    history = by_hour.rangeBetween(Window.unboundedPreceding, -1)
    expected = (
        F.sum("visits").over(recent)
        * F.sum("defective").over(history)
        / F.sum("visits").over(history)
    )
    # Additive smoothing (+2) keeps low-volume hours near zero. Rounding to 0.25 lets training aggregate examples.
    trend = (
        F.round(4 * F.log((F.sum("defective").over(recent) + 2) / (expected + 2))) / 4
    )
    hourly_counts = visits.groupBy("station_id", "hour").agg(
        F.count("*").alias("visits"), *sum_columns("defective")
    )
    return hourly_counts.select("station_id", "hour", trend.alias("station_trend"))


def _with_vehicle_history(outcomes: DataFrame, piece: Column | None) -> DataFrame:
    """Return one row per visit, with binned counts of the vehicle's visits and defects in strictly earlier seconds."""
    visits = outcomes.groupBy(*VISIT_KEYS).agg(F.max("defective").alias("defective"))
    # To avoid leakage, each visit is counted by a separate row that sorts after the vehicle's visits in that second.
    increment = F.col("counts")
    timeline = with_running_aggregates(
        visits.withColumn("counts", F.explode(F.lit([0, 1]))),
        keys=["vin"],
        piece=piece,
        order=["timestamp", increment, "station_id"],
        measures={
            "defects": (F.sum, increment * F.col("defective")),
            "visits": (F.sum, increment),
        },
        tasks=task_count(outcomes),
    )
    return timeline.filter(increment == 0).select(
        *visits.columns,
        F.least("defects", F.lit(_MAX_EARLIER_DEFECTS))
        .cast("string")
        .alias("earlier_defects"),
        F.floor(F.log2(F.col("visits") + 1)).cast("string").alias("visits_so_far"),
    )


def build_risk_examples(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one example per visit, labelled ``defective``. Features use only outcomes from strictly before the visit."""
    outcomes = log.select(*VISIT_KEYS, is_defective().cast("int").alias("defective"))
    visits = materialize(apply_vehicle_windows(outcomes, _with_vehicle_history))
    hourly = visits.withColumn("hour", time_slot(F.col("timestamp"), HOUR))
    trends = materialize(_compute_station_trends(hourly))
    examples = lookup(
        _with_context_features(hourly, vehicles, stations),
        trends,
        ["station_id", "hour"],
    )
    return examples.select("vin", "timestamp", "defective", *RISK_FEATURES)


def train_risk(examples: DataFrame, path: str) -> None:
    """Train a classifier for the probability that a visit finds a defect."""
    train_classifier(examples, RISK_FEATURES, F.col("defective"), path, shrinkage=10)


def score_risk(examples: DataFrame, path: str) -> DataFrame:
    """Return each visit's actual outcome and predicted ``risk``."""
    scored = with_prediction(examples, path, "risk")
    return scored.select(
        "vin",
        "station_id",
        F.col("timestamp").alias("inspected_at"),
        "defective",
        "risk",
    )


def build_duration_examples(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build one example per timed visit, with its minimum reported duration as ``actual_seconds``."""
    timed = filter_visits(log.filter(F.col(DURATION).isNotNull()))
    visits = materialize(
        timed.groupBy(*VISIT_KEYS).agg(F.min(DURATION).alias("actual_seconds"))
    )
    return _with_context_features(visits, vehicles, stations).select(
        "vin", "timestamp", *CONTEXT_FEATURES, "actual_seconds"
    )


def train_duration(examples: DataFrame, path: str) -> None:
    """Train a regressor on log duration, which makes effects multiplicative and dampens stuck-timer outliers."""
    train_regressor(
        examples, CONTEXT_FEATURES, F.log1p("actual_seconds"), path, shrinkage=1
    )


def score_duration(examples: DataFrame, path: str) -> DataFrame:
    """Return each visit's actual and predicted duration in seconds."""
    predicted = F.greatest(F.expm1("log_seconds"), F.lit(0.0)).alias(
        "predicted_seconds"
    )
    scored = with_prediction(examples, path, "log_seconds")
    return scored.select(
        "vin",
        "station_id",
        F.col("timestamp").alias("inspected_at"),
        "actual_seconds",
        predicted,
    )


def build_severity_examples(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame, defects: DataFrame
) -> DataFrame:
    """Build deduplicated examples of timed defects: critical (``is_critical`` 1), minor (0) or unknown code (null)."""
    severity = F.col("severity_level")
    label = F.when(
        is_known_defect() & severity.isin(CRITICAL, MINOR),
        (severity == CRITICAL).cast("int"),
    )
    defect_rows = (
        with_severity(log.filter(is_defective() & F.col(DURATION).isNotNull()), defects)
        .withColumn("is_critical", label)
        .filter(F.col("is_critical").isNotNull() | (F.col("defect_id") == UNKNOWN))
    )
    return materialize(
        filter_visits(_with_context_features(defect_rows, vehicles, stations))
        .select(
            "vin",
            "timestamp",
            "defect_id",
            F.col(DURATION).alias("duration_seconds"),
            "is_critical",
            *CONTEXT_FEATURES,
        )
        .distinct()
        .withColumn("log_seconds", F.round(F.log1p("duration_seconds"), 1))
    )


def train_severity(examples: DataFrame, path: str) -> None:
    """Train a critical-defect classifier on the labelled examples. The defect code is not used as a feature."""
    label = F.col("is_critical")
    train_classifier(
        examples.filter(label.isNotNull()), SEVERITY_FEATURES, label, path, shrinkage=1
    )


def score_severity(examples: DataFrame, path: str) -> DataFrame:
    """Return each example's label, if any, and its predicted probability ``p_critical``."""
    return with_prediction(examples, path, "p_critical").select(
        "vin",
        "station_id",
        F.col("timestamp").alias("inspected_at"),
        "defect_id",
        "duration_seconds",
        "is_critical",
        "p_critical",
    )


@dataclass(frozen=True)
class InspectionModel:
    """A model's example-building, training and scoring steps. ``train`` and ``score`` take examples and a model path."""

    examples: Callable[[Plant], DataFrame]
    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


MODELS = {
    "risk": InspectionModel(
        lambda plant: build_risk_examples(
            plant.cleaned_log, plant.vehicles, plant.stations
        ),
        train_risk,
        score_risk,
    ),
    "duration": InspectionModel(
        lambda plant: build_duration_examples(
            plant.timed_log, plant.vehicles, plant.stations
        ),
        train_duration,
        score_duration,
    ),
    "severity": InspectionModel(
        lambda plant: build_severity_examples(
            plant.cleaned_log, plant.vehicles, plant.stations, plant.defects
        ),
        train_severity,
        score_severity,
    ),
}
