"""The four daily marts behind the plant dashboard.

Each equals an aggregate over the star join, in which an inspection counts once per master row of its vin.
The marts avoid that join by aggregating two *tallies*: tables of measures weighted by the number of master
rows, one for all inspections and one for defects. Tallies can be aggregated incrementally, so one scan of
the fact table can serve several marts and a stream can merge its micro-batches into a stored aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import severity_label, sum_or_zero
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.schemas import CRITICAL, DURATION, MINOR
from linegauge.warehouse.masters import with_severity

SHIFT_KEYS = ("date_key", "shift_number")

# Aggregate function per measure. The first three count rows with an id, a defect and a duration, respectively.
MEASURES = {
    "numbered": F.sum,
    "defective": F.sum,
    "timed": F.sum,
    "seconds": F.sum,
    "shortest": F.min,
    "longest": F.max,
}


def _compute_vehicle_weights(
    vehicles: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    return (
        vehicles.filter(F.col("vin").isNotNull())
        .groupBy("vin", *attributes)
        .agg(F.count("*").alias("weight"))
    )


def _with_measures(fact: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.coalesce("weight", F.lit(1))
    duration = F.col(DURATION)
    return lookup(fact, weights, "vin").withColumns(
        {
            "numbered": F.nvl2("inspection_id", weight, F.lit(0)),
            "defective": weight * F.col("is_defective_flag"),
            "timed": F.nvl2(duration, weight, F.lit(0)),
            "seconds": weight * duration,
            "shortest": duration,
            "longest": duration,
        }
    )


def work_tally(fact: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return weighted measures for all inspections, keyed by date, shift and station.

    Only vins duplicated in the vehicle master are looked up, so the join rarely shuffles the fact table.
    """
    duplicate_vins = materialize_for_broadcast(
        _compute_vehicle_weights(vehicles).filter(F.col("weight") > 1)
    )
    return _with_measures(fact, duplicate_vins).select(
        *SHIFT_KEYS, "station_id", *MEASURES
    )


def defect_tally(
    fact: DataFrame, vehicles: DataFrame, attributes: Sequence[str] = ("model", "color")
) -> DataFrame:
    """Return weighted counts for defective inspections, keyed by date, defect code and vehicle ``attributes``."""
    defective = _with_measures(
        fact.filter(F.col("is_defective_flag") == 1),
        _compute_vehicle_weights(vehicles, attributes),
    )
    return defective.select(
        "date_key", "defect_id", *attributes, "numbered", "defective"
    )


def roll_up(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the measures by ``keys``, which default to all non-measure columns."""
    keys = keys or [name for name in df.columns if name not in MEASURES]
    return df.groupBy(*keys).agg(
        *[MEASURES[name](name).alias(name) for name in df.columns if name in MEASURES]
    )


def _mean_duration() -> Column:
    return F.round(F.try_divide("seconds", "timed"), 2)


def daily_defects_by_model(found: DataFrame, defects: DataFrame) -> DataFrame:
    """Aggregate a :func:`defect_tally` into defect counts by severity per day and model.

    The total covers every severity, but only rows with an inspection id.
    """
    severity = F.col("severity_level")
    return (
        with_severity(found, defects)
        .groupBy("date_key", "model")
        .agg(
            sum_or_zero("defective", where=severity == CRITICAL).alias(
                "critical_defects"
            ),
            sum_or_zero("defective", where=severity == MINOR).alias("minor_defects"),
            sum_or_zero("defective", where=severity.isNull()).alias("unknown_defects"),
            sum_or_zero("numbered").alias("total_defects"),
        )
    )


def quality_by_color(found: DataFrame, defects: DataFrame) -> DataFrame:
    """Count the defects in a :func:`defect_tally` that have an inspection id, per day, paint colour and severity."""
    by_color = with_severity(found, defects).groupBy(
        "date_key", "color", severity_label()
    )
    return by_color.agg(sum_or_zero("numbered").alias("defect_count"))


def station_bottlenecks(work: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate a :func:`work_tally` into mean, min and max inspection time per day, station and shift.

    Stations missing from the station master are grouped under a null ``station_id``.
    """
    station_lookup = stations.select(
        "station_id", F.col("station_id").alias("listed_station"), "zone_name"
    )
    enriched = lookup(work, station_lookup, "station_id").withColumn(
        "station_id", F.col("listed_station")
    )
    keys = ("date_key", "station_id", "zone_name", "shift_number")
    return roll_up(enriched, *keys).select(
        *keys,
        _mean_duration().alias("avg_inspection_time"),
        F.col("shortest").alias("min_inspection_time"),
        F.col("longest").alias("max_inspection_time"),
    )


def aggregate_shifts(work: DataFrame) -> DataFrame:
    """Compute :func:`shift_performance`, keeping the underlying measures for incremental updates."""
    return roll_up(work, *SHIFT_KEYS).withColumns(
        {
            "total_cars_inspected": F.col("numbered"),
            "total_defective_cars": F.col("defective"),
            "avg_processing_time_sec": _mean_duration(),
        }
    )


def shift_performance(work: DataFrame) -> DataFrame:
    """Aggregate a :func:`work_tally` per day and shift: inspections (not distinct cars), defects and mean duration."""
    return aggregate_shifts(work).drop(*MEASURES)
