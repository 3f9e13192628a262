"""Forecast daily defect counts per zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import is_defective, sum_or_zero
from linegauge.sources.scratch import checkpoint
from linegauge.warehouse.masters import with_station

_DAYS_PER_WEEK = 7


def forecast_daily_defects(
    log: DataFrame,
    stations: DataFrame,
    first_day: date,
    days: int = 14,
    half_life_days: int = 21,
) -> DataFrame:
    """Return forecast and actual defect counts per zone and day from ``first_day``, fitted on earlier rows.

    The forecast is the plant-wide average for the weekday times the zone's share of all defects. Both are
    exponentially weighted towards recent days. Weekly seasonality is shared across the plant, so pooling it
    reduces variance for small zones. Days on which the plant logged nothing are treated as holidays and excluded.
    """
    offset = F.col("offset")
    defects = F.col("defects")
    daily_zone_defects = checkpoint(
        with_station(log, stations, "zone_name")
        .groupBy(
            "zone_name",
            F.datediff(F.col("timestamp").cast("date"), F.lit(first_day)).alias(
                "offset"
            ),
        )
        .agg(F.count_if(is_defective()).alias("defects"))
    )
    daily_plant_defects = (
        daily_zone_defects.filter(offset < 0)
        .groupBy(offset)
        .agg(sum_or_zero(defects).alias("defects"))
    )
    latest_offset = daily_plant_defects.agg(F.max(offset)).first()[0] or 0
    weight = F.when(
        offset < 0, F.pow(F.lit(2.0), (offset - latest_offset) / half_life_days)
    )
    weekday_totals = (
        daily_plant_defects.groupBy(F.pmod(offset, _DAYS_PER_WEEK))
        .agg(F.sum(weight * defects), F.sum(weight))
        .collect()
    )
    weekday_means = {
        weekday: weighted_sum / total_weight
        for weekday, weighted_sum, total_weight in weekday_totals
        if total_weight
    }
    plant_total = sum(weighted_sum for _, weighted_sum, _ in sorted(weekday_totals))

    zone_share = F.coalesce(
        F.try_divide(F.sum(weight * defects), F.lit(plant_total)), F.lit(0.0)
    )
    horizon = [
        F.struct(
            F.date_add(F.lit(first_day), days_ahead).alias("day"),
            sum_or_zero(defects, where=offset == days_ahead).alias("actual_defects"),
            (zone_share * weekday_means.get(days_ahead % _DAYS_PER_WEEK, 0.0)).alias(
                "forecast_defects"
            ),
        )
        for days_ahead in range(days)
    ]
    return (
        daily_zone_defects.groupBy("zone_name")
        .agg(
            sum_or_zero(defects, where=offset < 0).alias("history"),
            F.array(*horizon).alias("horizon"),
        )
        .filter(F.col("history") > 0)
        .select("zone_name", F.inline("horizon"))
    )
