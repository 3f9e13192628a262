"""Defect rates over time. All functions take the cleaned log.

The log is first aggregated to counts per day or shift, so window functions process one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linegauge.functions.calendar import date_key, production_date, shift_number
from linegauge.functions.measures import (
    to_wide_decimal,
    is_defective,
    outcome_counts,
    sum_or_zero,
)
from linegauge.warehouse.cleansing import filter_dated_rows


def _defect_rate(window: WindowSpec | None = None) -> Column:
    """Return the defect rate of the current row, or over ``window`` if given (null for an empty frame)."""
    if window is None:
        return F.col("defective") / F.col("inspections")
    return F.sum("defective").over(window) / F.sum("inspections").over(window)


def shift_defect_rate(log: DataFrame) -> DataFrame:
    """Compute the inspection defect rate per day and shift, with the overall daily rate."""
    timestamp = F.col("timestamp")
    by_shift = log.groupBy(
        date_key(timestamp).alias("date_key"),
        shift_number(timestamp).alias("shift_number"),
    )
    return by_shift.agg(*outcome_counts()).withColumns(
        {
            "defect_rate": _defect_rate(),
            "day_defect_rate": _defect_rate(Window.partitionBy("date_key")),
        }
    )


def production_shift_kpis(log: DataFrame) -> DataFrame:
    """Count distinct vehicles and defective vehicles per shift, without splitting night shifts at midnight."""
    timestamp = F.col("timestamp")
    has_vin = F.col("vin").isNotNull()
    return (
        filter_dated_rows(log)
        .groupBy(
            production_date(timestamp).alias("production_date"),
            shift_number(timestamp).alias("shift_number"),
            "vin",
        )
        .agg(
            F.count("*").alias("inspections"),
            F.bool_or(is_defective()).alias("has_defect"),
        )
        .groupBy("production_date", "shift_number")
        .agg(
            sum_or_zero("inspections").alias("inspections"),
            F.count_if(has_vin).alias("cars"),
            F.count_if(has_vin & F.col("has_defect")).alias("defective_cars"),
        )
        .withColumn("car_defect_rate", F.try_divide("defective_cars", "cars"))
    )


def _daily_station_counts(log: DataFrame) -> DataFrame:
    day = F.col("timestamp").cast("date").alias("day")
    return filter_dated_rows(log).groupBy("station_id", day).agg(*outcome_counts())


def rolling_defect_rate(log: DataFrame, days: int = 7) -> DataFrame:
    """Compute defect rates per station and day over the trailing ``days`` calendar days and the preceding period."""
    daily_window = Window.partitionBy("station_id").orderBy(F.unix_date("day"))
    return _daily_station_counts(log).withColumns(
        {
            f"rate_{days}d": _defect_rate(daily_window.rangeBetween(1 - days, 0)),
            f"previous_rate_{days}d": _defect_rate(
                daily_window.rangeBetween(1 - 2 * days, -days)
            ),
        }
    )


def _above_control_limit(window: WindowSpec, sigmas: int) -> Column:
    """Check whether d/n > D/N + sigmas * sqrt(D/N * (1 - D/N) / n).

    Here d and n are the day's defective and total inspections, and D and N are the station's totals over ``window``.
    Both sides are cross-multiplied and squared, so rounding never flags a day that is exactly on the limit.
    """
    day_defects = to_wide_decimal("defective")
    day_rows = to_wide_decimal("inspections")
    defects = to_wide_decimal(F.sum("defective").over(window))
    rows = to_wide_decimal(F.sum("inspections").over(window))
    excess = day_defects * rows - defects * day_rows
    squared_limit = sigmas**2 * day_rows * defects * (rows - defects)
    # A square that overflows 38 digits of decimal precision is null, and must exceed the limit.
    return (excess > 0) & F.coalesce(
        F.try_multiply(excess, excess) > squared_limit, F.lit(True)
    )


def control_chart(log: DataFrame, sigmas: int = 3) -> DataFrame:
    """Build a p-chart per station: the daily defect rate, upper control limit and streak of days above the limit."""
    station_window = Window.partitionBy("station_id")
    daily_window = station_window.orderBy("day")
    center = F.col("center")
    position = F.col("position")
    last_in_control = F.max(F.when(~F.col("out_of_control"), position)).over(
        daily_window
    )
    daily_stats = _daily_station_counts(log).withColumns(
        {
            "center": _defect_rate(station_window),
            "out_of_control": _above_control_limit(station_window, sigmas),
            "position": F.row_number().over(daily_window),
        }
    )
    return daily_stats.select(
        "station_id",
        "day",
        "inspections",
        _defect_rate().alias("defect_rate"),
        center,
        (center + sigmas * F.sqrt(center * (1 - center) / F.col("inspections"))).alias(
            "upper_limit"
        ),
        "out_of_control",
        (position - F.coalesce(last_in_control, F.lit(0))).alias("streak"),
    )
