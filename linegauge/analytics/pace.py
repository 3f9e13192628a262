"""Inspection durations and station utilisation. All functions take the cleaned log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import (
    DAY,
    HOUR,
    clock_seconds,
    date_key,
    shift_number,
)
from linegauge.functions.measures import exact_ratio, sum_or_zero, sum_columns
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.quantiles import compute_exact_quantiles
from linegauge.operators.skew import preaggregate_hot_keys
from linegauge.operators.tasks import task_count
from linegauge.schemas import DURATION
from linegauge.warehouse.cleansing import filter_dated_rows
from linegauge.warehouse.masters import with_station

# Salt buckets per station and hour, to limit skew when a stuck clock puts all of a station's records in one hour.
_BUCKETS_PER_HOUR = 8


def zone_shift_bottlenecks(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum inspection duration per zone and shift over the whole log."""
    return (
        with_station(log, stations, "zone_name")
        .groupBy("zone_name", shift_number(F.col("timestamp")).alias("shift_number"))
        .agg(
            F.count("*").alias("inspections"),
            F.round(F.avg(DURATION), 2).alias("avg_inspection_time"),
            F.min(DURATION).alias("min_inspection_time"),
            F.max(DURATION).alias("max_inspection_time"),
        )
    )


def duration_percentiles(
    log: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact inspection duration percentiles per station and shift."""
    with_shift = log.withColumn("shift_number", shift_number(F.col("timestamp")))
    percentiles_by_name = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    quantiles = compute_exact_quantiles(
        with_shift, ["station_id", "shift_number"], DURATION, percentiles_by_name
    )
    return quantiles.withColumnRenamed("row_count", "inspections")


def duration_outliers(log: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return inspections whose duration exceeds ``Q3 + iqr_multiplier * IQR`` for their station."""
    quartiles = compute_exact_quantiles(
        log, ["station_id"], DURATION, {"q1": 25, "q3": 75}
    )
    threshold = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    thresholds = materialize_for_broadcast(
        quartiles.select("station_id", threshold.alias("limit_seconds"))
    )
    inspections = log.select(
        "inspection_id", "vin", "station_id", F.col(DURATION).alias("duration_seconds")
    )
    with_threshold = lookup(
        inspections, thresholds, "station_id", "inner", nulls_match=True
    )
    return with_threshold.filter(F.col("duration_seconds") > F.col("limit_seconds"))


def slowest_stations(log: DataFrame, stations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` slowest stations by mean duration per day and shift, with their zone's mean.

    Stations missing from the station master are excluded.
    """
    timestamp = F.col("timestamp")
    total_seconds = F.col("seconds")
    row_count = F.col("inspections")
    shift_keys = ["date_key", "shift_number"]
    zone_window = Window.partitionBy(*shift_keys, "zone_name")
    rank_window = Window.partitionBy(*shift_keys).orderBy(
        F.desc("exact_mean"), "station_id"
    )
    return (
        lookup(
            filter_dated_rows(log, DURATION),
            stations.select("station_id", "zone_name"),
            "station_id",
            "inner",
        )
        .withColumns(
            {"date_key": date_key(timestamp), "shift_number": shift_number(timestamp)}
        )
        .groupBy(*shift_keys, "station_id", "zone_name")
        .agg(F.count("*").alias("inspections"), F.sum(DURATION).alias("seconds"))
        .withColumn("exact_mean", exact_ratio(total_seconds, row_count))
        .withColumn("position", F.row_number().over(rank_window))
        .select(
            *shift_keys,
            "position",
            "station_id",
            "zone_name",
            row_count,
            (total_seconds / row_count).alias("avg_seconds"),
            (
                F.sum(total_seconds).over(zone_window)
                / F.sum(row_count).over(zone_window)
            ).alias("zone_avg_seconds"),
        )
        .filter(F.col("position") <= top_n)
    )


def busy_time(log: DataFrame) -> DataFrame:
    """Compute busy time, the longest idle gap and peak concurrency per station and day.

    Each station's day is split into small buckets, which also co-locates duplicates. Start and end events are
    pre-aggregated per second within each bucket and then processed with a sweep line. No inspection starts after
    its day ends, so later end events are clamped to midnight. The rows a bucket adds to a window are therefore
    bounded by the number of seconds in a day.
    """
    num_partitions = task_count(log)
    records = log.select("station_id", "vin", "timestamp", DURATION)
    start = F.pmod(clock_seconds(F.col("timestamp")), DAY)
    end = start + F.col(DURATION)
    events = F.array(
        F.struct(start.alias("second"), F.lit(1).alias("change")),
        F.struct(F.least(end, F.lit(DAY)).alias("second"), F.lit(-1).alias("change")),
    )
    bucket = F.floor(start / HOUR) * _BUCKETS_PER_HOUR + F.pmod(
        F.xxhash64("vin", DURATION), _BUCKETS_PER_HOUR
    )
    per_second = (
        filter_dated_rows(
            preaggregate_hot_keys(
                records, records.columns, lambda hot_rows: hot_rows.distinct()
            ),
            "station_id",
        )
        .filter(F.col(DURATION) > 0)
        .withColumns({"day": F.col("timestamp").cast("date"), "piece": bucket})
        .repartition(num_partitions, "station_id", "day", "piece")
        .distinct()
        .select("station_id", "day", "piece", end.alias("end"), F.inline(events))
        .groupBy("station_id", "day", "piece", "second")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            *sum_columns("change"),
            F.max("end").alias("end"),
        )
        .repartition(num_partitions, "station_id", "day")
    )
    sweep_window = Window.partitionBy("station_id", "day").orderBy("second")
    # Rows in the same second get the same concurrency, and only the last of them has a later next_second.
    concurrency = F.sum("change").over(
        sweep_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    idle_seconds = F.when(F.col("load") == 0, F.col("next_second") - F.col("second"))
    return (
        per_second.withColumns(
            {"load": concurrency, "next_second": F.lead("second").over(sweep_window)}
        )
        .withColumn("idle", F.coalesce(idle_seconds, F.lit(0)))
        .groupBy("station_id", "day")
        .agg(
            sum_or_zero("starts").alias("inspections"),
            (F.max("end") - F.min("second") - F.sum("idle")).alias("busy_seconds"),
            F.max("idle").alias("longest_idle_seconds"),
            F.max("load").alias("peak_concurrent"),
        )
    )
