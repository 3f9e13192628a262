"""Device-level station audits: duplicate scans, outages, false alarms and late-arriving reports.

All functions take the cleaned log.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import (
    DAY,
    HOUR,
    clock_seconds,
    from_clock_seconds,
    time_slot,
)
from linegauge.functions.measures import is_defective, sum_or_zero
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.ordered import with_running_aggregates
from linegauge.operators.skew import with_range_bucket
from linegauge.schemas import DURATION, VALID_VIN_PATTERN
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import filter_dated_rows, filter_visits


def find_double_scans(log: DataFrame) -> DataFrame:
    """Return the visits logged under more than one inspection ID.

    Deduplicating by ID misses these, so they are double-counted in every mart. ``verdicts_differ`` is true
    when one of the rows reports a defect and another does not.
    """
    return (
        filter_visits(log.filter(F.col("inspection_id").isNotNull()))
        .groupBy("vin", "station_id", F.col("timestamp").alias("inspected_at"))
        .agg(
            F.min("inspection_id").alias("first_id"),
            F.max("inspection_id").alias("last_id"),
            F.count("*").alias("row_count"),
            (F.bool_or(is_defective()) != F.bool_and(is_defective())).alias(
                "verdicts_differ"
            ),
        )
        .filter(F.col("first_id") < F.col("last_id"))
    )


def detect_station_outages(
    log: DataFrame,
    stations: DataFrame,
    report_threshold: float = 0.5,
    alarm_threshold: float = 0.001,
) -> DataFrame:
    """Find whole-hour gaps in which a known station sent no reports while its zone stayed active.

    Row-level rules can't detect missing rows. Gaps are measured in zone reports rather than hours, so nights and
    holidays raise no alarm. ``by_chance`` is the expected number of gaps that long if the station's share of the
    zone's reports were randomly distributed: the further below 1, the likelier an outage. Gaps scoring below
    ``report_threshold`` are returned, and ``is_alarm`` flags those below ``alarm_threshold``. ``silent_until`` is
    exclusive, and null if the station hasn't resumed reporting.
    """
    zone_window = Window.partitionBy("zone_name")
    station_window = Window.partitionBy("zone_name", "station_id")
    report_count = F.sum("count")
    ordered_station_window = station_window.orderBy("hour")
    window_counts = {
        "own": report_count.over(station_window),
        "zone_total": report_count.over(zone_window),
        "zone_before": report_count.over(
            zone_window.orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
        ),
        "zone_through": report_count.over(zone_window.orderBy("hour")),
    }
    station_total = F.col("own")
    other_stations_total = F.col("zone_total") - F.col("own")
    zone_reports_in_gap = F.coalesce(
        F.lead("zone_before").over(ordered_station_window), "zone_total"
    ) - F.col("zone_through")
    return (
        lookup(
            filter_dated_rows(log),
            stations.select("station_id", "zone_name").dropna(),
            "station_id",
            "inner",
        )
        .groupBy(
            "zone_name", "station_id", time_slot(F.col("timestamp"), HOUR).alias("hour")
        )
        .count()
        .withColumns(window_counts)
        .withColumns(
            {
                "zone_reports": zone_reports_in_gap,
                "next_hour": F.lead("hour").over(ordered_station_window),
            }
        )
        .select(
            "station_id",
            "zone_name",
            from_clock_seconds((F.col("hour") + 1) * HOUR).alias("silent_from"),
            from_clock_seconds(F.col("next_hour") * HOUR).alias("silent_until"),
            "zone_reports",
            (
                F.try_divide(station_total, other_stations_total)
                * F.col("zone_reports")
            ).alias("expected_reports"),
            (
                station_total
                * F.pow(other_stations_total / F.col("zone_total"), "zone_reports")
            ).alias("by_chance"),
        )
        .filter(F.col("by_chance") < report_threshold)
        .withColumn("is_alarm", F.col("by_chance") < alarm_threshold)
    )


def find_gauge_vehicles(log: DataFrame, min_days: int = 5) -> DataFrame:
    """Return the VINs of gauge vehicles: defect-free reference vehicles used repeatedly to test the stations.

    Production vehicles leave after a few days, so gauge vehicles are identified as valid VINs seen on at least half
    of the log's days and on at least ``min_days`` days. Duplicate rows and plant size don't affect the result.
    """
    vin_days = materialize(
        filter_dated_rows(log)
        .select("vin", time_slot(F.col("timestamp"), DAY).alias("day"))
        .distinct()
    )
    required_days = max(min_days, vin_days.agg(F.count_distinct("day")).first()[0] / 2)
    frequent_vins = (
        vin_days.groupBy("vin")
        .count()
        .filter(F.col("count") >= required_days)
        .select("vin")
    )
    return materialize_for_broadcast(
        frequent_vins.filter(F.col("vin").rlike(rf"\A{VALID_VIN_PATTERN}\z"))
    )


def compute_gauge_metrics(
    log: DataFrame, gauge_vins: Sequence[str] | None = None
) -> DataFrame:
    """Compute each station's false alarm and inspection duration statistics on gauge vehicles.

    Any defect reported on a gauge vehicle is a false alarm. If ``gauge_vins`` is omitted, the VINs come from
    :func:`find_gauge_vehicles`. Duplicate reports are counted once.
    """
    gauge_runs = (
        lookup(log, find_gauge_vehicles(log), "vin", "left_semi")
        if gauge_vins is None
        else log[log.vin.isin(*gauge_vins)]
    )
    return (
        gauge_runs.select(
            "inspection_id",
            "vin",
            "station_id",
            "timestamp",
            DURATION,
            is_defective().alias("is_alarm"),
        )
        .distinct()
        .groupBy("station_id")
        .agg(
            F.count("*").alias("gauge_runs"),
            F.count_if("is_alarm").alias("false_alarms"),
            F.avg(F.col("is_alarm").cast("int")).alias("false_alarm_rate"),
            F.avg(DURATION).alias("avg_seconds"),
            F.stddev_pop(DURATION).alias("stddev_seconds"),
        )
    )


def measure_late_arrivals(log: DataFrame) -> DataFrame:
    """Measure how far each station's reports lag behind the latest event time it had already reported.

    Inspection IDs define the arrival order. They are bucketed into ranges of similar size, so no single task sorts
    an entire station. Rows sharing an ID are ordered by event time, so they are never late relative to each other.
    """
    log_with_ids = log.filter(F.col("inspection_id").isNotNull())
    report_counts = (
        filter_dated_rows(with_range_bucket(log_with_ids, "inspection_id", "id_range"))
        .groupBy(
            "station_id",
            "id_range",
            "inspection_id",
            clock_seconds(F.col("timestamp")).alias("second"),
        )
        .count()
    )
    running_max_df = with_running_aggregates(
        report_counts,
        keys=["station_id"],
        piece=F.col("id_range"),
        order=["inspection_id", "second"],
        measures={"latest_second": (F.max, F.col("second"))},
    )
    lag_seconds = F.col("latest_second") - F.col("second")
    return running_max_df.groupBy("station_id").agg(
        sum_or_zero("count").alias("row_count"),
        sum_or_zero("count", where=lag_seconds > 0).alias("late_rows"),
        sum_or_zero("count", where=lag_seconds > HOUR).alias("over_hour_rows"),
        sum_or_zero("count", where=lag_seconds > DAY).alias("over_day_rows"),
        F.max(lag_seconds).alias("max_lag_seconds"),
    )
