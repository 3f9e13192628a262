"""Vehicle flow through the plant. All functions take the cleaned log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import HOUR, seconds_between, time_slot
from linegauge.functions.measures import (
    is_critical,
    is_defective,
    sum_or_zero,
    sum_columns,
)
from linegauge.operators.lookup import lookup
from linegauge.operators.ordered import (
    BucketedTransform,
    apply_with_hot_key_buckets,
    with_neighbour,
    with_running_aggregates,
)
from linegauge.operators.rows import union_by_name
from linegauge.operators.skew import preaggregate_hot_keys, hot_keys
from linegauge.operators.tasks import task_count
from linegauge.schemas import DURATION
from linegauge.warehouse.cleansing import VISIT_KEYS, filter_visits
from linegauge.warehouse.masters import with_severity


def apply_vehicle_windows(rows: DataFrame, transform: BucketedTransform) -> DataFrame:
    """Apply ``transform(visits, bucket)`` to the visits in ``rows``. It must window by VIN and ignore duplicates.

    Non-skewed vehicles are shuffled once by VIN, with a partition count based on the size of ``rows``, and all later
    steps reuse that partitioning. Hot VINs, such as a body that loops through the plant indefinitely, are deduplicated
    across the same number of partitions and then processed in one-hour buckets, which ``transform`` distributes.
    Only heavily duplicated visits are deduplicated before the shuffle.
    """
    num_partitions = task_count(rows)

    def repartition_and_transform(
        visits: DataFrame, bucket: Column | None
    ) -> DataFrame:
        if bucket is None:
            return transform(visits.repartition(num_partitions, "vin"), None)
        preaggregated = preaggregate_hot_keys(
            visits, VISIT_KEYS, lambda hot_rows: hot_rows.distinct()
        )
        return transform(
            preaggregated.repartition(num_partitions, *VISIT_KEYS).distinct(), bucket
        )

    hour = time_slot(F.col("timestamp"), HOUR)
    return apply_with_hot_key_buckets(
        filter_visits(rows), hot_keys(rows, ["vin"]), hour, repartition_and_transform
    )


def vehicle_transitions(log: DataFrame) -> DataFrame:
    """Return the transition count and the total and longest gap in seconds per VIN and pair of consecutive stations.

    A vehicle's last visit is a transition to a null station. Duplicate visits sort together and only the last counts.
    """
    visit = F.struct("station_id", "timestamp")
    next_visit = F.col("next")
    gap = seconds_between(F.col("timestamp"), next_visit["timestamp"])
    group_keys = [
        "vin",
        F.col("station_id").alias("from_station"),
        next_visit["station_id"].alias("to_station"),
    ]
    aggregates = [
        F.count("*").alias("moves"),
        F.sum(gap).alias("total_gap"),
        F.max(gap).alias("longest_gap"),
    ]

    def aggregate_transitions(visits: DataFrame, bucket: Column | None) -> DataFrame:
        with_next = with_neighbour(
            visits,
            ["vin"],
            bucket,
            ["timestamp", "station_id"],
            visit,
            "next",
            task_count(log),
        )
        return (
            with_next.filter(~next_visit.eqNullSafe(visit))
            .groupBy(*group_keys)
            .agg(*aggregates)
        )

    return apply_vehicle_windows(log.select(*VISIT_KEYS), aggregate_transitions)


def station_transitions(log: DataFrame) -> DataFrame:
    """Return the transition count, distinct vehicles and time between visits per pair of consecutive stations."""
    return (
        vehicle_transitions(log)
        .filter(F.col("to_station").isNotNull())
        .groupBy("from_station", "to_station")
        .agg(
            *sum_columns("moves"),
            F.count("*").alias("cars"),
            (F.sum("total_gap") / F.sum("moves")).alias("avg_gap_seconds"),
            F.max("longest_gap").alias("max_gap_seconds"),
        )
    )


def first_pass_yield(log: DataFrame) -> DataFrame:
    """Compute first-pass and final yield per station from each vehicle's first and last visit.

    If a pass and a defect share a timestamp, the defect takes precedence.
    """
    timestamp = F.col("timestamp")
    defect_time = F.when(is_defective(), timestamp)
    return (
        filter_visits(log)
        .groupBy("station_id", "vin")
        .agg(
            F.min(timestamp).eqNullSafe(F.min(defect_time)).alias("fails_first"),
            F.max(timestamp).eqNullSafe(F.max(defect_time)).alias("fails_last"),
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("cars"),
            F.count_if(~F.col("fails_first")).alias("first_pass_cars"),
            F.count_if(~F.col("fails_last")).alias("final_pass_cars"),
        )
        .withColumn("first_pass_yield", F.col("first_pass_cars") / F.col("cars"))
        .withColumn("final_yield", F.col("final_pass_cars") / F.col("cars"))
    )


def rework_times(log: DataFrame) -> DataFrame:
    """Return each distinct defect with the vehicle's next clean visit to the same station, or null if still open.

    A running minimum of clean visit times, in descending time order, avoids joining each defect to every later
    visit. Within the same second defects sort first, since only a strictly later visit clears them.
    """
    timestamp = F.col("timestamp")
    order_by = [timestamp.desc(), is_defective().desc()]
    aggregates = {"cleared_at": (F.min, F.when(~is_defective(), timestamp))}

    def find_clearance_times(visits: DataFrame, bucket: Column | None) -> DataFrame:
        desc_bucket = None if bucket is None else -bucket
        cleared = with_running_aggregates(
            visits,
            ["vin", "station_id"],
            desc_bucket,
            order_by,
            aggregates,
            task_count(log),
        )
        return cleared.filter(is_defective()).distinct()

    return apply_vehicle_windows(
        log.select(*VISIT_KEYS, "defect_id"), find_clearance_times
    ).select(
        "vin",
        "station_id",
        timestamp.alias("found_at"),
        "defect_id",
        "cleared_at",
        seconds_between(timestamp, F.col("cleared_at")).alias("rework_seconds"),
    )


def vehicle_quality(
    log: DataFrame, vehicles: DataFrame, defects: DataFrame
) -> DataFrame:
    """Return one quality record per VIN in the log, the vehicle master or both.

    The size of a vehicle's set of codes is bounded by the defect master. The sets are collected separately from
    the defective rows, because adding ``collect_set`` to the other aggregates would make Spark sort the whole log.
    """
    rows_with_vin = log.filter(F.col("vin").isNotNull())
    inspection_stats = (
        with_severity(rows_with_vin, defects)
        .groupBy("vin")
        .agg(
            F.count("*").alias("inspections"),
            F.count_distinct("station_id").alias("station_count"),
            F.count_if(is_defective()).alias("defective"),
            F.count_if(is_critical()).alias("critical"),
            sum_or_zero(DURATION).alias("total_seconds"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    defect_codes = (
        rows_with_vin.filter(is_defective())
        .groupBy("vin")
        .agg(F.collect_set("defect_id").alias("codes"))
    )
    master_vins = (
        vehicles.select("vin").dropna().distinct().withColumn("listed", F.lit(True))
    )
    metric_columns = [
        "inspections",
        "station_count",
        "defective",
        "critical",
        "total_seconds",
    ]
    return (
        inspection_stats.join(defect_codes, "vin", "left")
        .join(master_vins, "vin", "full")
        .fillna(0, metric_columns)
        .select(
            "vin",
            F.col("listed").isNotNull().alias("in_master"),
            *metric_columns,
            F.concat_ws(",", F.sort_array("codes")).alias("defect_codes"),
            "first_time",
            "last_time",
        )
    )


def zone_coverage(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count inspected and uninspected vehicles from the vehicle master per model and zone."""
    station_zones = stations.select("station_id", "zone_name").dropna()
    vehicle_models = (
        vehicles.filter(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.min("model").alias("model"))
    )
    inspected = (
        lookup(log.select("vin", "station_id"), station_zones, "station_id", "inner")
        .select("vin", "zone_name")
        .distinct()
        .join(vehicle_models, "vin")
        .groupBy("model", "zone_name")
        .agg(F.count("*").alias("inspected_cars"))
    )
    zones = station_zones.agg(F.collect_set("zone_name")).scalar()
    expected = (
        vehicle_models.groupBy("model")
        .agg(F.count("*").alias("cars"))
        .withColumn("zones", zones)
    )
    return (
        union_by_name(
            [
                expected.select("model", F.explode("zones").alias("zone_name"), "cars"),
                inspected,
            ]
        )
        .groupBy("model", "zone_name")
        .agg(*sum_columns("cars", "inspected_cars"))
        .withColumn("missed_cars", F.col("cars") - F.col("inspected_cars"))
        .withColumn("coverage", F.col("inspected_cars") / F.col("cars"))
    )
