"""Vehicle throughput and repair effectiveness metrics. All reports take the cleaned log.

Not every logged VIN is a car that completed production, so the reports distinguish these ``journey`` types:

- ``gauge_body``: a reference body that circulates through the plant to check the stations;
- ``unlisted``: missing from the vehicle master, usually a corrupted scan of another VIN;
- ``unfinished``: never seen in the exit zone, by default the zone where most journeys end;
- ``finished``: all others. Use these rows for the plant's KPIs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.analytics.flow import apply_vehicle_windows
from linegauge.functions.calendar import production_date, seconds_between
from linegauge.functions.measures import is_defective, severity_label
from linegauge.operators.lookup import lookup
from linegauge.operators.ordered import with_neighbour
from linegauge.operators.quantiles import compute_exact_quantiles
from linegauge.operators.tasks import task_count
from linegauge.quality.devices import find_gauge_vehicles
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import VISIT_KEYS
from linegauge.warehouse.masters import with_severity, with_station


def _with_gauge_flag(rows: DataFrame, log: DataFrame) -> DataFrame:
    flagged = lookup(
        rows, find_gauge_vehicles(log).withColumn("is_gauge_body", F.lit(True)), "vin"
    )
    return flagged.fillna(False, ["is_gauge_body"])


def _summarize_journeys(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame, exit_zone: str | None
) -> DataFrame:
    """Return each VIN's model, ``journey`` type, first and last timestamp, and defect flag (including undated rows)."""
    time = F.col("timestamp")
    models = vehicles.groupBy("vin").agg(F.min("model").alias("model"))
    zone_stats = materialize(
        with_station(log.filter(F.col("vin").isNotNull()), stations, "zone_name")
        .groupBy("vin", "zone_name")
        .agg(
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.bool_or(is_defective()).alias("bad"),
        )
    )
    if exit_zone is None:
        last_zone = F.max_by("zone_name", F.struct("last_time", "zone_name")).alias(
            "zone_name"
        )
        end_zones = (
            zone_stats.dropna()
            .join(models, "vin", "left_semi")
            .groupBy("vin")
            .agg(last_zone)
        )
        exit_zone, _ = end_zones.groupBy("zone_name").count().orderBy(
            F.desc("count"), "zone_name"
        ).first() or (None, 0)
    vehicle_stats = zone_stats.groupBy("vin").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.bool_or("bad").alias("had_defect"),
        F.bool_or(F.col("zone_name") == exit_zone).alias("has_exited"),
    )
    journey_type = (
        F.when(F.col("is_gauge_body"), "gauge_body")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("has_exited"), "finished")
        .otherwise("unfinished")
    )
    enriched = vehicle_stats.join(
        models.withColumn("is_listed", F.lit(True)), "vin", "left"
    )
    return _with_gauge_flag(enriched, log).withColumn("journey", journey_type)


def direct_run_rate(
    log: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    exit_zone: str | None = None,
) -> DataFrame:
    """Compute the share of defect-free cars by production date of the last inspection, model and journey type.

    Vehicles with no valid timestamp get a null date.
    """
    return (
        _summarize_journeys(log, vehicles, stations, exit_zone)
        .groupBy(
            production_date(F.col("last_time")).alias("production_date"),
            "model",
            "journey",
        )
        .agg(
            F.count("*").alias("cars"),
            F.count_if(~F.col("had_defect")).alias("direct_run_cars"),
        )
        .withColumn("direct_run_rate", F.col("direct_run_cars") / F.col("cars"))
    )


def lead_times(
    log: DataFrame,
    vehicles: DataFrame,
    stations: DataFrame,
    exit_zone: str | None = None,
    percentiles: tuple[int, ...] = (50, 90),
) -> DataFrame:
    """Compute exact lead time percentiles (first to last inspection) by model, journey type and defect flag.

    Uses percentiles because a single clock reset would distort a mean. ``cars`` counts vehicles with a valid timestamp.
    """
    keys = ["model", "journey", "had_defect"]
    lead_time = seconds_between(F.col("first_time"), F.col("last_time"))
    journeys = materialize(
        _summarize_journeys(log, vehicles, stations, exit_zone).select(
            *keys, lead_time.alias("seconds")
        )
    )
    percentile_cols = {
        f"p{percentile}_seconds": percentile for percentile in percentiles
    }
    return compute_exact_quantiles(
        journeys, keys, "seconds", percentile_cols
    ).withColumnRenamed("row_count", "cars")


def _with_adjacent_visit_codes(rows: DataFrame, piece: Column | None) -> DataFrame:
    """Return each visit's defect ``codes``, plus those of the VIN's ``next`` and ``previous`` visit to that station."""
    keys = ["vin", "station_id"]
    time = F.col("timestamp")
    codes = F.col("codes")
    num_partitions = task_count(rows)
    visits = rows.groupBy(*VISIT_KEYS).agg(
        F.collect_set(F.when(is_defective(), F.col("defect_id"))).alias("codes")
    )
    visits = with_neighbour(visits, keys, piece, [time], codes, "next", num_partitions)
    return with_neighbour(
        visits,
        keys,
        None if piece is None else -piece,
        [time.desc()],
        codes,
        "previous",
        num_partitions,
    )


def repair_effectiveness(log: DataFrame, defects: DataFrame) -> DataFrame:
    """Compute each defect code's first-time fix rate: how often it is gone at the vehicle's next visit to the station.

    Each distinct code in a visit is a finding, unless the previous visit also had it. Those count as
    ``repeat_findings`` because their repairs are not first attempts. ``first_fix_rate`` is ``cleared`` divided by
    ``reinspected``. False positives on gauge bodies are reported in separate rows.
    """
    visits = apply_vehicle_windows(
        log.select(*VISIT_KEYS, "defect_id"), _with_adjacent_visit_codes
    )
    findings = visits.select(
        "vin", "next", "previous", F.explode("codes").alias("defect_id")
    )
    is_first = ~F.array_contains("previous", F.col("defect_id")).eqNullSafe(True)
    recurs = F.array_contains("next", F.col("defect_id"))
    return (
        with_severity(_with_gauge_flag(findings, log), defects)
        .groupBy("defect_id", severity_label(), "is_gauge_body")
        .agg(
            F.count_if(is_first).alias("findings"),
            F.count_if(is_first & recurs.isNotNull()).alias("reinspected"),
            F.count_if(is_first & ~recurs).alias("cleared"),
            F.count_if(is_first & recurs).alias("recurred"),
            F.count_if(~is_first).alias("repeat_findings"),
        )
        .withColumn("first_fix_rate", F.try_divide("cleared", "reinspected"))
    )
