"""Identify vehicles that may be affected by a critical defect. All functions take the cleaned log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import HOUR, clock_seconds, time_slot
from linegauge.functions.measures import is_critical, is_defective
from linegauge.operators.components import connected_components
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.ordered import with_session_number, with_sliding_sums
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import VISIT_KEYS, filter_visits
from linegauge.warehouse.masters import with_severity


def containment_suspects(
    log: DataFrame, defects: DataFrame, horizon: int = HOUR
) -> DataFrame:
    """Return passed visits after which the station found a critical defect on another vehicle within ``horizon``.

    To avoid a range join between visits and findings, the station's findings are summed over a sliding window
    on a timeline with one row per second. The vehicle's own findings are then subtracted.
    """
    lookahead = (1, horizon)
    events = filter_visits(
        with_severity(log, defects).filter(is_critical() | ~is_defective())
    )
    per_second = events.groupBy("station_id", "timestamp").agg(
        F.count_distinct(F.when(is_critical(), F.col("vin"))).alias("found")
    )
    timeline = with_sliding_sums(
        per_second,
        ["station_id"],
        "timestamp",
        lookahead,
        {"at_station": F.col("found")},
    )
    nonzero = materialize_for_broadcast(
        timeline.filter((F.col("at_station") > 0) | (F.col("found") > 0)).drop("found")
    )
    visits = (
        lookup(events, nonzero, ["station_id", "timestamp"], "inner")
        .groupBy(*VISIT_KEYS, "at_station")
        .agg(
            F.bool_or(~is_defective()).alias("passed"),
            F.bool_or(is_critical()).cast("int").alias("found"),
        )
    )
    return (
        with_sliding_sums(
            visits,
            ["vin", "station_id"],
            "timestamp",
            lookahead,
            {"own": F.col("found")},
        )
        .withColumn("findings", F.col("at_station") - F.col("own"))
        .filter(F.col("passed") & (F.col("findings") > 0))
        .select("vin", "station_id", F.col("timestamp").alias("passed_at"), "findings")
    )


def _defect_episode_members(
    log: DataFrame, defects: DataFrame, max_gap: int
) -> DataFrame:
    """Sessionize critical defects by station and code, and return the distinct pairs of ``vin`` and episode.

    The ``spell`` column identifies each episode by its smallest VIN.
    """
    session_keys = ["station_id", "defect_id"]
    event_second = clock_seconds(F.col("timestamp"))
    findings = materialize(
        filter_visits(with_severity(log, defects).filter(is_critical())).select(
            "vin",
            *session_keys,
            event_second.alias("second"),
            time_slot(F.col("timestamp"), max_gap).alias("slot")
        )
    )
    slots = findings.groupBy(*session_keys, "slot").agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.min("vin").alias("least_vin"),
    )
    episodes = with_session_number(
        slots, session_keys, F.col("first"), F.col("last"), max_gap, "chain"
    ).select(
        *session_keys,
        "slot",
        F.min("least_vin")
        .over(Window.partitionBy(*session_keys, "chain"))
        .alias("spell")
    )
    return (
        lookup(findings, materialize_for_broadcast(episodes), [*session_keys, "slot"])
        .select("vin", "spell")
        .distinct()
    )


def outbreak_groups(
    log: DataFrame, defects: DataFrame, max_gap: int = 4 * HOUR
) -> DataFrame:
    """Group vehicles linked by episodes: runs of one critical defect at one station, with gaps of at most ``max_gap``.

    Connected components are computed on a graph with episodes as nodes and shared vehicles as edges. That graph
    grows with the date range and the master tables rather than with the number of vehicles.
    """
    members = materialize(_defect_episode_members(log, defects, max_gap))
    vehicle_nodes = members.groupBy("vin").agg(F.min("spell").alias("node"))
    components = connected_components(
        lookup(members, vehicle_nodes, "vin").select("spell", "node")
    )
    vehicle_groups = lookup(vehicle_nodes, materialize(components), "node").select(
        "vin", F.coalesce("component", "node").alias("group_vin")
    )
    group_sizes = vehicle_groups.groupBy("group_vin").agg(
        F.count("*").alias("group_size")
    )
    return lookup(vehicle_groups, materialize_for_broadcast(group_sizes), "group_vin")
