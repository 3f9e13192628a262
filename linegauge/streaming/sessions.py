"""Streaming sessionization of each vehicle's inspections.

Spark's session windows either drop late rows or rewrite every session after each batch. This job uses the
sessions table as its state instead. It is partitioned by session start and end date, so a micro-batch reads
and rewrites only the sessions close to its rows in event time, however late those rows arrive.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.calendar import HOUR, clock_seconds, date_key, time_slot
from linegauge.functions.measures import outcome_counts, sum_columns
from linegauge.operators.ordered import with_session_number
from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import Layer
from linegauge.sources.scratch import materialize
from linegauge.sources.tables import TableMetadata, Table
from linegauge.streaming.feed import StreamSource, dates_spanned
from linegauge.warehouse.cleansing import clean_log, filter_dated_rows

SESSIONS = "vehicle_sessions"
DATES = "dates"


def build_slot_sessions(log: DataFrame, max_gap: int) -> DataFrame:
    """Pre-aggregate to one session per vin and ``max_gap``-second slot, so even a hot vin has few rows per day."""
    timestamp = F.col("timestamp")
    return (
        filter_dated_rows(log, "vin")
        .groupBy("vin", time_slot(timestamp, max_gap).alias("slot"))
        .agg(
            F.min(timestamp).alias("session_start"),
            F.max(timestamp).alias("session_end"),
            *outcome_counts()
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, max_gap: int) -> DataFrame:
    """Merge each vin's sessions that overlap or are at most ``max_gap`` seconds apart."""
    start = F.col("session_start")
    end = F.col("session_end")
    return (
        with_session_number(
            sessions,
            ["vin"],
            clock_seconds(start),
            clock_seconds(end),
            max_gap,
            "chain",
        )
        .groupBy("vin", "chain")
        .agg(
            F.min(start).alias("session_start"),
            F.max(end).alias("session_end"),
            *sum_columns("inspections", "defective")
        )
        .drop("chain")
    )


def _find_overlapping_partitions(table: Table, dates: list[int]) -> list[str]:
    """Return the partitions, named ``<first date>-<last date>``, whose date range includes any of ``dates``."""
    dates = sorted(dates)
    date_ranges = {
        name: [int(date) for date in name.split("-")] for name in table.partitions()
    }
    return [
        name
        for name, (first, last) in date_ranges.items()
        if bisect_left(dates, first) < bisect_right(dates, last)
    ]


def stream_vehicle_sessions(
    feed: StreamSource, output: Layer, defects: DataFrame, max_gap: int = 2 * HOUR
) -> StreamingQuery:
    """Maintain a table with one row per session. A late record may merge two stored sessions."""
    start = F.col("session_start")
    end = F.col("session_end")
    gap_interval = F.make_dt_interval(secs=F.lit(max_gap))
    partition_key = F.concat_ws("-", date_key(start), date_key(end))

    def upsert_batch(table: Table, batch: DataFrame, metadata: TableMetadata) -> None:
        sessions = materialize(build_slot_sessions(batch, max_gap), feed.spark)
        partitions = []
        if table.exists:
            partitions = _find_overlapping_partitions(
                table, dates_spanned(sessions, start - gap_interval, end + gap_interval)
            )
            sessions = union_by_name([sessions, table.read(partitions).drop(DATES)])
        table.replace_partitions(
            partitions,
            merge_sessions(sessions, max_gap).withColumn(DATES, partition_key),
            metadata,
        )

    inspections = clean_log(feed.read(), defects).select(
        "vin", "timestamp", "defect_id"
    )
    return feed.start_once(inspections, output.table(SESSIONS, DATES), upsert_batch)
