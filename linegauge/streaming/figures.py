"""Streaming aggregations that maintain live metrics per shift, quality rule and zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.calendar import month_key
from linegauge.functions.measures import outcome_counts
from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import Layer
from linegauge.plans.merge import upsert
from linegauge.quality.rules import LOG_RULES, Rule, evaluate_rules
from linegauge.schemas import DURATION
from linegauge.sources.tables import TableMetadata, Table
from linegauge.streaming.feed import SMALL_STATE_SETTINGS, StreamSource
from linegauge.warehouse import marts
from linegauge.warehouse.cleansing import (
    clean_log,
    clean_measurements,
    filter_dated_rows,
)
from linegauge.warehouse.masters import with_station
from linegauge.warehouse.star import fact_inspections

SHIFT_PERFORMANCE = "live_shift_performance"
QUALITY_METRICS = "live_quality_metrics"
ZONE_WINDOWS = "zone_windows"


def stream_shift_performance(
    feed: StreamSource, output: Layer, vehicles: DataFrame, defects: DataFrame
) -> StreamingQuery:
    """Incrementally update the shift performance mart. Each batch adds to the stored sums used to compute the mean."""

    def merge_batch(table: Table, batch_df: DataFrame, metadata: TableMetadata) -> None:
        existing_df = table.read() if table.exists else None
        table.overwrite(
            marts.aggregate_shifts(union_by_name([batch_df, existing_df])),
            {**table.notes, **metadata},
        )

    fact_df = fact_inspections(clean_log(feed.read(), defects))
    return feed.start_once(
        marts.work_tally(fact_df, vehicles).drop("station_id"),
        output.table(SHIFT_PERFORMANCE),
        merge_batch,
    )


def stream_quality_metrics(
    feed: StreamSource, output: Layer, rules: tuple[Rule, ...] = LOG_RULES
) -> StreamingQuery:
    """Maintain data quality rule results per station. The streaming state holds one row per station."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output.table(QUALITY_METRICS).overwrite(batch_df)

    results = evaluate_rules(
        clean_measurements(feed.read()), rules, by=["station_id"]
    ).drop("column_name")
    return feed.start(
        results, write_batch, mode="complete", settings=SMALL_STATE_SETTINGS
    )


def stream_zone_windows(
    feed: StreamSource,
    output: Layer,
    stations: DataFrame,
    defects: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain throughput, defect counts and inspection durations per zone and sliding window.

    The state and table grow with the time range, not the number of reports. A batch rewrites only affected months.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        upsert(
            output.table(ZONE_WINDOWS, "month_key"),
            batch_df,
            ["zone_name", "window_start"],
        )

    window_metrics = (
        with_station(
            filter_dated_rows(clean_log(feed.read(), defects)), stations, "zone_name"
        )
        .groupBy(
            "zone_name",
            F.window("timestamp", length, slide)["start"].alias("window_start"),
        )
        .agg(
            *outcome_counts(),
            F.avg(DURATION).alias("avg_seconds"),
            F.max(DURATION).alias("max_seconds")
        )
        .withColumn("month_key", month_key(F.col("window_start")))
    )
    return feed.start_updates(window_metrics, upsert_batch, SMALL_STATE_SETTINGS)
