"""Named entry points for the streaming jobs.

Each replays a raw table in ``data_dir`` as several batches of files, stopping and restarting the
stream between batches, and returns the stream's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.calendar import clock_seconds
from linegauge.plans.lake import Gold, Silver
from linegauge.sources.scratch import new_scratch_path
from linegauge.streaming import alerts, figures, loads, sessions
from linegauge.streaming.feed import StreamSource, replay
from linegauge.warehouse.marts import MEASURES
from linegauge.warehouse.plant import Plant
from linegauge.warehouse.star import FACT_COLUMNS


def _replay_log(plant: Plant, job: Callable[[StreamSource], StreamingQuery]) -> None:
    replay(plant.log, F.col("inspection_id"), job)


def _open_plant_and_gold(spark: SparkSession, data_dir: str) -> tuple[Plant, Gold]:
    return Plant.open(spark, data_dir), Gold(spark, new_scratch_path(spark, "gold"))


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed inspection records to the silver log and return it."""
    plant = Plant.open(spark, data_dir)
    silver = Silver(spark, new_scratch_path(spark, "silver"))
    _replay_log(
        plant, lambda feed: loads.stream_silver_log(feed, silver, plant.defects)
    )
    return silver.read_log()


def stream_fact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from the stream, deduplicating records that stations resend."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(
        plant, lambda feed: loads.stream_distinct_fact(feed, gold, plant.defects)
    )
    return gold.fact().read().select(*FACT_COLUMNS)


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections to the stored fact table and return it."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    gold.fact().overwrite(plant.fact)
    received_seconds = clock_seconds(F.col("received_at"))
    replay(
        plant.corrections,
        received_seconds,
        lambda feed: loads.stream_corrections(feed, gold, plant.defects),
    )
    return gold.fact().read()


def stream_shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plant manager's shift metrics, updated incrementally from the stream."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    master_tables = plant.vehicles, plant.defects
    _replay_log(
        plant, lambda feed: figures.stream_shift_performance(feed, gold, *master_tables)
    )
    return gold.table(figures.SHIFT_PERFORMANCE).read().drop(*MEASURES)


def stream_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative data quality metrics per station."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(plant, lambda feed: figures.stream_quality_metrics(feed, gold))
    return gold.table(figures.QUALITY_METRICS).read()


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput, defects and inspection time per zone, in one-hour windows sliding every 15 minutes."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(
        plant,
        lambda feed: figures.stream_zone_windows(
            feed, gold, plant.stations, plant.defects
        ),
    )
    return gold.table(figures.ZONE_WINDOWS).read().drop("month_key")


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's inspection sessions."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(
        plant, lambda feed: sessions.stream_vehicle_sessions(feed, gold, plant.defects)
    )
    return gold.table(sessions.SESSIONS).read().drop(sessions.DATES)


def stream_open_critical_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that must not ship because a critical defect is still open."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(
        plant, lambda feed: alerts.stream_critical_holds(feed, gold, plant.defects)
    )
    return gold.table(alerts.HOLDS).read().drop(alerts.VIN_BUCKET)


def stream_defect_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a station finds the same defect three times within two hours."""
    plant, gold = _open_plant_and_gold(spark, data_dir)
    _replay_log(
        plant, lambda feed: alerts.stream_burst_alerts(feed, gold, plant.defects)
    )
    return gold.table(alerts.BURST_ALERTS).read().drop("date_key")
