"""Jobs that update the vehicle dimensions and daily vehicle summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.analytics.estimates import daily_vehicle_summaries
from linegauge.functions.calendar import month_key
from linegauge.plans.lake import Gold
from linegauge.plans.merge import upsert
from linegauge.sources.scratch import materialize, temporary_steps
from linegauge.sources.tables import Table
from linegauge.warehouse.vehicles import (
    build_initial_vehicle_dimension,
    apply_vehicle_revisions,
    build_vehicle_history,
)


def merge_vehicle_revisions(
    gold: Gold, vehicles: DataFrame, revisions: DataFrame
) -> Table:
    """Merge ``revisions`` into ``dim_vehicle_current``, initializing it from ``vehicles`` if it does not exist."""
    table = gold.table("dim_vehicle_current")
    if not table.exists:
        table.overwrite(build_initial_vehicle_dimension(vehicles))
    table.overwrite(apply_vehicle_revisions(table.read(), revisions))
    return table


def store_vehicle_history(
    gold: Gold, vehicles: DataFrame, revisions: DataFrame
) -> Table:
    """Rebuild ``dim_vehicle_history`` from the vehicle master table and all revisions."""
    table = gold.table("dim_vehicle_history")
    table.overwrite(build_vehicle_history(vehicles, revisions))
    return table


def store_vehicle_summaries(gold: Gold, log: DataFrame, stations: DataFrame) -> Table:
    """Compute daily vehicle sketches from the cleaned ``log`` and upsert them by day."""
    table = gold.table("daily_vehicle_summaries", "month_key")
    summaries = daily_vehicle_summaries(log, stations).withColumn(
        "month_key", month_key(F.col("day"))
    )
    with temporary_steps(gold.spark):
        upsert(table, materialize(summaries) if table.exists else summaries, ["day"])
    return table
