"""Enrich log rows with master data attributes without dropping or duplicating rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.operators.lookup import lookup
from linegauge.operators.rows import get_min_row_per_key
from linegauge.schemas import VEHICLE_ATTRIBUTES


def deduplicate_vehicles(
    vehicles: DataFrame, attributes: Sequence[str] = VEHICLE_ATTRIBUTES
) -> DataFrame:
    """Return one row of ``attributes`` per non-null vin, keeping the first ordered by model, trim and colour.

    Sort columns after the last of ``attributes`` can't affect the result, so they are pruned.
    """
    sort_columns = VEHICLE_ATTRIBUTES[
        : max(map(VEHICLE_ATTRIBUTES.index, attributes)) + 1
    ]
    valid_vehicles = vehicles.filter(F.col("vin").isNotNull()).select(
        "vin", *sort_columns
    )
    return get_min_row_per_key(valid_vehicles, ["vin"]).select("vin", *attributes)


def with_vehicle(
    df: DataFrame, vehicles: DataFrame, *attributes: str, tasks: int | None = None
) -> DataFrame:
    """Add vehicle attributes, null for unmatched vins. ``tasks`` is passed to :func:`lookup`."""
    return lookup(df, deduplicate_vehicles(vehicles, attributes), "vin", tasks=tasks)


def with_station(df: DataFrame, stations: DataFrame, *attributes: str) -> DataFrame:
    """Add station attributes, null for unmatched stations."""
    return lookup(df, stations.select("station_id", *attributes), "station_id")


def with_severity(df: DataFrame, defects: DataFrame) -> DataFrame:
    """Add the ``severity_level`` of the cleaned defect code, null if it has none."""
    return lookup(df, defects.select("defect_id", "severity_level"), "defect_id")
