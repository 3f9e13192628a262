"""The star schema: the inspection fact table and its four dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import date_key, date_parts, shift_number
from linegauge.functions.measures import is_defective
from linegauge.operators.lookup import (
    fan_out_join,
    fits_broadcast,
    lookup,
    materialize_for_broadcast,
)
from linegauge.operators.rows import get_min_row_per_key
from linegauge.schemas import DURATION, VEHICLE_ATTRIBUTES

FACT_COLUMNS = (
    "inspection_id",
    "vin",
    "station_id",
    "defect_id",
    "date_key",
    "shift_number",
    DURATION,
    "is_defective_flag",
)


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Build the vehicle dimension. Every master row is kept, so vins may be duplicated."""
    return vehicles.select("vin", *VEHICLE_ATTRIBUTES)


def dim_station(stations: DataFrame) -> DataFrame:
    """Build the station dimension."""
    return stations.select("station_id", "zone_name", "inspection_type")


def dim_defect(defects: DataFrame) -> DataFrame:
    """Build the defect dimension. The UNKNOWN code has no row and therefore no severity."""
    return defects.select("defect_id", "severity_level")


def fact_inspections(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per cleaned log row, appending the log columns named in ``keep``."""
    timestamp = F.col("timestamp")
    derived_columns = {
        "date_key": date_key(timestamp),
        "shift_number": shift_number(timestamp),
        "is_defective_flag": is_defective().cast("int"),
    }
    return log.withColumns(derived_columns).select(*FACT_COLUMNS, *keep)


def dim_date(fact: DataFrame) -> DataFrame:
    """Build one row per date and shift in the fact table. Null timestamps map to a null date and the night shift."""
    shifts = fact.select("date_key", "shift_number").distinct()
    date_columns = date_parts(F.col("date_key"))
    return shifts.withColumns(date_columns).select(
        "date_key", *date_columns, "shift_number"
    )


def deduplicate_inspections(fact: DataFrame) -> DataFrame:
    """Deduplicate the fact table by inspection id, keeping the minimum row so the result is deterministic.

    Rows with a null id can't be identified as duplicates, so they are all kept and bypass the shuffle. Rows with
    a unique id also bypass it, provided the set of duplicate ids is small enough to broadcast.
    """
    key = "inspection_id"
    has_id = F.col("inspection_id").isNotNull()
    duplicate_ids = materialize_for_broadcast(
        fact.filter(has_id).groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if fits_broadcast(duplicate_ids):
        candidates, passthrough = (
            lookup(fact, duplicate_ids, key, how) for how in ("left_semi", "left_anti")
        )
    else:
        candidates = fact.filter(has_id)
        passthrough = fact.filter(~has_id)
    return get_min_row_per_key(candidates, [key]).unionByName(passthrough)


def join_dimensions(
    fact: DataFrame, vehicles: DataFrame, stations: DataFrame, defects: DataFrame
) -> DataFrame:
    """Add all dimension attributes to the fact table. A duplicate vin fans out that vehicle's inspections.

    Date attributes are derived from ``date_key``, which avoids building and joining the date dimension.
    """
    joined = fan_out_join(fact, dim_vehicle(vehicles), "vin")
    joined = lookup(joined, dim_station(stations), "station_id")
    joined = lookup(joined, dim_defect(defects), "defect_id")
    return joined.withColumns(date_parts(F.col("date_key")))
