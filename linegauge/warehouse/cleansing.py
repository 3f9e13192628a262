"""Transformations from the raw inspection log to the cleaned (silver) log.

No step drops a row, fails on a bad value or needs a shuffle. Values that can't be repaired become null or
UNKNOWN, so they remain visible to the quality rules and reports.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.timestamps import STANDARD_LAYOUTS, parse_time
from linegauge.operators.lookup import distinct_keys, lookup
from linegauge.operators.rows import prevent_filter_pushdown
from linegauge.schemas import DURATION, NO_DEFECT, UNKNOWN
from linegauge.sources.raw import quote_name

SILVER_COLUMNS = (
    "inspection_id",
    "vin",
    "station_id",
    "defect_id",
    DURATION,
    "timestamp",
)
VISIT_KEYS = ("vin", "station_id", "timestamp")
UNPARSED_TIMESTAMP = "unread_timestamp"


def normalize_code(raw_code: Column) -> Column:
    """Uppercase a defect code to match the master table, treating null as no defect."""
    return F.upper(F.coalesce(raw_code, F.lit(NO_DEFECT)))


def repair_duration(raw_duration: Column) -> Column:
    """Return the absolute duration, casting to long first to avoid overflow on the minimum integer."""
    return F.abs(raw_duration.cast("long"))


def with_listed_code(log: DataFrame, defects: DataFrame) -> DataFrame:
    """Add ``listed_code``: the normalized code if it exists in the defect master, otherwise null."""
    codes = distinct_keys(defects.select(F.col("defect_id").alias("_code"))).withColumn(
        "listed_code", F.col("_code")
    )
    return lookup(
        log.withColumn("_code", normalize_code(F.col("defect_id"))), codes, "_code"
    ).drop("_code")


def clean_codes(log: DataFrame, defects: DataFrame) -> DataFrame:
    """Normalize ``defect_id`` and replace codes missing from the defect master with UNKNOWN."""
    code = F.coalesce("listed_code", F.lit(UNKNOWN))
    return (
        with_listed_code(log, defects).withColumn("defect_id", code).drop("listed_code")
    )


def clean_measurements(
    log: DataFrame, formats: Sequence[str] = STANDARD_LAYOUTS, keep_unread: bool = False
) -> DataFrame:
    """Repair the sign of the duration and parse ``timestamp``.

    ``keep_unread`` adds :data:`UNPARSED_TIMESTAMP`, the raw text that matched no format, for a later backfill.
    """
    timestamp = F.col("timestamp")
    cleaned_columns = {
        DURATION: repair_duration(F.col(DURATION)),
        "timestamp": parse_time(timestamp, formats),
    }
    if not keep_unread:
        return log.withColumns(cleaned_columns)
    unparsed = F.when(timestamp.isNull(), F.col(UNPARSED_TIMESTAMP))
    return (
        log.withColumn(UNPARSED_TIMESTAMP, timestamp)
        .withColumns(cleaned_columns)
        .withColumn(UNPARSED_TIMESTAMP, unparsed)
    )


def clean_log(
    log: DataFrame,
    defects: DataFrame,
    formats: Sequence[str] = STANDARD_LAYOUTS,
    keep_unread: bool = False,
) -> DataFrame:
    """Apply :func:`clean_codes` and :func:`clean_measurements`. Extra columns follow the silver columns."""
    cleaned = clean_measurements(clean_codes(log, defects), formats, keep_unread)
    extra_columns = [
        quote_name(name) for name in cleaned.columns if name not in SILVER_COLUMNS
    ]
    return cleaned.select(*SILVER_COLUMNS, *extra_columns)


def filter_dated_rows(log: DataFrame, *required_columns: str) -> DataFrame:
    """Keep the cleaned rows where ``timestamp`` and all ``required_columns`` are non-null."""
    return prevent_filter_pushdown(log, "timestamp").dropna(
        subset=["timestamp", *required_columns]
    )


def filter_visits(log: DataFrame) -> DataFrame:
    """Keep the cleaned rows with a non-null vin, station id and timestamp."""
    return filter_dated_rows(log, "vin", "station_id")
