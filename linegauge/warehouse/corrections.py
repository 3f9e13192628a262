"""Corrections: full log rows that stations send later as upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import join_matching_names
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.rows import get_latest_row_per_key
from linegauge.schemas import INSPECTION_LOGS
from linegauge.warehouse.cleansing import SILVER_COLUMNS, clean_log


def get_latest_corrections(
    corrections: DataFrame, defects: DataFrame, keep_unread: bool = False
) -> DataFrame:
    """Return the correction with the highest ``correction_id`` per inspection, cleaned like the log.

    Ordering uses the sender-assigned id because corrections may arrive out of order.
    """
    valid = corrections.filter(F.col("inspection_id").isNotNull()).select(
        *INSPECTION_LOGS.names, "correction_id"
    )
    return clean_log(
        get_latest_row_per_key(valid, ["inspection_id"], ["correction_id"]),
        defects,
        keep_unread=keep_unread,
    )


def get_unusable_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections with a null ``inspection_id``, unchanged."""
    return corrections.filter(F.col("inspection_id").isNull())


def build_change_feed(log: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the inserts and updates to the cleaned log from :func:`get_latest_corrections`, excluding no-ops."""
    value_columns = [name for name in SILVER_COLUMNS if name != "inspection_id"]
    incoming = materialize_for_broadcast(
        corrections.select(
            "inspection_id", "correction_id", F.struct(*value_columns).alias("new")
        )
    )
    change_flags = {
        name: F.bool_or(~F.col(name).eqNullSafe(F.col("new")[name]))
        for name in value_columns
    }
    existing = (
        lookup(log, incoming.drop("correction_id"), "inspection_id", "inner")
        .groupBy("inspection_id")
        .agg(
            F.count("*").alias("old_rows"),
            join_matching_names(change_flags).alias("changed_columns"),
        )
    )
    is_new = F.col("old_rows").isNull()
    return (
        incoming.join(existing, "inspection_id", "left")
        .filter(is_new | (F.col("changed_columns") != ""))
        .select(
            "inspection_id",
            F.when(is_new, "insert").otherwise("update").alias("change_type"),
            "correction_id",
            F.coalesce("old_rows", F.lit(0)).alias("old_rows"),
            "changed_columns",
        )
    )
