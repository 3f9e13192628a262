"""Backfill inspection timestamps that could not be parsed with the standard formats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import date_key, shift_number
from linegauge.functions.timestamps import RECOVERY_LAYOUTS, recover_time
from linegauge.sources.tables import Table
from linegauge.warehouse.cleansing import UNPARSED_TIMESTAMP, clean_log
from linegauge.warehouse.star import fact_inspections


def store_recoverable_fact(fact: Table, raw_log: DataFrame, defects: DataFrame) -> None:
    """Overwrite the fact table directly from the raw log, retaining unparsed timestamps as the silver log does."""
    fact.overwrite(
        fact_inspections(
            clean_log(raw_log, defects, keep_unread=True), keep=[UNPARSED_TIMESTAMP]
        )
    )


def backfill_timestamps(
    table: Table, extra_layouts: Sequence[str] = RECOVERY_LAYOUTS
) -> int:
    """Reparse timestamps with ``extra_layouts``, move recovered rows to their date partitions and return their count.

    ``table`` is the silver log or a fact table written by :func:`store_recoverable_fact`. Only the null-date partition
    is read and rewritten; other partitions are only appended to. Both changes are committed atomically, so an
    interrupted run cannot lose or duplicate rows.
    """
    recovered_ts = F.col("recovered")
    undated = table.read([None])
    reparsed = undated.withColumn(
        "recovered", recover_time(F.col(UNPARSED_TIMESTAMP), extra_layouts)
    )
    recovered_count = reparsed.agg(F.count(recovered_ts)).first()[0]
    if recovered_count:
        updated_columns = {
            "timestamp": recovered_ts,
            "date_key": date_key(recovered_ts),
            "shift_number": shift_number(recovered_ts),
            UNPARSED_TIMESTAMP: F.when(
                recovered_ts.isNull(), F.col(UNPARSED_TIMESTAMP)
            ),
        }
        table.replace_partitions(
            [None], reparsed.withColumns(updated_columns).to(table.current.schema)
        )
    return recovered_count
