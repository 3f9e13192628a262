"""Streaming ingestion into the silver log and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.operators.lookup import lookup
from linegauge.operators.rows import union_by_name
from linegauge.plans.gold import apply_fact_corrections
from linegauge.plans.lake import AS_SENT, Gold, Silver, with_date_key
from linegauge.schemas import DURATION, INSPECTION_CORRECTIONS
from linegauge.sources.scratch import materialize
from linegauge.sources.tables import TableMetadata, Table
from linegauge.streaming.feed import StreamSource
from linegauge.warehouse.cleansing import clean_log
from linegauge.warehouse.star import FACT_COLUMNS, fact_inspections


def stream_silver_log(
    feed: StreamSource, silver: Silver, defects: DataFrame
) -> StreamingQuery:
    """Clean incoming reports and append each to the silver log exactly once."""

    def append_batch(
        table: Table, batch_df: DataFrame, metadata: TableMetadata
    ) -> None:
        table.append(
            with_date_key(clean_log(batch_df, defects, keep_unread=True)), metadata
        )

    return feed.start_once(feed.read(), silver.log(), append_batch)


def _read_duplicate_candidates(fact_table: Table, reports: DataFrame) -> DataFrame:
    """Read the fact rows that ``reports`` could duplicate: those on the same dates with an ID in range or null."""
    reports_by_date = reports.groupBy("date_key")
    inspection_id = F.col("inspection_id")
    id_ranges = reports_by_date.agg(
        F.min(inspection_id).alias("lowest"), F.max(inspection_id).alias("highest")
    ).collect()
    id_bounds = [
        value
        for row in id_ranges
        for value in (row.lowest, row.highest)
        if value is not None
    ]
    in_range = inspection_id.between(
        min(id_bounds, default=None), max(id_bounds, default=None)
    )
    candidates_df = fact_table.read([row.date_key for row in id_ranges]).filter(
        in_range | inspection_id.isNull()
    )
    return union_by_name([reports.limit(0), candidates_df]).select(reports.columns)


def _deduplicate_new_reports(reports: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct ``reports`` not in ``existing_df``. Partial aggregation deduplicates before the only shuffle."""
    combined_df = union_by_name(
        [
            reports.withColumn("is_new", F.lit(True)),
            existing_df.withColumn("is_new", F.lit(False)),
        ]
    )
    return (
        combined_df.groupBy(reports.columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def stream_distinct_fact(
    feed: StreamSource, gold: Gold, defects: DataFrame
) -> StreamingQuery:
    """Append incoming reports to the fact table, dropping exact duplicates however far apart they arrive.

    The fact table serves as the deduplication state. Duplicates share a date and ID, so each batch is compared only
    with existing rows in its date partitions and ID range. Streamed rows retain the raw values of the columns that
    cleansing modifies, which distinguishes exact duplicates from similar reports. Batch-loaded rows lack these raw
    values, so a report counts as a duplicate of one if it produces the same fact row.
    """

    def append_batch(
        table: Table, batch_df: DataFrame, metadata: TableMetadata
    ) -> None:
        batch_df = batch_df.distinct().withColumn(
            AS_SENT, F.struct("defect_id", "timestamp", DURATION)
        )
        new_df = fact_inspections(clean_log(batch_df, defects), keep=[AS_SENT])
        if table.exists:
            new_df = materialize(new_df, feed.spark)
            candidates_df = _read_duplicate_candidates(table, new_df)
            was_streamed = F.col(AS_SENT).isNotNull()
            batch_loaded_df = materialize(
                candidates_df.filter(~was_streamed).drop(AS_SENT).distinct()
            )
            new_df = _deduplicate_new_reports(
                lookup(
                    new_df, batch_loaded_df, FACT_COLUMNS, "left_anti", nulls_match=True
                ),
                candidates_df.filter(was_streamed),
            )
        table.append(new_df, metadata, new_columns=[AS_SENT])

    return feed.start_once(feed.read(), gold.fact(), append_batch)


def stream_corrections(
    feed: StreamSource, gold: Gold, defects: DataFrame
) -> StreamingQuery:
    """Merge incoming corrections into the fact table. Corrections may be duplicated or arrive out of order."""
    return feed.start(
        feed.read(INSPECTION_CORRECTIONS),
        lambda batch_df, _: apply_fact_corrections(gold, batch_df, defects),
    )
