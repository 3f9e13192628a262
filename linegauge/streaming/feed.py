"""Read a landing folder as a file stream and write its micro-batches exactly once.

Reports can arrive days late and must still be counted, so these streams use no watermark. State that grows with
the log is stored in tables, partitioned so that each batch reads only the partitions it needs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linegauge.functions.calendar import date_key
from linegauge.operators.skew import compute_range_boundaries
from linegauge.plans.merge import collect_distinct_values
from linegauge.schemas import INSPECTION_LOGS
from linegauge.session import run_concurrently
from linegauge.sources.files import Folder
from linegauge.sources.scratch import materialize, new_scratch_path, temporary_steps
from linegauge.sources.tables import TableMetadata, Table

# Each shuffle partition maintains and commits its own state store, and Spark never coalesces them. Use few
# partitions for state that doesn't grow with the log, regardless of the session's shuffle partition count.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

BatchWriter = Callable[[DataFrame, int], None]
TableWriter = Callable[[Table, DataFrame, TableMetadata], None]


def _clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the config of ``spark``, so a stream's overrides don't affect other jobs."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class StreamSource:
    """A stream's Parquet source folder and checkpoint location.

    With a trigger ``interval`` such as ``"1 minute"``, the stream runs until stopped. Without one, it processes
    the available files and terminates.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, schema: StructType = INSPECTION_LOGS) -> DataFrame:
        """Read ``inbox`` and its subfolders as a streaming DataFrame. Each stream gets its own session."""
        reader = (
            _clone_session(self.spark)
            .readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def start(
        self,
        rows: DataFrame,
        write_fn: BatchWriter,
        mode: str = "update",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn`` with each batch and its ID. After a failure, the last batch is retried.

        ``rows`` must derive from :meth:`read`, so that ``settings`` apply only to this stream.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.spark):
                write_fn(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        for key, value in (settings or {}).items():
            rows.sparkSession.conf.set(key, value)
        return writer.trigger(**trigger).foreachBatch(write_batch).start()

    def start_updates(
        self,
        aggregated_df: DataFrame,
        write_fn: Callable[[DataFrame], None],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a streaming aggregation that calls ``write_fn`` with the groups updated by each batch.

        The rows hold totals rather than deltas, so writes are idempotent. They are materialized because
        each additional action on a batch would rerun the stateful operator.
        """
        return self.start(
            aggregated_df,
            lambda batch_df, _: write_fn(materialize(batch_df, self.spark)),
            settings=settings,
        )

    def start_once(
        self, rows: DataFrame, table: Table, write_fn: TableWriter
    ) -> StreamingQuery:
        """Call ``write_fn`` with the latest ``table`` snapshot, each uncommitted batch and metadata to commit with it.

        The metadata records the batch ID, which is used to skip batches that were already committed.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_key = f"stream_{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            snapshot = table.reopen()
            if batch_id > snapshot.notes.get(stream_key, -1):
                write_fn(snapshot, batch_df, {stream_key: batch_id})

        return self.start(rows, write_batch)


def dates_spanned(rows: DataFrame, start: Column, end: Column) -> list[int]:
    """Return the distinct date keys covered by any row's interval from ``start`` to ``end``, inclusive."""
    days = F.sequence(start.cast("date"), end.cast("date"))
    return collect_distinct_values(
        rows.select(F.explode(days).alias("day")), date_key(F.col("day"))
    )


def replay(
    rows: DataFrame,
    arrival_order: Column,
    job: Callable[[StreamSource], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay historical ``rows`` through a streaming ``job``, for example to backfill its tables.

    The rows are split into chunks by the numeric ``arrival_order`` and moved into a new source folder in that
    order. The job is restarted from its checkpoint for each chunk.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    feed = StreamSource(spark, folder.qualified("inbox"), folder.qualified("progress"))
    bounds = compute_range_boundaries(
        rows.select(arrival_order.alias("arrival")), "arrival", num_chunks
    )
    cutoff_filters = [
        arrival_order.isNull() | (arrival_order <= bound) for bound in bounds
    ]
    chunks = {
        f"delivery_{index}": rows.filter(within_cutoff & ~in_earlier_chunk)
        for index, (in_earlier_chunk, within_cutoff) in enumerate(
            pairwise([F.lit(False), *cutoff_filters, F.lit(True)])
        )
    }
    run_concurrently(
        spark,
        *[
            partial(chunk.write.parquet, folder.qualified(name))
            for name, chunk in chunks.items()
        ],
    )
    for name in chunks:
        folder.rename(name, f"inbox/{name}")
        job(feed).awaitTermination()
