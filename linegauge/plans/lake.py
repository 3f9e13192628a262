"""Storage layout of the silver and gold layers.

The log, the fact table and the daily summaries are partitioned by date from the initial load, so later changes
rewrite only the affected partitions.
"""

import posixpath
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.functions.calendar import date_key
from linegauge.schemas import LOG
from linegauge.sources.raw import UNPARSED_CELLS
from linegauge.sources.tables import Table
from linegauge.warehouse.cleansing import UNPARSED_TIMESTAMP

FACT = "fact_inspections"
# Lineage columns: a streamed report's raw values, and a row's source file and line in an incremental export.
AS_SENT = "as_sent"
EXPORT_COLUMNS = ("file_id", "line_id")
# Metadata columns on log and fact rows, present depending on which jobs have run. Not part of the logical schema.
METADATA_COLUMNS = (
    UNPARSED_TIMESTAMP,
    UNPARSED_CELLS,
    "correction_id",
    AS_SENT,
    *EXPORT_COLUMNS,
)


@dataclass(frozen=True)
class Layer:
    """A data lake layer with one subfolder per table. Each call opens the table's current version."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_lake(cls, spark: SparkSession, lake: str) -> Self:
        """Return the layer in the subfolder named after its class, such as ``<lake>/silver``."""
        return cls(spark, posixpath.join(lake, cls.__name__.lower()))

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, posixpath.join(self.folder, name), partition_by)

    def quarantine(self, source: str) -> Table:
        """Return the quarantine table for rows rejected from ``source``."""
        return self.table(f"quality/rejected_{source}")


class Silver(Layer):
    """The silver layer: the cleaned log, the three master tables and the data quality results."""

    def log(self) -> Table:
        """Return the cleaned log table."""
        return self.table(LOG, "date_key")

    def read_log(self) -> DataFrame:
        """Read the cleaned log without the partition column and the unparsed values retained for backfills."""
        return self.log().read().drop("date_key", UNPARSED_TIMESTAMP, UNPARSED_CELLS)

    def metrics(self) -> Table:
        """Return the table of data quality rule results for all runs."""
        return self.table("quality/rule_results", "run_id")

    def line_counts(self) -> Table:
        """Return the table of valid and rejected line counts per incremental export."""
        return self.table("quality/line_counts")


class Gold(Layer):
    """The gold layer: the star schema and the marts."""

    def fact(self) -> Table:
        """Return the inspection fact table."""
        return self.table(FACT, "date_key")


def with_date_key(log: DataFrame) -> DataFrame:
    """Add the silver table's ``date_key`` partition column to the cleaned log."""
    return log.withColumn("date_key", date_key(F.col("timestamp")))
