"""Parquet tables with atomic commits, so that readers always see a complete snapshot.

Spark's built-in overwrite deletes the target folder before writing, so a failed job would leave a partial table.
Here each write goes to a new folder, and an atomically replaced manifest lists the current data folders::

    fact_inspections/_data/write_id=w_5f0c.../date_key=20240105/part-*.parquet
    fact_inspections/_current.json

External tools read the plain folders maintained by :mod:`linegauge.plans.publish`.
"""

import json
import posixpath
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linegauge.operators.rows import union_by_name
from linegauge.sources.files import Folder
from linegauge.sources.scratch import generate_unique_name
from linegauge.sources.sizes import estimate_input_bytes

WRITE_COLUMN = "write_id"
_MANIFEST_FILE = "_current.json"
# Up to this input size, write time is dominated by opening files rather than by shuffling rows.
SMALL_WRITE_BYTES = 16 << 20

TableMetadata = Mapping[str, Any]


class SchemaChangeError(ValueError):
    """Raised when a write is incompatible with the table's schema or partitioning."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified the table since this job opened it."""


def partition_of(folder: str) -> str | None:
    """Parse the partition value from a data folder's name, as a string, or None for the null partition."""
    value = unquote(folder.rpartition("=")[2])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def get_column_types(
    schema: StructType, exclude: Collection[str] = ()
) -> list[tuple[str, str]]:
    """Return the column names and types in order. Nothing else matters when comparing stored schemas."""
    return [
        (field.name, field.dataType.simpleString())
        for field in schema
        if field.name not in exclude
    ]


@dataclass(frozen=True)
class TableManifest:
    """A table's schema and data folders, plus the metadata (``notes``) that jobs use to track progress."""

    columns: dict
    partition_by: str | None
    folders: list[str]
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The table schema."""
        return StructType.fromJson(self.columns)

    def folders_of(self, partitions: Collection) -> list[str]:
        """Return the data folders for the given partition values."""
        if partitions and not self.partition_by:
            raise ValueError("the table has no partitions")
        partition_values = {
            None if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if partition_of(folder) in partition_values
        ]


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    Data is partitioned by ``partition_by``, which defaults to the table's existing partition column.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.data = Folder(spark, posixpath.join(self.folder.path, "_data"))
        self.current = self._stored_contents()
        self.partition_by = partition_by or (
            self.current.partition_by if self.current else None
        )

    def _stored_contents(self) -> TableManifest | None:
        return (
            TableManifest(**json.loads(self.folder.read_text(_MANIFEST_FILE)))
            if self.folder.has(_MANIFEST_FILE)
            else None
        )

    def reopen(self) -> "Table":
        """Return the latest snapshot of this table, including commits made by other jobs."""
        return Table(self.spark, self.folder.path, self.partition_by)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self.current is not None

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata that jobs have committed with their writes since the last overwrite."""
        return self.current.notes if self.current else {}

    @property
    def folders(self) -> list[str]:
        """The current data folders. Folders are immutable, so the same name always refers to the same rows."""
        return self.current.folders if self.current else []

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions, as strings."""
        return set(map(partition_of, self.folders))

    def lies_in(self, partitions: Collection) -> Column:
        """Build a predicate that matches rows in the given partitions."""
        partition_col = F.col(self.partition_by).cast("string")
        predicate = partition_col.isin(
            [str(partition) for partition in partitions if partition is not None]
        )
        return predicate | partition_col.isNull() if None in partitions else predicate

    def read(
        self, partitions: Collection | None = None, staged: TableManifest | None = None
    ) -> DataFrame:
        """Read the current or ``staged`` data. If ``partitions`` is given, others are pruned before file listing."""
        manifest = staged or self.current
        if manifest is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = manifest.schema
        folders = (
            manifest.folders if partitions is None else manifest.folders_of(partitions)
        )
        if not folders:
            return self.spark.range(0).select(
                [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        paths = [posixpath.join(self.data.path, folder) for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.data.path)
            .parquet(*paths)
            .to(schema)
        )

    def _arranged(
        self, rows: DataFrame | None, in_place: DataFrame | None
    ) -> DataFrame:
        """Repartition for writing: each small partition goes to one task, and large ones are split across tasks."""
        combined_df = union_by_name([in_place, rows])
        if estimate_input_bytes(combined_df) <= SMALL_WRITE_BYTES:
            return combined_df.repartition(
                self.spark.sparkContext.defaultParallelism, self.partition_by
            )
        return (
            in_place
            if rows is None
            else union_by_name([in_place, rows.hint("rebalance", self.partition_by)])
        )

    def stage(
        self, rows: DataFrame | None = None, in_place: DataFrame | None = None
    ) -> TableManifest:
        """Write ``rows`` and ``in_place`` without committing them. Pass the returned manifest to :meth:`publish`.

        Use ``in_place`` for rows read from a table with the same partitioning, which need no shuffle.
        """
        write_dir = f"{WRITE_COLUMN}={generate_unique_name('w')}"
        output_df = (
            self._arranged(rows, in_place)
            if self.partition_by
            else union_by_name([in_place, rows])
        )
        output_df.write.parquet(
            posixpath.join(self.data.path, write_dir), partitionBy=self.partition_by
        )
        folders = (
            [
                f"{write_dir}/{partition}"
                for partition in self.data.subfolders(write_dir)
            ]
            if self.partition_by
            else [write_dir]
        )
        return TableManifest(
            output_df.schema.toNullable().jsonValue(), self.partition_by, folders, {}
        )

    def publish(
        self, manifest: TableManifest, notes: TableMetadata | None = None
    ) -> None:
        """Atomically commit ``manifest`` and ``notes``. A table supports only one writer at a time."""
        if self._stored_contents() != self.current:
            raise ConcurrentWriteError(f"{self.folder.path} was changed by another job")
        manifest_json = json.dumps(
            asdict(replace(manifest, notes={**manifest.notes, **(notes or {})}))
        )
        self.folder.write_text(_MANIFEST_FILE, manifest_json)
        self.current = TableManifest(**json.loads(manifest_json))

    def overwrite(self, rows: DataFrame, notes: TableMetadata | None = None) -> None:
        """Replace the table's data, schema and metadata."""
        self.publish(self.stage(rows), notes)

    def replace_partitions(
        self,
        partitions: Collection,
        rows: DataFrame | None,
        notes: TableMetadata | None = None,
        in_place: DataFrame | None = None,
        new_columns: Collection[str] = (),
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows`` and ``in_place``. No other files are touched.

        Incoming columns must be in the table schema, except for ``new_columns``, which are null in existing rows.
        """
        if self.current is None:
            self.publish(self.stage(rows, in_place), notes)
            return
        table_schema = self.current.schema
        incoming_schema = union_by_name([in_place, rows]).schema.toNullable()
        new_fields = [
            field
            for field in incoming_schema
            if field.name in new_columns and field.name not in table_schema.names
        ]
        merged_schema = StructType(table_schema.fields + new_fields)
        if unknown_cols := set(get_column_types(incoming_schema)) - set(
            get_column_types(merged_schema)
        ):
            raise SchemaChangeError(
                f"{self.folder.path} has no columns {sorted(unknown_cols)}"
            )
        if self.partition_by != self.current.partition_by:
            raise SchemaChangeError(
                f"{self.folder.path} is not stored by {self.partition_by}"
            )
        dropped = set(self.current.folders_of(partitions))
        folders = [
            folder for folder in self.folders if folder not in dropped
        ] + self.stage(rows, in_place).folders
        self.publish(
            replace(self.current, columns=merged_schema.jsonValue(), folders=folders),
            notes,
        )

    def append(
        self,
        rows: DataFrame,
        notes: TableMetadata | None = None,
        new_columns: Collection[str] = (),
    ) -> None:
        """Append ``rows`` to the table."""
        self.replace_partitions([], rows, notes, new_columns=new_columns)
