"""Access to the raw (bronze) tables, stored as Parquet files or as the plant's CSV exports."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from linegauge.operators.rows import union_by_name
from linegauge.schemas import EXPORTS, LOG, RAW_SCHEMAS
from linegauge.session import run_concurrently
from linegauge.sources.files import Folder

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Map column of raw text that failed to parse, keyed by column name, or by WHOLE_RECORD for a corrupt record.
UNPARSED_CELLS = "unread_cells"
WHOLE_RECORD = "record"

# Marks a write_csv output folder, whose files are well-formed, share a header and may contain quoted line breaks.
_MULTILINE_EXPORT_MARKER = "_QUOTED_LINE_BREAKS"
# Multiline CSV files are not splittable, so cap each at about 20 MB of log data.
ROWS_PER_EXPORT_FILE = 250_000
_MAX_CONCURRENT_HEADER_READS = 32
_ROW_INDEX_MASK = (1 << 33) - 1


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files under ``path`` by header, reading only the first line of each."""
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(
            files, pool.map(lambda file: Folder(spark, file).first_line(""), files)
        ):
            if header is not None:
                files_by_header[header].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
    return list(files_by_header.values()) if len(files_by_header) > 1 else [[path]]


def _read_csv_group(
    spark: SparkSession, paths: list[str], schema: StructType, multiline: bool
) -> DataFrame:
    """Read CSV files that share the same header."""
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "columnNameOfCorruptRecord": UNPARSED_CELLS,
    }
    header = spark.read.options(**options).csv(paths).schema
    if missing_cols := [name for name in schema.names if name not in header.names]:
        raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_cols)}")
    raw_df = (
        spark.read.options(**options)
        .schema(StructType([*header]).add(UNPARSED_CELLS, "string"))
        .csv(paths)
    )
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    extra_cols = [
        F.col(quote_name(name)) for name in header.names if name not in typed_cols
    ]
    errors = {WHOLE_RECORD: F.col(UNPARSED_CELLS)} | {
        name: F.when(typed_cols[name].isNull(), F.col(name))
        for name in get_non_string_columns(schema)
    }
    error_map = F.map_filter(
        F.map_from_arrays(F.lit(list(errors)), F.array(*errors.values())),
        lambda _, v: v.isNotNull(),
    )
    has_errors = F.coalesce(*errors.values()).isNotNull()
    return raw_df.select(
        *typed_cols.values(),
        *extra_cols,
        F.when(has_errors, error_map).alias(UNPARSED_CELLS),
    )


def get_non_string_columns(schema: StructType) -> list[str]:
    """Return the names of the columns that need a cast from string, which can fail."""
    return [field.name for field in schema if field.dataType != StringType()]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = False,
    keep_unread: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. Empty cells become null.

    By default each line is one record, so files are splittable and corruption such as an unclosed quote affects
    only that line, which is parsed as far as possible. ``multiline`` allows quoted line breaks; each file is then
    read by a single task and must be well-formed. It is always enabled for folders written by :func:`write_csv`.

    Columns are matched to ``schema`` using each file's header: values that fail to cast become null, missing columns
    raise an error and extra columns are kept as strings. ``keep_unread`` adds :data:`UNPARSED_CELLS`, which is null
    for valid records. Without a schema, types are inferred, which takes an extra pass and requires identical headers.
    """
    has_export_marker = Folder(spark, path).has(_MULTILINE_EXPORT_MARKER)
    if schema is None:
        reader = spark.read.options(
            **CSV_DIALECT, multiLine=multiline or has_export_marker
        )
        return reader.csv(path, inferSchema=True, enforceSchema=False)
    file_groups = [[path]] if has_export_marker else _group_files_by_header(spark, path)
    df = union_by_name(
        _read_csv_group(spark, paths, schema, multiline or has_export_marker)
        for paths in file_groups
    )
    return df if keep_unread else df.drop(UNPARSED_CELLS)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines as ``line_id`` (increasing within a file), ``file_id`` (the file path) and ``line_text``.

    Each line takes at least one byte, so adding its index within the split to the split's offset preserves order.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return spark.read.text(path).select(
        (F.col("_metadata.file_block_start") + row_index).alias("line_id"),
        F.col("_metadata.file_path").alias("file_id"),
        F.col("value").alias("line_text"),
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new folder of small CSV files that round-trip through :func:`read_csv`, except for empty strings."""
    rows.write.options(
        **CSV_DIALECT, quoteAll=True, maxRecordsPerFile=ROWS_PER_EXPORT_FILE
    ).csv(path)
    Folder(rows.sparkSession, path).write_text(_MULTILINE_EXPORT_MARKER, "")


def quote_name(name: str) -> str:
    """Quote a column or table name for use in expressions and SQL."""
    return "`" + name.replace("`", "``") + "`"


class RawTables:
    """The raw tables by name. Tables are loaded lazily, so only those that a job reads need to exist."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open tables stored as ``<folder>/<name>.parquet``, falling back to ``<folder>/<name>.csv``."""
        root = Folder(spark, folder)
        csv_tables = cls.from_csv(spark, folder)

        def load_table(name: str) -> DataFrame:
            if root.has(f"{name}.csv") and not root.has(f"{name}.parquet"):
                return csv_tables.table(name)
            return spark.read.schema(RAW_SCHEMAS[name]).parquet(
                posixpath.join(folder, f"{name}.parquet")
            )

        return cls(load_table)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = RAW_SCHEMAS,
        multiline: bool = False,
        keep_unread: bool = False,
    ) -> Self:
        """Open tables at ``<folder>/<name>.csv``; see :func:`read_csv`. ``keep_unread`` applies only to the log."""

        def load_table(name: str) -> DataFrame:
            path = posixpath.join(folder, f"{name}.csv")
            return read_csv(
                spark, path, schemas[name], multiline, keep_unread and name == LOG
            )

        return cls(load_table)

    @property
    def log(self) -> DataFrame:
        """The inspection log, with one row per station report."""
        return self.table(LOG)

    @property
    def vehicles(self) -> DataFrame:
        """The vehicle master table, which may contain duplicate VINs."""
        return self.table("vehicles")

    @property
    def stations(self) -> DataFrame:
        """The station master table."""
        return self.table("stations")

    @property
    def defects(self) -> DataFrame:
        """The defect code master table."""
        return self.table("defects")

    @property
    def corrections(self) -> DataFrame:
        """Corrections to the log, sent later as full rows."""
        return self.table("inspection_corrections")

    @property
    def revisions(self) -> DataFrame:
        """Later versions of vehicle master records."""
        return self.table("vehicle_revisions")

    @property
    def csv_lines(self) -> DataFrame:
        """Unparsed lines from additional log exports."""
        return self.table("log_csv_lines")

    def exports(self) -> dict[str, DataFrame]:
        """Return the log and its three master tables, keyed by name."""
        return {name: self.table(name) for name in EXPORTS}

    def export_csv(self, folder: str) -> None:
        """Export the log and its master tables to a new bronze folder that :meth:`from_csv` can read."""
        write_tasks = [
            partial(write_csv, df, posixpath.join(folder, f"{name}.csv"))
            for name, df in self.exports().items()
        ]
        run_concurrently(self.log.sparkSession, *write_tasks)
