"""Discover stored tables and register them in the Spark SQL catalog."""

import hashlib
import posixpath
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linegauge.session import run_concurrently
from linegauge.sources.files import Folder
from linegauge.sources.raw import quote_name
from linegauge.sources.tables import WRITE_COLUMN, Table, partition_of

_FINGERPRINT_LENGTH = 12


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _detect_foreign_format(folder: Folder) -> str | None:
    """Detect the format of a table written by another tool. Delta Lake requires its package on Spark's classpath."""
    if folder.has("_delta_log"):
        return "delta"
    return (
        "parquet" if folder.has("_SUCCESS") or folder.has_match("*.parquet") else None
    )


def discover_tables(spark: SparkSession, base_path: str) -> dict[str, Table]:
    """Find the native, plain Parquet and Delta Lake tables in the subdirectories of ``base_path``."""
    candidates = {
        name: Table(spark, posixpath.join(base_path, name))
        for name in Folder(spark, base_path).subfolders()
    }
    return {
        name: table
        for name, table in candidates.items()
        if table.exists or _detect_foreign_format(table.folder)
    }


def read_tables(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Read every table under ``base_path``, keyed by directory name."""
    return {
        name: (
            table.read()
            if table.exists
            else spark.read.load(
                table.folder.path, _detect_foreign_format(table.folder)
            )
        )
        for name, table in discover_tables(spark, base_path).items()
    }


def _declare_native_table(table: Table, identifier: str) -> list[str]:
    """Create an external table whose partitions are exactly the directories of the current snapshot."""
    snapshot = table.current
    partition_columns = [
        quote_name(key) for key in (WRITE_COLUMN, snapshot.partition_by) if key
    ]
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({snapshot.schema.toDDL()}, {WRITE_COLUMN} STRING) "
        f"USING parquet PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_sql_literal(table.data.qualified())}"
    )
    partition_specs = [
        ", ".join(
            f"{key} = {_sql_literal(partition_of(segment))}"
            for key, segment in zip(partition_columns, folder.split("/"))
        )
        for folder in snapshot.folders
    ]
    if partition_specs:
        partitions = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
        table.spark.sql(f"ALTER TABLE {identifier} ADD IF NOT EXISTS {partitions}")
    return snapshot.schema.names


def _declare_foreign_table(table: Table, identifier: str) -> list[str]:
    """Create an external table with the schema and partitions inferred from the files."""
    spark = table.spark
    spark.sql(f"DROP TABLE IF EXISTS {identifier}")
    location = _sql_literal(table.folder.qualified())
    spark.sql(
        f"CREATE TABLE {identifier} USING {_detect_foreign_format(table.folder)} LOCATION {location}"
    )
    columns = spark.catalog.listColumns(identifier)
    if any(column.isPartition for column in columns):
        spark.catalog.recoverPartitions(identifier)
    return [column.name for column in columns]


def _register(
    table: Table, name: str, database: str, files_database: str, declared: list[str]
) -> None:
    state = repr((table.folder.qualified(), table.current))
    external_name = f"{name.lower()}_{hashlib.sha256(state.encode()).hexdigest()[:_FINGERPRINT_LENGTH]}"
    identifier = f"{files_database}.{quote_name(external_name)}"
    columns = (_declare_native_table if table.exists else _declare_foreign_table)(
        table, identifier
    )
    select_list = ", ".join(map(quote_name, columns))
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{quote_name(name)} AS SELECT {select_list} FROM {identifier}"
    )
    for existing_name in declared:
        if existing_name != external_name and re.fullmatch(
            rf"{name.lower()}_[0-9a-f]{{{_FINGERPRINT_LENGTH}}}", existing_name
        ):
            table.spark.sql(f"DROP TABLE {files_database}.{quote_name(existing_name)}")


def register_tables(spark: SparkSession, base_path: str, database: str) -> list[str]:
    """Register every table under ``base_path`` as ``<database>.<directory name>``, and return the names.

    No data is copied. Each name is a view over an external table in ``<database>_files``. The view preserves the
    stored column order, which a partitioned table would not. Registering again switches the view to the new data
    and schema only after the new external table is fully created.
    """
    tables = discover_tables(spark, base_path)
    views_database = quote_name(database)
    files_database = quote_name(f"{database}_files")
    for identifier, relative_path in (
        (views_database, "_catalog/views"),
        (files_database, "_catalog/files"),
    ):
        location = _sql_literal(Folder(spark, base_path).qualified(relative_path))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier} LOCATION {location}")
    existing_tables = [
        row.tableName for row in spark.sql(f"SHOW TABLES IN {files_database}").collect()
    ]
    run_concurrently(
        spark,
        *[
            partial(
                _register, table, name, views_database, files_database, existing_tables
            )
            for name, table in tables.items()
        ],
    )
    return list(tables)


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views and run an ad hoc SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(quote_name(name))
    return spark.sql(statement)
