"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linegauge.cross_checks import cross_check_sql
from linegauge.schemas import RAW_SCHEMAS
from linegauge.sources.tables import TableManifest, Table, partition_of

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

CLEANED_LOG_SCHEMA = (
    "inspection_id long, vin string, station_id string, defect_id string, "
    "inspection_duration_seconds long, timestamp timestamp_ntz"
)

_stdout_lock = Lock()
_tables_to_fail: set[str] = set()


def vin(number: int) -> str:
    """Return a synthetic 17-character VIN."""
    return f"VIN{number:014d}"


def timestamp_at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after midnight on Monday, 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(
    data_dir: Path, tables: Mapping[str, list[tuple]], num_files: int = 3
) -> str:
    """Write raw tables for the named queries, splitting each across files so that multiple tasks read it."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for i in range(num_files):
            pq.write_table(
                create_arrow_table(rows[i::num_files], RAW_SCHEMAS[name]),
                table_dir / f"{i}.parquet",
            )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with _stdout_lock, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def with_crash_injection(publish: Callable) -> Callable:
    """Wrap ``Table.publish`` so that :func:`stopped_before_publishing` can inject a crash."""

    def publish_or_crash(table: Table, manifest: TableManifest, notes=None) -> None:
        has_new_rows = not table.exists or manifest.folders != table.folders
        if table.folder.path.endswith(tuple(_tables_to_fail)) and has_new_rows:
            raise SimulatedCrash("stopped for the test")
        publish(table, manifest, notes)

    return publish_or_crash


@contextmanager
def stopped_before_publishing(path_ending: str) -> Iterator[None]:
    """Inject and expect a crash after the block writes new rows to a table but before it commits them."""
    _tables_to_fail.add(f"/{path_ending}")
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        _tables_to_fail.remove(f"/{path_ending}")


def get_changed_partitions(
    table: Table, previous_manifest: TableManifest
) -> set[str | None]:
    """Return the partitions with files added or removed since ``previous_manifest``."""
    return set(map(partition_of, set(previous_manifest.folders) ^ set(table.folders)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return [tuple(row) for row in df.collect()]


def _order(row: Sequence) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding errors."""
    actual, expected = (
        sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the raw tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(query, result_df: DataFrame, data_dir: str) -> None:
    """Assert that ``result_df`` matches the columns, types and rows of the query's reference SQL."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(cross_check_sql(query))
        dtypes = [
            (name, _DUCKDB_TO_SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert result_df.dtypes == dtypes, f"got {result_df.dtypes}, expected {dtypes}"
        assert_same_rows(result_df, expected.fetchall())
