import gzip
import itertools
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from linegauge.plans.housekeeping import compact, list_unreferenced_folders
from linegauge.quality.csv_exports import classify_lines
from linegauge.schemas import INSPECTION_LOGS, STATIONS
from linegauge.sources import raw, scratch
from linegauge.sources.catalog import read_tables, register_tables, run_sql
from linegauge.sources.tables import ConcurrentWriteError, SchemaChangeError, Table
from tests.support import (
    assert_same_rows,
    get_changed_partitions,
    create_df,
    get_physical_plan,
    stopped_before_publishing,
)

DAILY_SCHEMA = "name string, day int, amount long"
ROWS = [("a", 1, 10), ("b", 2, 20), ("c", None, 30)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    sales_table = Table(spark, str(tmp_path / "sales"), "day")
    sales_table.overwrite(create_df(spark, ROWS, DAILY_SCHEMA), {"load": 1})
    return sales_table


def test_partitioned_table_preserves_column_order_types_and_null_partition(table):
    assert table.reopen().read().dtypes == [
        ("name", "string"),
        ("day", "int"),
        ("amount", "bigint"),
    ]
    assert_same_rows(table.reopen().read(), ROWS)
    assert_same_rows(table.read([None, 7]), ROWS[2:])


def test_replace_partitions_leaves_other_files_unchanged(spark, table):
    previous_version = table.current
    unchanged_files = table.read([1]).inputFiles()
    table.replace_partitions(
        [2, None], create_df(spark, [("d", 3, 40)], DAILY_SCHEMA), {"merge": 2}
    )
    assert_same_rows(table.reopen().read(), [("a", 1, 10), ("d", 3, 40)])
    assert table.read([1]).inputFiles() == unchanged_files
    assert get_changed_partitions(table, previous_version) == {"2", "3", None}
    assert table.reopen().notes == {"load": 1, "merge": 2}
    assert sorted(Path(folder).name for folder in list_unreferenced_folders(table)) == [
        "day=2",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    with pytest.raises(Exception, match="broken row"):
        table.overwrite(
            table.read().withColumn("name", F.raise_error("broken row").cast("string"))
        )
    with stopped_before_publishing("sales"):
        table.overwrite(table.read().limit(1))
    assert_same_rows(table.reopen().read(), ROWS)


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("amount", F.lit("changed")))
    assert_same_rows(snapshot_df, ROWS)
    assert table.notes == {}


def test_second_concurrent_writer_fails(spark, table):
    stale_table = table.reopen()
    table.append(create_df(spark, [("d", 1, 1)], DAILY_SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        stale_table.append(create_df(spark, [("e", 1, 1)], DAILY_SCHEMA))
    assert_same_rows(table.reopen().read(), [*ROWS, ("d", 1, 1)])


def test_append_enforces_schema_unless_new_columns_are_declared(spark, table):
    extra_column_df = create_df(spark, [("d", 1, 1, 5)], f"{DAILY_SCHEMA}, extra long")
    with pytest.raises(SchemaChangeError):
        table.append(extra_column_df)
    table.append(extra_column_df, new_columns=["extra"])
    table.append(create_df(spark, [("e", 1, 2)], DAILY_SCHEMA))
    assert_same_rows(
        table.read([1]), [("a", 1, 10, None), ("d", 1, 1, 5), ("e", 1, 2, None)]
    )


def test_replace_partitions_on_large_table_preserves_retained_rows(
    spark, table, cluster_plans
):
    table.replace_partitions(
        [2, None],
        create_df(spark, [("d", 3, 40)], DAILY_SCHEMA),
        in_place=table.read([None]),
    )
    assert_same_rows(table.reopen().read(), [ROWS[0], ROWS[2], ("d", 3, 40)])
    assert table.partitions() == {"1", "3", None} and table.notes == {"load": 1}
    with pytest.raises(SchemaChangeError, match="not stored by name"):
        Table(spark, table.folder.path, "name").append(table.read())


def test_direct_parquet_read_of_versioned_table_fails_instead_of_mixing_loads(
    spark, table
):
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.folder.path)


def test_overwrite_works_on_viewfs_mount(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./tables", tmp_path.as_uri()
    )
    for rows in (ROWS, ROWS[:1]):
        Table(spark, "viewfs://lake/tables/sales").overwrite(
            create_df(spark, rows, DAILY_SCHEMA)
        )
        assert_same_rows(Table(spark, "viewfs://lake/tables/sales").read(), rows)


def test_compaction_leaves_one_folder_per_partition(spark, table):
    table.append(create_df(spark, ROWS[1:], DAILY_SCHEMA))
    compact(table)
    assert len(table.current.folders) == 3 and table.notes == {"load": 1}
    assert_same_rows(table.read(), ROWS + ROWS[1:])


def test_string_partition_values_support_special_characters(spark, tmp_path):
    rows = [("2024-01-01 10:00/a=b%", 1), ("007", 2)]
    table = Table(spark, str(tmp_path / "runs"), "run")
    table.overwrite(create_df(spark, rows, "run string, n int"))
    for row in rows:
        assert_same_rows(table.read([row[0]]), [row])


def test_reopen_loads_latest_version(table):
    for load_id in range(2, 35):
        table.publish(table.current, {"load": load_id})
        assert table.reopen().notes == {"load": load_id}


def test_delta_table_is_not_read_as_plain_parquet(spark, tmp_path):
    create_df(spark, ROWS, DAILY_SCHEMA).write.parquet(str(tmp_path / "sales"))
    (tmp_path / "sales" / "_SUCCESS").unlink()
    assert_same_rows(read_tables(spark, str(tmp_path))["sales"], ROWS)
    (tmp_path / "sales" / "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_tables(spark, str(tmp_path))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_register_tables_picks_up_new_tables_rows_and_schemas(spark, table, tmp_path):
    database = scratch.generate_unique_name("test")
    snapshot_df = table.read()
    (tmp_path / "not_a_table").mkdir()
    for _ in range(2):
        assert register_tables(spark, str(tmp_path), database) == ["sales"]
        assert_same_rows(spark.table(f"{database}.sales"), ROWS)
    assert sorted(spark.table(f"{database}.sales").inputFiles()) == sorted(
        table.read().inputFiles()
    )
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        spark.table(f"{database}.sales").filter("day = 1")
    )

    table.replace_partitions([2], create_df(spark, [("d", 1, 40)], DAILY_SCHEMA))
    create_df(spark, ROWS, DAILY_SCHEMA).write.partitionBy("day").parquet(
        str(tmp_path / "plain")
    )
    assert register_tables(spark, str(tmp_path), database) == ["plain", "sales"]
    assert_same_rows(spark.table(f"{database}.sales"), [ROWS[0], ROWS[2], ("d", 1, 40)])
    assert_same_rows(
        spark.table(f"{database}.plain").select("name", "day", "amount"), ROWS
    )

    table.overwrite(create_df(spark, [(True, 5)], "flag boolean, day int"))
    register_tables(spark, str(tmp_path), database)
    assert spark.table(f"{database}.sales").dtypes == [
        ("flag", "boolean"),
        ("day", "int"),
    ]
    assert len(spark.catalog.listTables(f"{database}_files", "sales*")) == 1
    assert_same_rows(snapshot_df, ROWS)


def test_run_sql_queries_tables_in_folder(spark, table, tmp_path):
    result = run_sql(
        spark, "SELECT sum(amount) FROM sales", read_tables(spark, str(tmp_path))
    )
    assert_same_rows(result, [(60,)])


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        " ",
        "\n",
        "\r",
        "\t",
        "#",
        "é",
        "\ufeff",
        "\x01",
        "\0",
    ]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    rows = [(value, "null", value) for value in values] + [
        (None, None, None),
        ("x" * 50_000, "\\N", "NaN"),
    ]
    raw.write_csv(
        create_df(spark, [*rows, ("", "", "end")], STATIONS), str(tmp_path / "stations")
    )
    assert_same_rows(
        raw.read_csv(spark, str(tmp_path / "stations"), STATIONS),
        [*rows, (None, None, "end")],
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    csv_path = tmp_path / "log.csv"
    csv_path.write_bytes(
        b"vin,shop.note,inspection_duration_seconds,inspection_id,station_id,defect_id,timestamp\r\n"
        b'V, hi ,soon,1,S,"",T\r\n'
    )
    log_df = raw.read_csv(spark, str(csv_path), INSPECTION_LOGS)
    assert log_df.columns == [*INSPECTION_LOGS.names, "shop.note"]
    assert_same_rows(log_df, [(1, "V", "S", None, "T", None, " hi ")])
    assert dict(raw.read_csv(spark, str(csv_path)).dtypes)["inspection_id"] == "int"
    with pytest.raises(ValueError, match="zone_name"):
        raw.read_csv(spark, str(csv_path), STATIONS)


@pytest.mark.parametrize(("zone", "multiline"), [('"A, B"', False), ('"A\nB"', True)])
def test_large_csv_is_split_unless_multiline(spark, tmp_path, zone, multiline):
    csv_path = tmp_path / "stations.csv"
    csv_path.write_text(
        "station_id,zone_name,inspection_type\n"
        + f"{'S' * 1000},{zone},manual\n" * 10_000
    )
    stations_df = raw.read_csv(spark, str(csv_path), STATIONS, multiline)
    assert_same_rows(
        stations_df.groupBy("zone_name").count(), [(zone.strip('"'), 10_000)]
    )
    assert (
        stations_df.select(F.spark_partition_id()).distinct().count() > 1
    ) != multiline


@pytest.mark.parametrize("width", [1, 10_000])
@pytest.mark.parametrize("damage", ['S10,"Body,manual', 'S10,Bo"dy,"manual'])
def test_unclosed_quote_corrupts_only_its_own_line_at_any_file_size(
    spark, tmp_path, width, damage
):
    # Synthetic CSV export with a deliberately malformed tenth record.
    valid_rows = [(f"S{n}", "Z" * width, "manual") for n in range(1, 1001) if n != 10]
    lines = [
        "station_id,zone_name,inspection_type",
        *map(",".join, valid_rows[:9]),
        damage,
        *map(",".join, valid_rows[9:]),
    ]
    (tmp_path / "stations.csv").write_text("\n".join(lines))
    stations_df = raw.read_csv(spark, str(tmp_path / "stations.csv"), STATIONS)
    assert_same_rows(stations_df.filter("station_id <> 'S10'"), valid_rows)
    assert stations_df.count() == 1000
    assert (stations_df.select(F.spark_partition_id()).distinct().count() > 1) == (
        width > 1
    )


def test_files_with_different_column_orders_are_read_together(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text(
        "station_id,zone_name,inspection_type\nS1,Body,manual\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"inspection_type,floor,station_id,zone_name\nrobot,2,S2,Gate\n")
    )
    (tmp_path / "empty.csv").touch()
    expected = [("S1", "Body", "manual", None), ("S2", "Gate", "robot", "2")]
    assert_same_rows(raw.read_csv(spark, str(tmp_path), STATIONS), expected)


def test_split_file_preserves_line_order_and_header(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "vin,inspection_id\n" + "".join(f"{'V' * 1000},{n}\n" for n in range(10_000))
    )
    (tmp_path / "small.csv").write_text("inspection_id\n10000\n")
    lines_df = raw.read_csv_lines(spark, str(tmp_path))
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 1
    classified_df = (
        classify_lines(lines_df).orderBy("file_id", "line_id").select("inspection_id")
    )
    assert [row.inspection_id for row in classified_df.collect()] == list(range(10_001))


def test_materialize_writes_to_session_folder_and_only_temporary_results_are_removed(
    spark, tmp_path
):
    with patch.object(spark.conf, "get", return_value=str(tmp_path)):
        retained_df = scratch.materialize(spark.range(3))
        with scratch.temporary_steps(spark):
            assert scratch.materialize(spark.range(5)).count() == 5
            assert len(list(tmp_path.rglob("_SUCCESS"))) == 2
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark):
    sc = spark.sparkContext
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(sc, "getCheckpointDir", return_value=None),
        patch.object(sc, "master", "yarn"),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        scratch.get_checkpoint_folder(spark)
