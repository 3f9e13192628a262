"""Test the published folders as read by external tools, without this library."""

from unittest.mock import patch

import duckdb
import pytest

from linegauge.cross_checks import cross_check_sql
from linegauge.plans.gold import SUMMARIES
from linegauge.plans.lake import FACT, Gold
from linegauge.plans.publish import publish_lake
from linegauge.registry import QUERIES
from linegauge.schemas import LOG, MASTERS
from linegauge.sources.files import Folder
from tests.support import SimulatedCrash, assert_same_rows, connect_duckdb, create_df


def expected_counts(load_id: int, data_dir: str) -> list[tuple]:
    statements = {
        name: cross_check_sql(QUERIES[name])
        for name in ("dim_vehicle", FACT, *SUMMARIES)
    }
    statements |= {name: f"FROM {name}" for name in MASTERS} | {
        LOG: cross_check_sql(QUERIES["bronze_to_silver"])
    }
    statements |= {
        "dim_station": "FROM stations",
        "dim_defect": "SELECT defect_id, severity_level FROM defects",
    }
    with connect_duckdb(data_dir) as connection:
        tables = {
            name: connection.sql(statement) for name, statement in statements.items()
        }
        return [
            (
                load_id,
                name,
                column,
                len(values),
                values.count(None),
                len(set(values) - {None}),
            )
            for name, table in tables.items()
            for column, values in zip(table.columns, zip(*table.fetchall()))
        ]


@pytest.mark.parametrize("renames", [0, 1])
def test_interrupted_publish_does_not_mix_loads_and_retry_is_idempotent(
    spark, tmp_path, renames
):
    lake_dir = str(tmp_path)
    first_load = [(1, 10), (None, 20)]
    second_load = [(2, 30)]
    table = Gold.of_lake(spark, lake_dir).table("sales", "day")
    original_rename = Folder.rename
    remaining_renames = iter(range(renames))

    def read_published_rows() -> list[tuple]:
        files = [
            str(path) for path in (tmp_path / "published/gold/sales").rglob("*.parquet")
        ]
        return duckdb.read_parquet(files).fetchall() if files else []

    def rename_or_crash(*args) -> None:
        if next(remaining_renames, None) is None:
            raise SimulatedCrash("stopped for the test")
        original_rename(*args)

    table.overwrite(create_df(spark, first_load, "day int, amount long"))
    publish_lake(spark, lake_dir)
    table.overwrite(create_df(spark, second_load, "day int, amount long"))
    with patch.object(Folder, "rename", rename_or_crash), pytest.raises(SimulatedCrash):
        publish_lake(spark, lake_dir)
    assert_same_rows(read_published_rows(), [] if renames else first_load)

    publish_lake(spark, lake_dir)
    assert_same_rows(read_published_rows(), second_load)
    paths_before = set(tmp_path.rglob("*"))
    publish_lake(spark, lake_dir)
    assert set(tmp_path.rglob("*")) == paths_before
