import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from linegauge.operators import lookup, skew
from linegauge.schemas import RAW_SCHEMAS
from linegauge.session import build_session
from linegauge.sources import tables
from linegauge.warehouse.plant import Plant
from tests.odd_tables import generate_edge_case_tables
from tests.support import with_crash_injection, write_tables

_MAX_CONCURRENT_CASES = 6
_outcomes: dict[Callable, dict[str, Future]] = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving to verify that plant-local timestamps ignore the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in RAW_SCHEMAS}
    )


@pytest.fixture(scope="session")
def odd_plant(spark, odd_dir) -> Plant:
    return Plant.open(spark, odd_dir)


@pytest.fixture(autouse=True)
def stoppable_tables(monkeypatch) -> None:
    monkeypatch.setattr(
        tables.Table, "publish", with_crash_injection(tables.Table.publish)
    )


@pytest.fixture
def cluster_plans(spark, monkeypatch) -> Iterator[None]:
    """Force large-table query plans on small tables: disable broadcasts, split hot keys and rebalance writes."""
    monkeypatch.setattr(tables, "SMALL_WRITE_BYTES", -1)
    monkeypatch.setattr(lookup, "ALWAYS_BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def side_by_side(request) -> Callable[[Callable[[str], None], str], None]:
    """Run ``check(name)`` concurrently for the cases of a test parametrized by ``name``.

    Queries on small tables are dominated by single-threaded planning, so the first case runs all selected
    cases in a thread pool and each case then reports its own result.
    """

    def run_case(check: Callable[[str], None], name: str) -> None:
        test = request.function
        if test not in _outcomes:
            case_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
                _outcomes[test] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        _outcomes[test][name].result()

    return run_case
