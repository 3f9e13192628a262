"""Each stream must converge to the batch result, regardless of arrival order or where it is interrupted."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linegauge.plans.lake import AS_SENT, FACT, Gold, Layer, Silver
from linegauge.plans.workflow import run_with_quality_gate
from linegauge.registry import QUERIES
from linegauge.schemas import LOG, RAW_SCHEMAS
from linegauge.streaming import alerts, figures, loads, sessions
from linegauge.streaming.feed import StreamSource
from linegauge.warehouse.cleansing import UNPARSED_TIMESTAMP
from linegauge.warehouse.marts import MEASURES
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    get_changed_partitions,
    stopped_before_publishing,
    vin,
)


@dataclass(frozen=True)
class StreamSpec:
    job: Callable
    masters: tuple[str, ...]
    table: str
    extra_columns: tuple[str, ...] = ()
    layer: type[Layer] = Gold
    source: str = LOG


STREAMS = {
    "stream_bronze_to_silver": StreamSpec(
        loads.stream_silver_log,
        ("defects",),
        LOG,
        ("date_key", UNPARSED_TIMESTAMP),
        Silver,
    ),
    "stream_fact_dedup": StreamSpec(
        loads.stream_distinct_fact, ("defects",), FACT, (AS_SENT,)
    ),
    "stream_apply_corrections": StreamSpec(
        loads.stream_corrections, ("defects",), FACT, source="inspection_corrections"
    ),
    "stream_shift_performance": StreamSpec(
        figures.stream_shift_performance,
        ("vehicles", "defects"),
        figures.SHIFT_PERFORMANCE,
        tuple(MEASURES),
    ),
    "stream_quality_metrics": StreamSpec(
        figures.stream_quality_metrics, (), figures.QUALITY_METRICS
    ),
    "stream_zone_windows": StreamSpec(
        figures.stream_zone_windows,
        ("stations", "defects"),
        figures.ZONE_WINDOWS,
        ("month_key",),
    ),
    "stream_vehicle_sessions": StreamSpec(
        sessions.stream_vehicle_sessions,
        ("defects",),
        sessions.SESSIONS,
        (sessions.DATES,),
    ),
    "stream_open_critical_holds": StreamSpec(
        alerts.stream_critical_holds, ("defects",), alerts.HOLDS, (alerts.VIN_BUCKET,)
    ),
    "stream_defect_burst_alerts": StreamSpec(
        alerts.stream_burst_alerts, ("defects",), alerts.BURST_ALERTS, ("date_key",)
    ),
}


class StreamHarness:
    """Writes input files for one stream and runs it from its checkpoint."""

    def __init__(self, name: str, plant, base_dir: Path):
        spark = plant.log.sparkSession
        self.stream, self.plant = STREAMS[name], plant
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)
        self.feed = StreamSource(
            spark, str(self.inbox), str(base_dir / "progress"), files_per_batch=1
        )
        self.layer = self.stream.layer.of_lake(spark, str(base_dir))

    def land(self, rows: list[tuple]) -> None:
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(rows, RAW_SCHEMAS[self.stream.source]),
            self.inbox / file_name,
        )

    def run(self, *batches: list[tuple], feed: StreamSource | None = None):
        for rows in batches:
            self.land(rows)
        self.stream.job(
            feed or self.feed, self.layer, *map(self.plant.table, self.stream.masters)
        ).awaitTermination()
        return self.table().read().drop(*self.stream.extra_columns)

    def table(self):
        return self.layer.table(self.stream.table)


class CrashingFeed(StreamSource):
    """Simulates a crash after a micro-batch is written but before it is committed to the checkpoint."""

    def start(self, rows, write, **options):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise SimulatedCrash("stopped for the test")

        return super().start(rows, write_and_crash, **options)


def assert_recovers_from_crashes(
    odd_plant, odd_dir: str, tmp_path: Path, name: str
) -> None:
    harness = StreamHarness(name, odd_plant, tmp_path / name)
    rows = generate_edge_case_tables()[harness.stream.source]
    random.Random(7).shuffle(rows)
    if name == "stream_apply_corrections":
        harness.layer.fact().overwrite(odd_plant.fact)

    with stopped_before_publishing(
        str(Path(harness.table().folder.path).relative_to(tmp_path))
    ):
        harness.run(rows[0::3])
    harness.run()
    with pytest.raises(Exception, match="for the test"):
        harness.run(rows[1::3], feed=CrashingFeed(**vars(harness.feed)))
    assert_matches_sql(QUERIES[name], harness.run(rows[2::3]), odd_dir)

    if name == "stream_apply_corrections":
        assert_same_rows(
            harness.layer.quarantine("corrections").read(),
            {row for row in rows if row[2] is None},
        )


def make_raw_report(
    offset_seconds: int, defect_id: str | None = None, car: int = 1
) -> tuple:
    return (
        offset_seconds,
        vin(car),
        "S1",
        defect_id,
        timestamp_at(offset_seconds).isoformat(),
        30,
    )


def test_late_report_merges_sessions_across_midnight_without_rewriting_other_partitions(
    odd_plant, tmp_path
):
    harness = StreamHarness("stream_vehicle_sessions", odd_plant, tmp_path)
    evening, later_day = 86_000, 900_000
    assert (
        harness.run(
            [
                make_raw_report(evening),
                make_raw_report(evening + 14_400, "D1"),
                make_raw_report(later_day),
            ]
        ).count()
        == 3
    )
    before = harness.table().current
    assert_same_rows(
        harness.run([make_raw_report(evening + 7200)]),
        [
            (vin(1), timestamp_at(evening), timestamp_at(evening + 14_400), 3, 1),
            (vin(1), timestamp_at(later_day), timestamp_at(later_day), 1, 0),
        ],
    )
    assert "20240111-20240111" in harness.table().partitions() - get_changed_partitions(
        harness.table(), before
    )


def test_later_pass_releases_hold_regardless_of_arrival_order(odd_plant, tmp_path):
    harness = StreamHarness("stream_open_critical_holds", odd_plant, tmp_path)
    holds_df = harness.run(
        [
            make_raw_report(100, "D2"),
            make_raw_report(100, "D1"),
            make_raw_report(100),
            make_raw_report(500, car=2),
        ]
    )
    assert_same_rows(holds_df, [(vin(1), "S1", 2, timestamp_at(100), "D1")])
    assert_same_rows(
        harness.run([make_raw_report(101), make_raw_report(400, "D1", car=2)]), []
    )
    assert_same_rows(harness.run([make_raw_report(100, "D1")]), [])


def test_batch_rewrites_only_affected_hold_partitions(odd_plant, tmp_path):
    harness = StreamHarness("stream_open_critical_holds", odd_plant, tmp_path)
    assert (
        harness.run([make_raw_report(100, "D1", car) for car in range(100)]).count()
        == 100
    )
    before = harness.table().current
    assert harness.run([make_raw_report(200, car=500)]).count() == 100
    assert get_changed_partitions(harness.table(), before) == set()
    assert harness.run([make_raw_report(200, car=7)]).count() == 99
    assert (
        len(get_changed_partitions(harness.table(), before))
        == 1
        < len(harness.table().partitions())
    )


def test_stream_deduplicates_against_batch_loaded_fact_rows(odd_plant, tmp_path):
    harness = StreamHarness("stream_fact_dedup", odd_plant, tmp_path)
    loaded_rows = generate_edge_case_tables()[LOG]
    run_with_quality_gate(
        odd_plant,
        Silver.of_lake(harness.feed.spark, str(tmp_path)),
        harness.layer.folder,
        "report",
    )
    assert harness.run(loaded_rows[:100] + [(None,) * 6]).count() == len(loaded_rows)
    assert (
        harness.run(
            [make_raw_report(1, "d1"), make_raw_report(1, "D1")],
            [make_raw_report(1, "d1"), loaded_rows[0]],
        ).count()
        == len(loaded_rows) + 2
    )


def test_late_defect_triggers_retroactive_burst_alert(odd_plant, tmp_path):
    harness = StreamHarness("stream_defect_burst_alerts", odd_plant, tmp_path)
    assert_same_rows(
        harness.run(
            [
                make_raw_report(86_400, "D3"),
                make_raw_report(87_200, "D3"),
                make_raw_report(87_200, "d3"),
            ]
        ),
        [],
    )
    assert_same_rows(
        harness.run([make_raw_report(80_000, "D3"), make_raw_report(79_999, "D1")]),
        [("S1", "D3", timestamp_at(87_200), 3)],
    )


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_conf(
    spark, odd_plant, tmp_path
):
    harness = StreamHarness("stream_quality_metrics", odd_plant, tmp_path)
    original_conf = dict(spark.conf.getAll)
    feed = StreamSource(
        spark, harness.feed.inbox, harness.feed.checkpoint, interval="100 milliseconds"
    )
    query = figures.stream_quality_metrics(feed, harness.layer)
    try:
        for file_count in (1, 2):
            staging_path = tmp_path / "staged.parquet"
            pq.write_table(
                create_arrow_table([make_raw_report(file_count)], RAW_SCHEMAS[LOG]),
                staging_path,
            )
            staging_path.rename(harness.inbox / f"{file_count}.parquet")
            query.processAllAvailable()
            assert {row.rows_total for row in harness.table().read().collect()} == {
                file_count
            }
    finally:
        query.stop()
    assert dict(spark.conf.getAll) == original_conf


def test_small_state_uses_few_state_store_partitions_despite_many_shuffle_partitions(
    spark, odd_plant, tmp_path
):
    harness = StreamHarness("stream_zone_windows", odd_plant, tmp_path)
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "500")
    try:
        assert harness.run([make_raw_report(1)]).count() == 4
        assert spark.conf.get(conf_key) == "500"
    finally:
        spark.conf.set(conf_key, original_value)
    assert (
        spark.read.format("state-metadata")
        .load(harness.feed.checkpoint)
        .first()
        .numPartitions
        == 4
    )
