"""Streaming alerts: shipping holds for vehicles with critical defects, and bursts of one defect at a station."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.calendar import HOUR, clock_seconds, date_key
from linegauge.functions.measures import is_critical, is_defective, is_known_defect
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.ordered import with_sliding_sums
from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import Layer
from linegauge.plans.merge import collect_distinct_values
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize
from linegauge.sources.tables import Table
from linegauge.streaming.feed import StreamSource, dates_spanned
from linegauge.warehouse.cleansing import clean_log, filter_visits
from linegauge.warehouse.masters import with_severity

HOLDS = "critical_holds"
OPEN_FINDINGS = "open_critical_findings"
CLEAN_PASSES = "clean_passes"
BURST_ALERTS = "defect_burst_alerts"
FINDINGS = "known_defect_findings"

# Holds and open findings are hash-partitioned by VIN into a fixed number of buckets.
VIN_BUCKET = "vin_bucket"
_VIN_BUCKETS = 16
_VIN_STATION_KEYS = ["vin", "station_id"]


def _filter_open_findings(findings: DataFrame, passes: DataFrame) -> DataFrame:
    """Return the ``findings`` with no later passed inspection for the same vehicle and station."""
    matched_passes = lookup(
        passes,
        findings.select(*_VIN_STATION_KEYS).distinct(),
        _VIN_STATION_KEYS,
        "left_semi",
    )
    last_passes = materialize_for_broadcast(
        matched_passes.groupBy(*_VIN_STATION_KEYS).agg(
            F.max("passed_at").alias("last_pass")
        )
    )
    is_cleared = F.col("last_pass") > F.col("found_at")
    return (
        lookup(findings, last_passes, _VIN_STATION_KEYS)
        .filter(~is_cleared.eqNullSafe(True))
        .drop("last_pass")
    )


def _read_passes_since_findings(passes_table: Table, findings: DataFrame) -> DataFrame:
    """Read passed inspections on or after the date of the earliest finding. Earlier ones cannot clear a finding."""
    min_date = findings.agg(date_key(F.min("found_at"))).first()[0]
    return passes_table.read(
        [
            day
            for day in passes_table.partitions()
            if min_date is not None and int(day) >= min_date
        ]
    )


def _aggregate_holds(open_findings: DataFrame) -> DataFrame:
    latest_first = F.struct(
        (-clock_seconds(F.col("found_at"))).alias("age"), "defect_id"
    )
    return open_findings.groupBy(*_VIN_STATION_KEYS, VIN_BUCKET).agg(
        F.count("*").alias("open_findings"),
        F.min("found_at").alias("held_since"),
        F.min(latest_first)["defect_id"].alias("defect_id"),
    )


def stream_critical_holds(
    feed: StreamSource, output: Layer, defects: DataFrame
) -> StreamingQuery:
    """Track vehicles with a critical defect not yet cleared by a later passed inspection at the same station.

    The query uses no state store. Passed inspections are partitioned by date, so even a late-arriving finding is
    checked against all passes from its date onward. A batch rewrites only buckets with a new finding or a pass for a
    held vehicle. Holds are written last, so a retried batch selects the same buckets and the update is idempotent.
    """
    event_time = F.col("timestamp")
    bucket = F.pmod(F.hash("vin"), F.lit(_VIN_BUCKETS)).alias(VIN_BUCKET)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        passes_table = output.table(CLEAN_PASSES, "date_key")
        findings_table = output.table(OPEN_FINDINGS, VIN_BUCKET)
        holds_table = output.table(HOLDS, VIN_BUCKET)
        events = batch_df.groupBy(
            *_VIN_STATION_KEYS,
            bucket,
            "defect_id",
            F.when(is_defective(), event_time).alias("found_at")
        )
        events = materialize(
            events.agg(F.max(event_time).alias("passed_at")), feed.spark
        )
        new_passes = events.filter(~is_defective()).select(
            *_VIN_STATION_KEYS, "passed_at"
        )
        new_findings = events.filter(is_defective()).drop("passed_at")
        passes_table.append(
            new_passes.withColumn("date_key", date_key(F.col("passed_at")))
        )

        reinspected_holds = (
            lookup(
                holds_table.read(),
                new_passes.select(*_VIN_STATION_KEYS),
                _VIN_STATION_KEYS,
                "left_semi",
            )
            if holds_table.exists
            else None
        )
        affected_buckets = collect_distinct_values(
            union_by_name([new_findings, reinspected_holds]), VIN_BUCKET
        )
        prior_findings = (
            _filter_open_findings(findings_table.read(affected_buckets), new_passes)
            if findings_table.exists
            else None
        )
        open_findings = union_by_name(
            [
                _filter_open_findings(
                    new_findings,
                    _read_passes_since_findings(passes_table, new_findings),
                ),
                prior_findings,
            ]
        ).distinct()
        findings_table.replace_partitions(affected_buckets, open_findings)
        holds_table.replace_partitions(
            affected_buckets, _aggregate_holds(findings_table.read(affected_buckets))
        )

    critical_or_passed = with_severity(clean_log(feed.read(), defects), defects).filter(
        is_critical() | ~is_defective()
    )
    return feed.start(
        filter_visits(critical_or_passed).select(
            *_VIN_STATION_KEYS, event_time, "defect_id"
        ),
        write_batch,
    )


def detect_defect_bursts(findings: DataFrame, span: int, threshold: int) -> DataFrame:
    """Find times when a station had at least ``threshold`` distinct findings of a code in the last ``span`` seconds."""
    group_keys = ["station_id", "defect_id"]
    per_second = findings.groupBy(*group_keys, "alert_at", "date_key").agg(
        F.count_distinct("vin").alias("findings")
    )
    rolling_counts = with_sliding_sums(
        per_second, group_keys, "alert_at", (-span, 0), {"findings": F.col("findings")}
    )
    return rolling_counts.filter(F.col("findings") >= threshold)


def stream_burst_alerts(
    feed: StreamSource,
    output: Layer,
    defects: DataFrame,
    span: int = 2 * HOUR,
    threshold: int = 3,
) -> StreamingQuery:
    """Maintain the :func:`detect_defect_bursts` alerts for all reports received so far.

    Findings are partitioned by date, and each batch recomputes the alerts for the dates it affects.
    Late reports can therefore create past alerts or increase their counts, and retries leave the alerts unchanged.
    """
    alert_time = F.col("alert_at")
    window_length = F.make_dt_interval(secs=F.lit(span))

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        findings_table = output.table(FINDINGS, "date_key")
        alerts_table = output.table(BURST_ALERTS, "date_key")
        new_findings = materialize(batch_df.distinct(), feed.spark)
        _, affected_dates, input_dates = run_concurrently(
            feed.spark,
            partial(findings_table.append, new_findings),
            partial(
                dates_spanned, new_findings, alert_time, alert_time + window_length
            ),
            partial(
                dates_spanned,
                new_findings,
                alert_time.cast("date").cast("timestamp_ntz") - window_length,
                alert_time + window_length,
            ),
        )
        alerts = detect_defect_bursts(findings_table.read(input_dates), span, threshold)
        alerts_table.replace_partitions(
            affected_dates, alerts.filter(alerts_table.lies_in(affected_dates))
        )

    known_defect_visits = filter_visits(
        clean_log(feed.read(), defects).filter(is_known_defect())
    )
    findings = known_defect_visits.select(
        "station_id", "defect_id", F.col("timestamp").alias("alert_at"), "vin"
    )
    return feed.start(
        findings.withColumn("date_key", date_key(alert_time)), write_batch
    )
