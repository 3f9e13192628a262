"""Build the gold layer and refresh it incrementally when silver, the fact table or vehicle data changes.

Each derived table records its source folders per date as lineage metadata. A refresh compares that metadata with the
current folders and recomputes the dates that differ, so the next run catches up after a missed or interrupted one.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.functions.calendar import month_key
from linegauge.operators.lookup import lookup
from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import FACT, Gold, Silver
from linegauge.plans.merge import collect_distinct_values, merge_corrections
from linegauge.plans.silver import apply_silver_corrections, quarantine_corrections
from linegauge.schemas import MASTERS
from linegauge.session import run_concurrently
from linegauge.sources.scratch import materialize, temporary_steps, generate_unique_name
from linegauge.sources.tables import TableMetadata, Table, partition_of
from linegauge.warehouse import marts, star
from linegauge.warehouse.corrections import get_latest_corrections
from linegauge.warehouse.vehicles import get_newer_revisions


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a daily summary of the fact table.

    ``tally`` aggregates the fact table, and ``build`` takes that aggregate followed by the named ``dimensions``.
    """

    tally: Callable[[DataFrame, DataFrame], DataFrame]
    build: Callable[..., DataFrame]
    dimensions: tuple[str, ...] = ()


DIMENSIONS = {
    "dim_vehicle": star.dim_vehicle,
    "dim_station": star.dim_station,
    "dim_defect": star.dim_defect,
}
MARTS = {
    "agg_daily_defects_by_model": SummarySpec(
        marts.defect_tally, marts.daily_defects_by_model, ("dim_defect",)
    ),
    "agg_station_bottlenecks": SummarySpec(
        marts.work_tally, marts.station_bottlenecks, ("dim_station",)
    ),
    "agg_quality_by_color": SummarySpec(
        marts.defect_tally, marts.quality_by_color, ("dim_defect",)
    ),
    "agg_shift_performance": SummarySpec(marts.work_tally, marts.shift_performance),
}
SUMMARIES = {"dim_date": SummarySpec(marts.work_tally, star.dim_date), **MARTS}

# Metadata keys: table-wide sources, per-date sources, and whether the fact table is deduplicated.
_SOURCES = "sources"
_DATED_SOURCES = "dated_sources"
_DEDUPLICATED = "deduplicated"


def _list_partition_folders(table: Table) -> list[list]:
    return [[partition_of(folder), folder] for folder in table.folders]


def _find_stale_dates(table: Table, metadata: TableMetadata) -> set[str | None] | None:
    """Return the dates whose sources differ between ``table`` and ``metadata``, or None if a full refresh is needed."""
    if table.notes.get(_SOURCES) != metadata[_SOURCES]:
        return None
    previous, current = (
        set(map(tuple, lineage[_DATED_SOURCES])) for lineage in (table.notes, metadata)
    )
    return {date for date, _ in previous ^ current}


def _refresh_from_aggregate(
    tally: Callable, inputs: Mapping[str, Table], summaries: Mapping[str, Table]
) -> None:
    """Refresh the ``summaries`` that share the ``tally`` aggregation in a single scan of the fact table."""
    metadata = {
        _SOURCES: [
            inputs[name].notes.get(_SOURCES, inputs[name].folders)
            for name in DIMENSIONS
        ],
        _DATED_SOURCES: _list_partition_folders(inputs[FACT])
        + inputs["dim_vehicle"].notes.get(_DATED_SOURCES, []),
    }
    stale_dates = {
        name: _find_stale_dates(table, metadata)
        for name, table in summaries.items()
        if table.notes != metadata
    }
    if not stale_dates:
        return
    dates = None if None in stale_dates.values() else set().union(*stale_dates.values())
    if dates is not None and dates >= inputs[FACT].partitions():
        dates = None
    aggregated = tally(inputs[FACT].read(dates), inputs["dim_vehicle"].read())
    if len(stale_dates) > 1:
        aggregated = materialize(marts.roll_up(aggregated))

    def write_summary(spec: SummarySpec, table: Table) -> None:
        rows = spec.build(
            aggregated, *[inputs[name].read() for name in spec.dimensions]
        )
        if dates is None:
            table.overwrite(rows, metadata)
        else:
            table.replace_partitions(dates, rows, metadata)

    run_concurrently(
        aggregated.sparkSession,
        *[
            partial(write_summary, SUMMARIES[name], summaries[name])
            for name in stale_dates
        ],
    )


def refresh_summaries(gold: Gold, names: Sequence[str] = tuple(SUMMARIES)) -> None:
    """Refresh the date dimension and the marts from the fact table, scanning it at most twice.

    Only dates affected by fact changes or vehicle revisions are recomputed, regardless of which job made the change.
    Reloading a dimension triggers a full refresh.
    """
    inputs = {name: gold.table(name) for name in (FACT, *DIMENSIONS)}
    by_aggregate: dict[Callable, dict[str, Table]] = {}
    for name in names:
        if name in MARTS or not inputs[FACT].notes.get(_DEDUPLICATED):
            by_aggregate.setdefault(SUMMARIES[name].tally, {})[name] = gold.table(
                name, "date_key"
            )
    refreshes = [
        partial(_refresh_from_aggregate, agg_fn, inputs, summaries)
        for agg_fn, summaries in by_aggregate.items()
    ]
    with temporary_steps(gold.spark):
        run_concurrently(gold.spark, *refreshes)


def _build_fact_rows(cleaned_log: DataFrame) -> DataFrame:
    return star.fact_inspections(
        cleaned_log,
        keep=[name for name in cleaned_log.columns if name == "correction_id"],
    )


def _derive_fact(log: Table, gold: Gold, deduplicate: bool, rebuild: bool) -> None:
    """Build or refresh the fact table, reusing the log's date partitioning to avoid a shuffle unless deduplicating."""
    fact = gold.fact()
    metadata = {
        _SOURCES: [],
        _DATED_SOURCES: _list_partition_folders(log),
        _DEDUPLICATED: deduplicate,
    }
    stale_dates = None if rebuild else _find_stale_dates(fact, metadata)
    if stale_dates == set():
        return
    if deduplicate:
        all_rows = _build_fact_rows(log.read())
        gold.table("dim_date", "date_key").overwrite(star.dim_date(all_rows))
        fact.overwrite(star.deduplicate_inspections(all_rows), metadata)
    elif stale_dates is None:
        fact.publish(fact.stage(in_place=_build_fact_rows(log.read())), metadata)
    else:
        fact.replace_partitions(
            stale_dates,
            None,
            metadata,
            _build_fact_rows(log.read(stale_dates)),
            new_columns=["correction_id"],
        )


def _derive_gold(silver: Silver, gold: Gold, deduplicate: bool, rebuild: bool) -> None:
    writes = [partial(_derive_fact, silver.log(), gold, deduplicate, rebuild)]
    for (name, build), master in zip(
        DIMENSIONS.items(), map(silver.table, MASTERS), strict=True
    ):
        dimension = gold.table(name)
        if rebuild or dimension.notes.get(_SOURCES) != master.folders:
            writes.append(
                partial(
                    dimension.overwrite,
                    build(master.read()),
                    {_SOURCES: master.folders},
                )
            )
    run_concurrently(gold.spark, *writes)
    refresh_summaries(gold)


def silver_to_gold(
    spark: SparkSession, silver_folder: str, gold_folder: str, deduplicate: bool = False
) -> None:
    """Rebuild the four dimensions, the fact table and the four marts from the silver tables.

    Silver is read once, and the summaries read only the columns they need from the written fact table. With
    ``deduplicate``, the fact table and the marts use one row per inspection ID; the date dimension still covers the
    whole log.
    """
    _derive_gold(
        Silver(spark, silver_folder),
        Gold(spark, gold_folder),
        deduplicate,
        rebuild=True,
    )


def refresh_gold(spark: SparkSession, silver_folder: str, gold_folder: str) -> None:
    """Refresh the fact table, date dimension and marts for the dates that changed in silver since the last run.

    This picks up streamed reports, incremental exports, corrections and backfills. A deduplicated fact table is
    fully rebuilt, because an inspection's rows can be in any date partition.
    """
    gold = Gold(spark, gold_folder)
    _derive_gold(
        Silver(spark, silver_folder),
        gold,
        gold.fact().notes.get(_DEDUPLICATED, False),
        rebuild=False,
    )


def _iter_monthly_batches(
    rows: DataFrame, timestamp_column: str
) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield the month (yyyyMM), row count and rows for each month of ``timestamp_column``, oldest first."""
    month_expr = month_key(F.col(timestamp_column))
    for month, row_count in sorted(rows.groupBy(month_expr).count().collect()):
        yield month, row_count, rows.filter(month_expr == month)


def apply_lake_corrections(silver: Silver, gold: Gold, corrections: DataFrame) -> None:
    """Merge corrections into silver in monthly batches by ``received_at``, refreshing gold after each batch."""
    for _, _, batch in _iter_monthly_batches(corrections, "received_at"):
        apply_silver_corrections(silver, batch, silver.table("defects").read())
        refresh_gold(gold.spark, silver.folder, gold.folder)


def apply_fact_corrections(
    gold: Gold,
    corrections: DataFrame,
    defects: DataFrame,
    metadata: TableMetadata | None = None,
) -> None:
    """Merge a batch of raw corrections into the fact table. Idempotent and safe to interrupt."""
    latest = star.fact_inspections(
        get_latest_corrections(corrections, defects), keep=["correction_id"]
    )
    with temporary_steps(gold.spark):
        latest, _ = run_concurrently(
            gold.spark,
            partial(materialize, latest, gold.spark),
            partial(quarantine_corrections, gold, corrections),
        )
        merge_corrections(gold.fact(), latest, metadata)


def apply_correction_batches(
    gold: Gold, corrections: DataFrame, summaries: Sequence[str] = tuple(SUMMARIES)
) -> list[int]:
    """Merge corrections directly into the fact table by month received, refreshing ``summaries`` after each batch.

    Each batch's month and row count are committed to the table metadata together with its rows. A restart skips
    recorded batches unless their row count has changed. Returns the months (yyyyMM) applied by this call.
    """
    applied_months = []
    for month, row_count, batch in _iter_monthly_batches(corrections, "received_at"):
        batch_key = f"delivery_{month}"
        if gold.fact().notes.get(batch_key) != row_count:
            apply_fact_corrections(
                gold, batch, gold.table("dim_defect").read(), {batch_key: row_count}
            )
            applied_months.append(month)
        refresh_summaries(gold, summaries)
    return applied_months


def _merge_dimension_revisions(gold: Gold, revisions: DataFrame) -> None:
    """Merge ``revisions`` into ``dim_vehicle``, recording the revised VINs' inspection dates in the same commit."""
    vehicles = gold.table("dim_vehicle")
    updates = materialize(get_newer_revisions(vehicles.read(), revisions))
    if updates.isEmpty():
        return
    vins = updates.select("vin")
    version = generate_unique_name("revision")
    inspections = lookup(
        gold.fact().read().select("vin", "date_key"), vins, "vin", "left_semi"
    )
    versions_by_date = dict(vehicles.notes.get(_DATED_SOURCES, []))
    versions_by_date |= dict.fromkeys(
        collect_distinct_values(inspections, F.col("date_key").cast("string")), version
    )
    metadata = {
        _SOURCES: vehicles.notes.get(_SOURCES, vehicles.folders),
        _DATED_SOURCES: list(versions_by_date.items()),
    }
    vehicles.overwrite(
        union_by_name([lookup(vehicles.read(), vins, "vin", "left_anti"), updates]),
        metadata,
    )


def restate_vehicles(gold: Gold, revisions: DataFrame) -> None:
    """Merge vehicle revisions into ``dim_vehicle`` in monthly batches, restating the marts after each batch.

    The latest revision of a VIN replaces all its rows and also applies to earlier inspections (SCD Type 1). The marts
    are recomputed only for dates on which a revised vehicle was inspected, and the fact table is never rewritten.
    Revisions may be duplicated or arrive out of order. Reloading the vehicle master table reverts them.
    """
    for _, _, batch in _iter_monthly_batches(revisions, "changed_at"):
        with temporary_steps(gold.spark):
            _merge_dimension_revisions(gold, batch)
        refresh_summaries(gold, tuple(MARTS))
