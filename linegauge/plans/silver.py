"""Load the silver layer through a quality gate and apply corrections to it."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import METADATA_COLUMNS, Layer, Silver, with_date_key
from linegauge.plans.merge import merge_corrections
from linegauge.quality.rules import (
    LOG_RULES,
    Rule,
    evaluate_rules,
    split_by_rules,
    was_readable,
)
from linegauge.schemas import LOG, MASTERS, RAW_SCHEMAS, SCHEMAS_WITH_TEXT_IDS
from linegauge.session import run_concurrently
from linegauge.sources.raw import WHOLE_RECORD, RawTables, get_non_string_columns
from linegauge.sources.scratch import materialize, temporary_steps, generate_unique_name
from linegauge.sources.tables import SchemaChangeError, Table, get_column_types
from linegauge.warehouse.cleansing import clean_log
from linegauge.warehouse.corrections import (
    get_latest_corrections,
    get_unusable_corrections,
)

_REJECTED = "rejected"


class QualityPolicy(StrEnum):
    """How a load handles quality rule failures."""

    REPORT = "report"
    """Report failures and load every row."""
    QUARANTINE = "quarantine"
    """Quarantine failing rows and load the rest."""
    STRICT = "strict"
    """Reject the load and leave the existing tables unchanged."""


class LoadRefusedError(RuntimeError):
    """Raised when a load is rejected under the strict policy."""


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load: whether it was accepted and which rules failed."""

    accepted: bool
    failed_rules: tuple[str, ...]

    def require_accepted(self) -> None:
        """Raise :class:`LoadRefusedError` unless the load was accepted."""
        if not self.accepted:
            raise LoadRefusedError(
                f"the load failed the rules {', '.join(self.failed_rules)}"
            )


def publish_rule_results(
    metrics_table: Table, results: DataFrame, context: str, run_id: str
) -> DataFrame:
    """Write rule results to the metrics table and read them back, replacing any for the same run and context."""
    matches_context = F.col("context") == context
    labelled_results = results.withColumns(
        {"context": F.lit(context), "run_id": F.lit(run_id)}
    )
    other_context_results = (
        metrics_table.read([run_id]).filter(~matches_context)
        if metrics_table.exists
        else None
    )
    metrics_table.replace_partitions(
        [run_id], labelled_results, in_place=other_context_results
    )
    return metrics_table.read([run_id]).filter(matches_context).select(results.columns)


def _run_quality_checks(
    silver: Silver, rules: Sequence[Rule], run_id: str, log: DataFrame
) -> tuple[str, ...]:
    """Evaluate ``rules`` on the cleaned ``log``, publish the results and return the names of the failed rules."""
    results = publish_rule_results(
        silver.metrics(), evaluate_rules(log, rules), LOG, run_id
    )
    return tuple(row.rule for row in results.filter(~F.col("passed")).collect())


class _PlannedWrite(NamedTuple):
    table: Table
    rows: DataFrame


def _plan_writes(
    raw: RawTables, silver: Silver, policy: QualityPolicy, rules: Sequence[Rule]
) -> dict[str, _PlannedWrite]:
    """Pair each target table with its new rows, with the log last. Raise if a schema would change."""
    writes = {
        name: _PlannedWrite(silver.table(name), raw.table(name)) for name in MASTERS
    }
    if policy is QualityPolicy.QUARANTINE:
        accepted_df, rejected_df = split_by_rules(
            raw.log, raw.defects, rules, keep_unread=True
        )
        writes[_REJECTED] = _PlannedWrite(silver.quarantine(LOG), rejected_df)
    else:
        accepted_df = clean_log(raw.log, raw.defects, keep_unread=True)
    writes[LOG] = _PlannedWrite(silver.log(), with_date_key(accepted_df))
    for table, df in writes.values():
        new_types = get_column_types(df.schema, METADATA_COLUMNS)
        if (
            table.exists
            and (
                current_types := get_column_types(
                    table.current.schema, METADATA_COLUMNS
                )
            )
            != new_types
        ):
            raise SchemaChangeError(
                f"{table.folder.path} holds {current_types}, not {new_types}"
            )
    return writes


def load_silver(
    raw: RawTables,
    silver: Silver,
    policy: QualityPolicy | str = QualityPolicy.REPORT,
    rules: Sequence[Rule] = LOG_RULES,
    run_id: str | None = None,
) -> LoadResult:
    """Overwrite the four silver tables from the raw tables, subject to ``policy``.

    Rule results are published under every policy, before any table becomes visible. A strict load validates
    the input before writing, so a rejected load uses no storage. The other policies stage their tables first,
    invisible to readers, so the rules can read a few columns of the staged files instead of reparsing the input.
    """
    policy = QualityPolicy(policy)
    writes = _plan_writes(raw, silver, policy, rules)
    run_checks = partial(
        _run_quality_checks, silver, rules, run_id or generate_unique_name("run")
    )
    if policy is QualityPolicy.STRICT and (
        failed_rules := run_checks(clean_log(raw.log, raw.defects))
    ):
        return LoadResult(False, failed_rules)

    staging_tasks = [
        partial(write.table.stage, write.rows) for write in writes.values()
    ]
    staged = dict(
        zip(writes, run_concurrently(silver.spark, *staging_tasks), strict=True)
    )

    def read_staged(name: str) -> DataFrame:
        return writes[name].table.read(staged=staged[name])

    if policy is QualityPolicy.REPORT:
        failed_rules = run_checks(read_staged(LOG))
    elif policy is QualityPolicy.QUARANTINE:
        failed_rules = run_checks(
            union_by_name(
                [read_staged(LOG), clean_log(read_staged(_REJECTED), raw.defects)]
            )
        )
    for name, write in writes.items():
        write.table.publish(staged[name])
    return LoadResult(True, failed_rules)


def bronze_to_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    policy: QualityPolicy | str = QualityPolicy.REPORT,
    run_id: str | None = None,
    text_ids: bool = False,
    multiline: bool = False,
) -> LoadResult:
    """Run the cleansing job: call :func:`load_silver` on the four CSV exports in ``bronze_path``.

    Every log line becomes a row. Additional rules count malformed records and values that can't be cast to their
    column type, and their raw text is stored with the row. ``text_ids`` keeps inspection IDs as strings.
    ``multiline`` supports exports with line breaks inside quoted fields.
    """
    schemas = SCHEMAS_WITH_TEXT_IDS if text_ids else RAW_SCHEMAS
    raw = RawTables.from_csv(spark, bronze_path, schemas, multiline, keep_unread=True)
    rules = [
        *LOG_RULES,
        *map(was_readable, [WHOLE_RECORD, *get_non_string_columns(schemas[LOG])]),
    ]
    return load_silver(raw, Silver(spark, silver_path), policy, rules, run_id)


def quarantine_corrections(layer: Layer, corrections: DataFrame) -> None:
    """Quarantine corrections that have no inspection ID, deduplicating across redeliveries."""
    table = layer.quarantine("corrections")
    invalid_df = get_unusable_corrections(corrections).distinct()
    table.append(
        invalid_df.join(table.read(), "correction_id", "left_anti")
        if table.exists
        else invalid_df
    )


def apply_silver_corrections(
    silver: Silver, corrections: DataFrame, defects: DataFrame
) -> None:
    """Merge a batch of raw corrections into the silver log. Idempotent and safe to interrupt."""
    latest_df = with_date_key(
        get_latest_corrections(corrections, defects, keep_unread=True)
    )
    with temporary_steps(silver.spark):
        latest_df, _ = run_concurrently(
            silver.spark,
            partial(materialize, latest_df),
            partial(quarantine_corrections, silver, corrections),
        )
        merge_corrections(silver.log(), latest_df)
