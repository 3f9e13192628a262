"""Bronze layer jobs: ingest exports that may contain invalid lines, and profile the raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.rows import union_by_name
from linegauge.plans.lake import EXPORT_COLUMNS, Layer, Silver, with_date_key
from linegauge.plans.silver import publish_rule_results
from linegauge.quality import profiling
from linegauge.quality.csv_exports import BAD_NUMBER, MALFORMED, OK, classify_lines
from linegauge.quality.rules import evaluate_rules
from linegauge.schemas import INSPECTION_LOGS, LOG
from linegauge.session import run_concurrently
from linegauge.sources.raw import RawTables
from linegauge.sources.scratch import materialize, temporary_steps, generate_unique_name
from linegauge.sources.tables import Table
from linegauge.warehouse.cleansing import clean_log


def _split_valid_and_rejected(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as typed rows and rejected lines with their status and raw text, parsing each line once."""
    is_valid = F.col("status") == OK
    classified = materialize(
        classify_lines(lines).withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
    )
    rejected = classified.filter(~is_valid).select(
        "line_id", "file_id", "status", "line_text"
    )
    return (
        classified.filter(is_valid).select(*EXPORT_COLUMNS, *INSPECTION_LOGS.names),
        rejected,
    )


def ingest_lines(lines: DataFrame, bronze: Layer) -> tuple[Table, Table]:
    """Write valid log export lines as typed rows, and quarantine the rest with their raw text and status.

    Returns the ``typed_inspection_logs`` and ``quality/rejected_lines`` tables. Invalid data never fails the job.
    """
    tables = bronze.table(f"typed_{LOG}"), bronze.quarantine("lines")
    with temporary_steps(bronze.spark):
        run_concurrently(
            bronze.spark,
            *[
                partial(table.overwrite, rows)
                for table, rows in zip(tables, _split_valid_and_rejected(lines))
            ],
        )
    return tables


def _filter_new_files(rows: DataFrame, table: Table) -> DataFrame:
    """Return the ``rows`` whose ``file_id`` has not yet been loaded into ``table``."""
    if not table.exists or "file_id" not in table.current.schema.names:
        return rows
    return lookup(
        rows,
        materialize_for_broadcast(table.read().select("file_id").dropna().distinct()),
        "file_id",
        "left_anti",
    )


def load_exports(lines: DataFrame, silver: Silver, run_id: str | None = None) -> None:
    """Clean valid lines from incremental exports and append them to the silver log with ``file_id`` and ``line_id``.

    Invalid lines go to ``quality/rejected_lines``, per-file counts to ``quality/line_counts``, and rule results for
    the new rows to the metrics table. Rule failures do not block the load. Each table loads a file atomically and
    exactly once, so the job is idempotent: it can be rerun after an interruption, and redelivered files are ignored.
    """

    def append_new_files(table: Table, rows: DataFrame) -> None:
        table.append(_filter_new_files(rows, table))

    with temporary_steps(silver.spark):
        valid, rejected = _split_valid_and_rejected(lines)
        statuses = union_by_name(
            [
                valid.select("file_id", F.lit(OK).alias("status")),
                rejected,
                lines.select("file_id"),
            ]
        )
        status_counts = [
            F.count_if(F.col("status") == status).alias(status)
            for status in (OK, MALFORMED, BAD_NUMBER)
        ]
        run_concurrently(
            silver.spark,
            partial(append_new_files, silver.quarantine("lines"), rejected),
            partial(
                append_new_files,
                silver.line_counts(),
                statuses.groupBy("file_id").agg(*status_counts),
            ),
        )
        log = silver.log()
        new_rows = clean_log(
            _filter_new_files(valid, log),
            silver.table("defects").read(),
            keep_unread=True,
        )
        if not new_rows.isEmpty():
            publish_rule_results(
                silver.metrics(),
                evaluate_rules(new_rows),
                "exports",
                run_id or generate_unique_name("run"),
            )
        log.append(with_date_key(new_rows), new_columns=EXPORT_COLUMNS)


def store_profile(raw: RawTables, output: Layer, sample_rows: int = 5) -> DataFrame:
    """Profile the log and master tables, write the results and return the report.

    Writes the ``report``, ``columns``, ``slash_timestamps`` and ``sample_<table>`` tables.
    """
    tables = raw.exports()
    results = {
        "report": profiling.build_profile_report(raw),
        "columns": profiling.describe_columns(output.spark, tables),
        "slash_timestamps": profiling.slash_timestamps(raw.log),
        **{f"sample_{name}": rows.limit(sample_rows) for name, rows in tables.items()},
    }
    run_concurrently(
        output.spark,
        *[
            partial(output.table(name).overwrite, rows)
            for name, rows in results.items()
        ],
    )
    return output.table("report").read()
