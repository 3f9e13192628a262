"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import posixpath
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.timestamps import RECOVERY_LAYOUTS
from linegauge.models.inspections import MODELS, starts_on_or_after
from linegauge.plans.backfill import backfill_timestamps
from linegauge.plans.bronze import ingest_lines, load_exports, store_profile
from linegauge.plans.dimensions import merge_vehicle_revisions, store_vehicle_history
from linegauge.plans.gold import (
    apply_lake_corrections,
    refresh_gold,
    refresh_summaries,
    restate_vehicles,
    silver_to_gold,
)
from linegauge.plans.housekeeping import compact, list_unreferenced_folders
from linegauge.plans.lake import Gold, Layer, Silver
from linegauge.plans.publish import publish_lake
from linegauge.plans.silver import LoadRefusedError, QualityPolicy, bronze_to_silver
from linegauge.plans.workflow import STAGES, run_workflow
from linegauge.registry import QUERIES
from linegauge.schemas import INSPECTION_CORRECTIONS, VEHICLE_REVISIONS
from linegauge.session import build_session
from linegauge.sources.catalog import read_tables, register_tables, run_sql
from linegauge.sources.raw import RawTables, read_csv_lines
from linegauge.sources.scratch import temporary_steps
from linegauge.sources.tables import Table
from linegauge.streaming import alerts, figures, loads, sessions
from linegauge.streaming.feed import StreamSource
from linegauge.warehouse.plant import Plant

# Maps each stream name to its job, its target layer and the silver master tables it needs.
STREAMS: dict[
    str, tuple[Callable[..., StreamingQuery], type[Layer], tuple[str, ...]]
] = {
    "silver-log": (loads.stream_silver_log, Silver, ("defects",)),
    "distinct-fact": (loads.stream_distinct_fact, Gold, ("defects",)),
    "corrections": (loads.stream_corrections, Gold, ("defects",)),
    "shift-performance": (
        figures.stream_shift_performance,
        Gold,
        ("vehicles", "defects"),
    ),
    "quality-metrics": (figures.stream_quality_metrics, Gold, ()),
    "zone-windows": (figures.stream_zone_windows, Gold, ("stations", "defects")),
    "vehicle-sessions": (sessions.stream_vehicle_sessions, Gold, ("defects",)),
    "critical-holds": (alerts.stream_critical_holds, Gold, ("defects",)),
    "burst-alerts": (alerts.stream_burst_alerts, Gold, ("defects",)),
}


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _run_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the four CSV exports, run data quality checks and overwrite the silver tables."""
    result = bronze_to_silver(
        spark,
        args.bronze,
        args.silver,
        args.policy,
        args.run_id,
        args.text_ids,
        args.multiline,
    )
    result.require_accepted()
    print(f"loaded; failed rules: {', '.join(result.failed_rules) or 'none'}")


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the star schema and the marts from the silver tables."""
    silver_to_gold(spark, args.silver, args.gold, args.deduplicate)


def _run_workflow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or resume the full pipeline in a lake with bronze, silver and gold folders."""
    options = {
        name: getattr(args, name)
        for name in ("deduplicate", "file_format", "text_ids", "multiline")
    }
    stages = run_workflow(
        spark,
        args.lake,
        args.run_id,
        args.database,
        args.policy,
        args.last_stage,
        **options,
    )
    print(f"stages run: {', '.join(stages) or 'none'}")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest valid lines from log exports as typed rows, and quarantine malformed lines."""
    accepted, rejected = ingest_lines(
        read_csv_lines(spark, args.exports), Layer(spark, args.target)
    )
    print(
        f"accepted {accepted.read().count()} lines, rejected {rejected.read().count()}"
    )


def _run_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append valid lines from new log exports to the silver log, and report malformed lines."""
    silver = Silver(spark, args.silver)
    load_exports(read_csv_lines(spark, args.exports), silver, args.run_id)
    _write_or_show(silver.line_counts().read(), args)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish silver and gold as plain folders under <lake>/published, for other tools to read."""
    print("\n".join(publish_lake(spark, args.lake, args.file_format).values()))


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the four CSV exports and save the results."""
    raw = RawTables.from_csv(spark, args.bronze, multiline=args.multiline)
    _write_or_show(store_profile(raw, Layer(spark, args.target)), args)


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of corrections into silver, and refresh the affected dates in gold."""
    corrections = spark.read.schema(INSPECTION_CORRECTIONS).parquet(args.corrections)
    apply_lake_corrections(
        Silver.of_lake(spark, args.lake), Gold.of_lake(spark, args.lake), corrections
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry unparsed timestamps in the silver log with additional layouts. Run refresh afterwards to update gold."""
    print(
        f"recovered {backfill_timestamps(Silver(spark, args.silver).log(), args.layouts)} rows"
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the marts for the dates that changed in the fact table."""
    if args.from_silver:
        refresh_gold(spark, args.from_silver, args.gold)
    else:
        refresh_summaries(Gold(spark, args.gold))


def _run_restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of vehicle revisions into dim_vehicle, and restate the affected dates in the marts."""
    restate_vehicles(
        Gold(spark, args.gold),
        spark.read.schema(VEHICLE_REVISIONS).parquet(args.revisions),
    )


def _run_revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current state and history of every vehicle from a Parquet table of all revisions."""
    revisions = spark.read.schema(VEHICLE_REVISIONS).parquet(args.revisions)
    vehicles = Silver.of_lake(spark, args.lake).table("vehicles").read()
    gold = Gold.of_lake(spark, args.lake)
    merge_vehicle_revisions(gold, vehicles, revisions)
    store_vehicle_history(gold, vehicles, revisions)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on raw or silver tables and save it to a new folder."""
    model = MODELS[args.kind]
    examples = model.examples(Plant.open(spark, args.data_dir))
    model.train(
        examples.filter(~starts_on_or_after(args.before)) if args.before else examples,
        args.model,
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the inspections in raw or silver tables with a saved model."""
    model = MODELS[args.kind]
    examples = model.examples(Plant.open(spark, args.data_dir))
    _write_or_show(
        model.score(
            examples.filter(starts_on_or_after(args.since)) if args.since else examples,
            args.model,
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    job, layer, masters = STREAMS[args.job]
    silver = Silver.of_lake(spark, args.lake)
    source = StreamSource(
        spark,
        args.inbox,
        posixpath.join(args.lake, "progress", args.job),
        args.interval,
    )
    job(
        source,
        layer.of_lake(spark, args.lake),
        *[silver.table(name).read() for name in masters],
    ).awaitTermination()


def _run_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a folder's tables in the catalog."""
    print("\n".join(register_tables(spark, args.folder, args.database)))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against the tables in a folder."""
    _write_or_show(
        run_sql(spark, args.statement, read_tables(spark, args.folder)), args
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's appended folders, and list the folders it no longer references."""
    table = Table(spark, args.table)
    compact(table)
    print("\n".join(list_unreferenced_folders(table)))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of raw Parquet tables, CSV exports or silver tables."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


_OPTIONS = {
    "--policy": {
        "choices": [policy.value for policy in QualityPolicy],
        "default": QualityPolicy.REPORT,
    },
    "--run-id": {"help": "name under which the rule results are published"},
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside quotes; files are then not split",
    },
    "--deduplicate": {
        "action": "store_true",
        "help": "keep one row per inspection id in the fact and the marts",
    },
    "--file-format": {
        "default": "parquet",
        "help": "format of the published tables, any that Spark can write",
    },
    "--text-ids": {
        "action": "store_true",
        "help": "keep inspection ids as text instead of reading them as numbers",
    },
    "--database": {"default": "gold"},
    "--last-stage": {"choices": STAGES, "default": STAGES[-1]},
    "--interval": {
        "help": "such as '1 minute'; without it the stream ends when the files are worked off"
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are printed"
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    "--layouts": {
        "nargs": "+",
        "default": RECOVERY_LAYOUTS,
        "help": "fixed-width, such as 'yyyy/MM/dd HH:mm'",
    },
    "--from-silver": {
        "metavar": "FOLDER",
        "help": "first carry over what changed in this silver layer's log",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "learn only from the days before this one",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "score only the inspections from this day on",
    },
    "kind": {"choices": list(MODELS)},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: " + ", ".join(QUERIES),
    },
}
_COMMANDS = {
    "silver": (_run_silver, "bronze silver --policy --run-id --text-ids --multiline"),
    "gold": (_run_gold, "silver gold --deduplicate"),
    "workflow": (
        _run_workflow,
        "lake run_id --database --policy --last-stage --text-ids --multiline --deduplicate --file-format",
    ),
    "publish": (_run_publish, "lake --file-format"),
    "append": (_run_append, "exports silver --run-id --output --rows"),
    "ingest": (_run_ingest, "exports target"),
    "profile": (_run_profile, "bronze target --multiline --output --rows"),
    "correct": (_run_correct, "lake corrections"),
    "backfill": (_run_backfill, "silver --layouts"),
    "refresh": (_run_refresh, "gold --from-silver"),
    "restate": (_run_restate, "gold revisions"),
    "revise": (_run_revise, "lake revisions"),
    "train": (_run_train, "kind data_dir model --before"),
    "score": (_run_score, "kind data_dir model --since --output --rows"),
    "stream": (_stream, "job lake inbox --interval"),
    "register": (_run_register, "folder --database"),
    "sql": (_run_sql, "folder statement --output --rows"),
    "compact": (_run_compact, "table"),
    "query": (_run_query, "name data_dir --output --rows"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if the data quality checks rejected a load."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        with temporary_steps(spark):
            args.run(spark, args)
    except LoadRefusedError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
