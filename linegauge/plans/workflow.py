"""End-to-end pipeline from CSV exports to registered and published gold tables."""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from linegauge.plans.gold import silver_to_gold
from linegauge.plans.lake import Silver
from linegauge.plans.publish import publish_lake
from linegauge.plans.silver import (
    LoadResult,
    QualityPolicy,
    bronze_to_silver,
    load_silver,
)
from linegauge.sources.catalog import register_tables
from linegauge.sources.files import Folder
from linegauge.sources.raw import RawTables

STAGES = ("silver", "gold", "catalog", "publish")


def run_with_quality_gate(
    raw: RawTables, silver: Silver, gold_path: str, policy: QualityPolicy | str
) -> LoadResult:
    """Load silver under ``policy``, and build gold only if the load was accepted."""
    result = load_silver(raw, silver, policy)
    if result.accepted:
        silver_to_gold(silver.spark, silver.folder, gold_path)
    return result


def run_workflow(
    spark: SparkSession,
    lake_path: str,
    run_id: str,
    database: str = "gold",
    policy: QualityPolicy | str = QualityPolicy.REPORT,
    last_stage: str = "catalog",
    deduplicate: bool = False,
    file_format: str = "parquet",
    **load_options: bool,
) -> list[str]:
    """Build ``<lake_path>/silver`` and ``<lake_path>/gold`` from ``<lake_path>/bronze`` and register the gold tables.

    Each stage writes a completion marker under ``<lake_path>/runs/<run_id>``, so rerunning with the same
    ``run_id`` skips completed stages. Returns the stages that this call ran. ``load_options`` are passed to
    :func:`bronze_to_silver`. With ``last_stage="publish"`` both layers are also published in ``file_format``.
    """
    bronze, silver, gold = (
        posixpath.join(lake_path, layer) for layer in ("bronze", "silver", "gold")
    )
    stage_actions = {
        "silver": lambda: bronze_to_silver(
            spark, bronze, silver, policy, run_id, **load_options
        ).require_accepted(),
        "gold": lambda: silver_to_gold(spark, silver, gold, deduplicate),
        "catalog": lambda: register_tables(spark, gold, database),
        "publish": lambda: publish_lake(spark, lake_path, file_format),
    }
    run_folder = Folder(spark, posixpath.join(lake_path, "runs", run_id))
    pending_stages = [
        stage
        for stage in STAGES[: STAGES.index(last_stage) + 1]
        if not run_folder.has(f"{stage}.done")
    ]
    for stage in pending_stages:
        stage_actions[stage]()
        run_folder.write_text(f"{stage}.done", datetime.now(UTC).isoformat())
    return pending_stages
