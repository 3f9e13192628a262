"""Publish silver and gold tables as plain folders that SQL and dashboard tools can read without this library.

``<lake>/published/<layer>/<table>`` contains exactly one snapshot of the table, in any format that Spark can write.
"""

import json
import posixpath
from functools import partial

from pyspark.sql import SparkSession

from linegauge.plans.lake import METADATA_COLUMNS
from linegauge.schemas import LOG
from linegauge.session import run_concurrently
from linegauge.sources.catalog import discover_tables
from linegauge.sources.files import Folder
from linegauge.sources.scratch import generate_unique_name
from linegauge.sources.tables import Table

LAYERS = ("silver", "gold")
_SOURCE_METADATA_FILE = "_source.json"


def _publish(table: Table, name: str, target: Folder, file_format: str) -> None:
    source_metadata = json.dumps([file_format, table.folders])
    metadata_path = posixpath.join(name, _SOURCE_METADATA_FILE)
    if (
        target.has(metadata_path)
        and target.read_text(metadata_path) == source_metadata
        and table.folders
    ):
        return
    rows = table.read().drop(*METADATA_COLUMNS, *(["date_key"] if name == LOG else []))
    staging_path, archive_path = (
        posixpath.join(prefix, generate_unique_name(name))
        for prefix in ("_staged", "_replaced")
    )
    rows.write.save(posixpath.join(target.path, staging_path), file_format, header=True)
    target.write_text(
        posixpath.join(staging_path, _SOURCE_METADATA_FILE), source_metadata
    )
    if target.has(name):
        target.rename(name, archive_path)
    target.rename(staging_path, name)


def publish_lake(
    spark: SparkSession, lake: str, file_format: str = "parquet"
) -> dict[str, str]:
    """Publish each silver and gold table that changed since the last run, and return all output folders by table name.

    Each table is written to a staging folder and then renamed into place, so its folder never contains a partial or
    mixed snapshot. The folder is briefly missing between the two renames; if the job is interrupted at that point,
    rerunning it completes the publish. Previous files are kept under ``_replaced`` for a retention job.
    """
    folders, actions = {}, []
    for layer in LAYERS:
        target = Folder(spark, posixpath.join(lake, "published", layer))
        for name, table in discover_tables(spark, posixpath.join(lake, layer)).items():
            if table.exists:
                folders[name] = posixpath.join(target.path, name)
                actions.append(partial(_publish, table, name, target, file_format))
    run_concurrently(spark, *actions)
    return folders
