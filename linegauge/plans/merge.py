"""Upsert and merge operations that rewrite only the affected partitions."""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.operators.lookup import fits_broadcast, lookup
from linegauge.operators.rows import union_by_name
from linegauge.sources.scratch import materialize
from linegauge.sources.tables import TableMetadata, Table

_ID_BUCKETS = 4096
_MAX_ID_RANGES = 16


def collect_distinct_values(rows: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date partition key, to the driver."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def compute_id_ranges(rows: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges that cover all inspection IDs in ``rows``, split at the largest gaps."""
    ids = rows.select("inspection_id").dropna()
    key = F.col("inspection_id")
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return []
    bucket = F.shiftright(key, ((max_id - min_id) // _ID_BUCKETS).bit_length())
    bucket_bounds = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bucket_bounds)),
        key=lambda i: bucket_bounds[i - 1][1] - bucket_bounds[i][0],
    )
    split_indices = [
        0,
        *sorted(indices_by_gap[: _MAX_ID_RANGES - 1]),
        len(bucket_bounds),
    ]
    return [
        (bucket_bounds[start][0], bucket_bounds[end - 1][1])
        for start, end in pairwise(split_indices)
    ]


def _build_id_range_filter(rows: DataFrame) -> Column:
    """Build a range predicate covering the inspection IDs in ``rows``.

    IDs increase over time, so the scan can skip most files even if a few of the IDs are old.
    """
    return reduce(
        or_,
        [F.col("inspection_id").between(*bounds) for bounds in compute_id_ranges(rows)],
        F.lit(False),
    )


def _replace_rows(
    table: Table,
    partitions: Collection,
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    metadata: TableMetadata | None,
) -> None:
    """Rewrite ``partitions``, upserting ``updates`` by ``keys`` into their ``existing`` rows."""
    update_keys = updates.select(*keys)
    unchanged = lookup(existing, update_keys, keys, "left_anti", nulls_match=True)
    if not fits_broadcast(update_keys):
        # After a shuffle join, the unchanged rows no longer follow the table's partitioning.
        updates = union_by_name([unchanged, updates])
        unchanged = None
    table.replace_partitions(
        partitions, updates, metadata, unchanged, new_columns=["correction_id"]
    )


def upsert(table: Table, updates: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``updates``, replacing existing rows that match on ``keys``. ``updates`` is evaluated more than once.

    If the table is partitioned, a key must always map to the same partition.
    """
    if not table.exists:
        table.overwrite(updates)
    elif table.partition_by:
        partitions = collect_distinct_values(updates, table.partition_by)
        _replace_rows(table, partitions, table.read(partitions), updates, keys, None)
    else:
        unchanged = lookup(
            table.read(), updates.select(*keys), keys, "left_anti", nulls_match=True
        )
        table.overwrite(unchanged.unionByName(updates), table.notes)


def merge_corrections(
    table: Table, corrections: DataFrame, metadata: TableMetadata | None = None
) -> None:
    """Replace all rows of each corrected inspection, unless the same or a newer correction was already applied.

    ``table`` is partitioned by ``date_key``. ``corrections`` has the table's columns plus ``correction_id``, contains
    one row per inspection, and should be materialized. Stored rows retain their ``correction_id``, so batches may be
    replayed or arrive out of order. Only partitions that gain or lose rows are rewritten, in one atomic commit.
    """
    existing = union_by_name(
        [table.read(), corrections.select("correction_id").limit(0)]
    )
    key = "inspection_id"
    matches = (
        lookup(
            existing.filter(_build_id_range_filter(corrections)),
            corrections.select(key),
            key,
            "left_semi",
        )
        .groupBy(key)
        .agg(
            F.max("correction_id").alias("applied"),
            F.collect_set(F.struct("date_key")).alias("homes"),
        )
    )
    is_newer = F.col("applied").isNull() | (F.col("applied") < F.col("correction_id"))
    updates = materialize(corrections.join(matches, key, "left").filter(is_newer))
    target_dates = F.array("date_key")
    affected_dates = collect_distinct_values(
        updates,
        F.explode(F.coalesce(F.concat("homes.date_key", target_dates), target_dates)),
    )
    _replace_rows(
        table,
        affected_dates,
        existing.filter(table.lies_in(affected_dates)),
        updates.drop("applied", "homes"),
        [key],
        metadata,
    )
