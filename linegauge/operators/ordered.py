"""Skew-safe window calculations that avoid sending all rows of a hot key to one task.

A plain window sorts each key in a single task. Here the ``piece`` expression splits a key's rows into *buckets*:
contiguous ranges of the sort order, such as days. Each bucket gets its own window, and a second, small window
over one or two rows per bucket combines the results. ``piece`` must be non-decreasing in the sort order. If it
is ``None``, keys are not bucketed, which suits keys that are known not to be hot. If ``tasks`` is given, the
buckets are repartitioned into that many partitions, which Spark doesn't coalesce.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import DAY, clock_seconds

_BUCKET = "_piece"

BucketedTransform = Callable[[DataFrame, Column | None], DataFrame]


def apply_with_hot_key_buckets(
    rows: DataFrame, is_hot: Column | None, piece: Column, transform: BucketedTransform
) -> DataFrame:
    """Apply ``transform`` with the bucket expression ``piece`` to hot keys, and without bucketing to all others."""
    if is_hot is None:
        return transform(rows, None)
    return transform(rows.filter(~is_hot), None).unionByName(
        transform(rows.filter(is_hot), piece)
    )


def _repartition_by_bucket(
    bucketed: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    return bucketed.repartition(tasks, *keys, _BUCKET) if tasks else bucketed


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    piece: Column | None,
    order: Sequence[Column | str],
    value: Column,
    name: str,
    tasks: int | None = None,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the key's next row in ``order`` (lead), or null for its last row.

    ``order`` must have no ties within a key. Use a descending order to get the previous row (lag).
    """
    key_window = Window.partitionBy(*keys).orderBy(*order)
    if piece is None:
        return rows.withColumn(name, F.lead(value).over(key_window))
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    bucketed = _repartition_by_bucket(
        rows.withColumn(_BUCKET, piece), keys, tasks
    ).withColumns(
        {
            name: F.lead(value).over(bucket_window),
            "_opens": F.row_number().over(bucket_window) == 1,
            "_closes": F.lead(F.lit(1)).over(bucket_window).isNull(),
        }
    )
    boundary_rows = (
        bucketed.filter("_opens OR _closes")
        .withColumn(name, F.lead(value).over(key_window))
        .filter("_closes")
    )
    return (
        bucketed.filter("NOT _closes")
        .unionByName(boundary_rows)
        .select(*rows.columns, name)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    piece: Column | None,
    order: Sequence[Column | str],
    measures: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one.

    ``measures`` maps each output column name to ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate.
    Each bucket starts with a seed row holding the aggregate of all preceding buckets, so no join is needed.
    """
    running_frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if piece is None:
        key_window = running_frame.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: agg_fn(value).over(key_window)
                for name, (agg_fn, value) in measures.items()
            }
        )
    bucketed = rows.withColumns(
        {_BUCKET: piece, **{name: value for name, (_, value) in measures.items()}}
    )
    aggregates = {name: agg_fn(name) for name, (agg_fn, _) in measures.items()}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        bucketed.groupBy(*keys, _BUCKET)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns(
            {
                name: aggregate.over(preceding_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn("_seed", F.lit(True))
    )
    bucket_window = running_frame.partitionBy(*keys, _BUCKET).orderBy(
        F.asc_nulls_last("_seed"), *order
    )
    return (
        _repartition_by_bucket(
            bucketed.unionByName(seeds, allowMissingColumns=True), keys, tasks
        )
        .withColumns(
            {
                name: aggregate.over(bucket_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(F.col("_seed").isNull())
        .drop("_seed", _BUCKET)
    )


def with_sliding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bounds: tuple[int, int],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add per-key ``sums`` over a sliding window, with ``bounds`` in seconds relative to the row's ``time_col``.

    Both bounds are inclusive. Rows are bucketed by day, and those near midnight are replicated to the adjacent
    day. With one row per key and second, a window partition therefore holds little more than a day's seconds.
    Each sum is the difference of two running sums, so its cost doesn't grow with the window length.
    """
    lower, upper = bounds
    second = F.col("_second")
    row_day = F.floor(second / DAY)
    target_days = F.sequence(
        F.floor((second - max(upper, 0)) / DAY), F.floor((second - min(lower, 0)) / DAY)
    )
    has_nonzero_value = reduce(or_, [F.col(name) != 0 for name in sums])
    replicated = rows.withColumns(
        {"_second": clock_seconds(F.col(time_col)), **sums}
    ).withColumn(
        _BUCKET,
        F.explode(F.when(has_nonzero_value, target_days).otherwise(F.array(row_day))),
    )
    bucket_window = Window.partitionBy(*keys, _BUCKET).orderBy(second)

    def running_sum(name: str, offset: int) -> Column:
        return F.coalesce(
            F.sum(name).over(
                bucket_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    summed = replicated.withColumns(
        {name: running_sum(name, upper) - running_sum(name, lower - 1) for name in sums}
    )
    return summed.filter(F.col(_BUCKET) == row_day).drop(_BUCKET, "_second")


def with_session_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    name: str,
) -> DataFrame:
    """Add a per-key session number as column ``name``, starting a new session after a gap greater than ``max_gap``.

    This uses a plain, unbucketed window. First aggregate events to one interval per key and time slot of
    ``max_gap`` seconds: all events in a slot belong to one session, and each key is left with a few rows per day.
    """
    key_window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn(name, start - max_previous_end > max_gap).withColumn(
        name, F.count_if(name).over(key_window)
    )
