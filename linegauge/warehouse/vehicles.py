"""The slowly changing vehicle dimension: current state, SCD Type 2 history and point-in-time lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import DAY, time_slot
from linegauge.functions.measures import is_defective, severity_label, sum_or_zero
from linegauge.operators.ordered import (
    apply_with_hot_key_buckets,
    with_neighbour,
    with_running_aggregates,
)
from linegauge.operators.rows import get_latest_row_per_key, union_by_name
from linegauge.operators.skew import hot_keys
from linegauge.schemas import VEHICLE_ATTRIBUTES
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import filter_dated_rows
from linegauge.warehouse.masters import (
    deduplicate_vehicles,
    with_severity,
    with_vehicle,
)

_CURRENT_COLUMNS = ("vin", *VEHICLE_ATTRIBUTES, "revision_id", "changed_at")
_MIN_DAY_SENTINEL = -(2**31)


def build_initial_vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    """Build the current-state dimension before any revisions, with one row per vin."""
    null_revision_columns = {
        "revision_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp_ntz"),
    }
    return deduplicate_vehicles(vehicles).withColumns(null_revision_columns)


def apply_vehicle_revisions(dimension: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into the current-state dimension.

    Each row stores its source revision, so the merge is idempotent and batches may be applied in any order.
    """
    candidates = union_by_name(
        [dimension, revisions.filter(F.col("vin").isNotNull())]
    ).select(*_CURRENT_COLUMNS)
    return get_latest_row_per_key(candidates, ["vin"], ["changed_at", "revision_id"])


def get_newer_revisions(dimension: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each vin's latest revision, unless ``dimension`` already has the same or a later one."""
    incoming = revisions.filter(F.col("vin").isNotNull()).select(
        *_CURRENT_COLUMNS, F.lit(False).alias("is_held")
    )
    candidates = union_by_name(
        [incoming, dimension.withColumn("is_held", F.lit(True))]
    ).filter(F.col("revision_id").isNotNull())
    return (
        get_latest_row_per_key(
            candidates, ["vin"], ["changed_at", "revision_id", "is_held"]
        )
        .filter("NOT is_held")
        .drop("is_held")
    )


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the revision with the highest ``revision_id`` per non-null vin and ``changed_at``."""
    return get_latest_row_per_key(
        revisions.filter(F.col("vin").isNotNull()),
        ["vin", "changed_at"],
        ["revision_id"],
    )


def _build_scd2_versions(states: DataFrame, piece: Column | None) -> DataFrame:
    valid_from = F.col("valid_from")
    state = F.struct(*VEHICLE_ATTRIBUTES)
    with_previous = with_neighbour(
        states, ["vin"], piece, [valid_from.desc_nulls_last()], state, "previous"
    )
    changes = with_previous.filter(~state.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    periods = with_neighbour(
        changes, ["vin"], piece, [valid_from], valid_from, "valid_to"
    )
    versioned = with_running_aggregates(
        periods, ["vin"], piece, [valid_from], {"version": (F.sum, F.lit(1))}
    )
    return versioned.select(
        "vin",
        F.col("version").cast("int"),
        *VEHICLE_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def build_vehicle_history(vehicles: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build each vehicle's SCD Type 2 history, with numbered versions valid from ``valid_from`` until ``valid_to``.

    The version from the vehicle master has a null ``valid_from``. No-op revisions don't create a version.
    """
    revised = (
        _deduplicate_revisions(revisions)
        .withColumnRenamed("changed_at", "valid_from")
        .drop("revision_id")
    )
    states = union_by_name([deduplicate_vehicles(vehicles), revised])
    day_bucket = F.coalesce(
        time_slot(F.col("valid_from"), DAY), F.lit(_MIN_DAY_SENTINEL)
    )
    return apply_with_hot_key_buckets(
        states, hot_keys(revisions, ["vin"]), day_bucket, _build_scd2_versions
    )


def _forward_fill_paint(timeline: DataFrame, piece: Column | None) -> DataFrame:
    """Forward-fill each revision's paint per vin. On equal timestamps, revisions sort before defects."""
    order_by = ["timestamp", F.asc_nulls_first("defects")]
    return with_running_aggregates(
        timeline, ["vin"], piece, order_by, {"latest_paint": (F.max, F.col("paint"))}
    )


def defects_by_color_as_of(
    log: DataFrame, vehicles: DataFrame, revisions: DataFrame, defects: DataFrame
) -> DataFrame:
    """Count defects by severity and by the vehicle's colour as of the inspection time.

    Defects and revisions are unioned into one timeline per vin to avoid joining each defect to every revision.
    """
    timestamp = F.col("timestamp")
    defect_counts = materialize(
        filter_dated_rows(
            with_severity(
                with_vehicle(log.filter(is_defective()), vehicles, "color"), defects
            )
        )
        .groupBy(
            "vin", timestamp, F.col("color").alias("first_color"), severity_label()
        )
        .agg(F.count("*").alias("defects"))
    )
    repaints = _deduplicate_revisions(revisions).select(
        "vin",
        F.col("changed_at").alias("timestamp"),
        F.struct("changed_at", "color").alias("paint"),
    )
    is_hot = hot_keys(
        union_by_name([defect_counts.select("vin"), revisions.select("vin")]), ["vin"]
    )
    timeline = apply_with_hot_key_buckets(
        union_by_name([defect_counts, repaints]),
        is_hot,
        time_slot(timestamp, DAY),
        _forward_fill_paint,
    )
    color = F.when(F.col("latest_paint").isNull(), F.col("first_color")).otherwise(
        F.col("latest_paint.color")
    )
    return (
        timeline.filter(F.col("defects").isNotNull())
        .withColumn("color", color)
        .groupBy("color", "severity_level")
        .agg(
            sum_or_zero("defects").alias("defect_count"),
            sum_or_zero(
                "defects", where=~F.col("color").eqNullSafe(F.col("first_color"))
            ).alias("recolored_count"),
        )
    )
