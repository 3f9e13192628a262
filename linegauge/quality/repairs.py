"""Proposed repairs for values that cleansing cannot fix: malformed VINs and unparseable timestamps.

Both repairs are inferred, so they are reported alongside the logged values and never applied by a load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import DAY, MINUTE, from_clock_seconds, time_slot
from linegauge.operators.lookup import lookup, materialize_for_broadcast
from linegauge.operators.ordered import with_neighbour, with_running_aggregates
from linegauge.operators.skew import with_range_bucket
from linegauge.schemas import VALID_VIN_PATTERN, VIN_LENGTH
from linegauge.sources.scratch import materialize

# Placeholder for a character that the scanner missed or misread.
_WILDCARD = "_"


def _generate_candidate_patterns(unmatched_vins: DataFrame) -> DataFrame:
    """Classify each VIN's ``damage`` and explode it into one row per full-length candidate ``pattern``."""
    normalized = F.upper(F.trim("vin"))
    with_wildcards = F.regexp_replace(normalized, "[^A-Z0-9]", _WILDCARD)
    is_too_long = F.length(normalized) > VIN_LENGTH
    damage = (
        F.when(is_too_long, "extra_text")
        .when(F.length(normalized) < VIN_LENGTH, "cut_short")
        .when(with_wildcards.contains(_WILDCARD), "garbled")
        .when(normalized != F.col("vin"), "case_or_padding")
        .otherwise("none")
    )
    embedded_vins = F.regexp_extract_all(
        normalized, F.lit(f"(?=({VALID_VIN_PATTERN}))")
    )
    padded_vins = F.array(
        F.lpad(with_wildcards, VIN_LENGTH, _WILDCARD),
        F.rpad(with_wildcards, VIN_LENGTH, _WILDCARD),
    )
    patterns = F.array_distinct(
        F.when(is_too_long, embedded_vins).otherwise(padded_vins)
    )
    return unmatched_vins.select(
        "*", damage.alias("damage"), F.explode_outer(patterns).alias("pattern")
    )


def _get_wildcard_masks(candidates: DataFrame) -> Column:
    """Return the distinct wildcard masks (at most 2 ** 17) as regex replacement strings such as ``$1$2__$5``."""
    positions = range(1, VIN_LENGTH + 1)
    mask = F.concat(
        *[
            F.when(F.substring("pattern", n, 1) == _WILDCARD, _WILDCARD).otherwise(
                f"${n}"
            )
            for n in positions
        ]
    )
    return (
        candidates.filter(F.col("pattern") != _WILDCARD * VIN_LENGTH)
        .agg(F.collect_set(mask))
        .scalar()
    )


def propose_vin_repairs(log: DataFrame, vehicles: DataFrame) -> DataFrame:
    """List logged VINs missing from the master table, proposing a repair where exactly one vehicle matches.

    A scan may differ in case, have extra text around the VIN, be truncated at either end, and have any
    number of garbled characters, as long as one valid character remains.
    ``outcome`` is ``repaired``, ``ambiguous`` if several vehicles match, or ``unmatched``.

    To avoid pairwise comparison, the few wildcard masks that occur are also applied to the master VINs.
    Matching is then an equi-join, with both sides deduplicated beforehand.
    """
    master_vins = vehicles.select("vin").dropna().distinct()
    logged_vins = (
        log.filter(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.count("*").alias("row_count"))
    )
    candidates = materialize(
        _generate_candidate_patterns(logged_vins.join(master_vins, "vin", "left_anti"))
    )
    masked_vins = (
        master_vins.filter(F.col("vin").rlike(rf"\A{VALID_VIN_PATTERN}\z"))
        .withColumn("masks", _get_wildcard_masks(candidates))
        .select("vin", F.explode("masks").alias("mask"))
        .select(
            "vin",
            F.regexp_replace("vin", F.lit("(.)" * VIN_LENGTH), F.col("mask")).alias(
                "pattern"
            ),
        )
    )
    matches = (
        lookup(
            masked_vins, candidates.select("pattern").distinct(), "pattern", "left_semi"
        )
        .groupBy("pattern")
        .agg(F.min("vin").alias("first_fit"), F.max("vin").alias("last_fit"))
    )
    is_unique = F.min("first_fit") == F.max("last_fit")
    return (
        lookup(candidates, materialize_for_broadcast(matches), "pattern")
        .groupBy(F.col("vin").alias("logged_vin"), "row_count", "damage")
        .agg(
            F.when(is_unique, "repaired")
            .when(~is_unique, "ambiguous")
            .otherwise("unmatched")
            .alias("outcome"),
            F.when(is_unique, F.min("first_fit")).alias("repaired_vin"),
        )
    )


def estimate_missing_timestamps(log: DataFrame) -> DataFrame:
    """Estimate the start minute of every inspection ID that has a null timestamp in the cleaned log.

    IDs increase in arrival order, so the smallest ID in each minute is a marker for the start of that minute.
    Missing timestamps are forward-filled from the last marker at or before the ID, or stay null if there is none.
    Late records rarely set a marker. A marker over a day from both neighbours is treated as a clock error and ignored.
    """
    inspection_id = F.col("inspection_id")
    minute = F.col("minute")
    markers_and_undated = materialize(
        log.filter(inspection_id.isNotNull())
        .withColumn("minute", time_slot(F.col("timestamp"), MINUTE))
        .groupBy(minute, F.when(minute.isNull(), inspection_id).alias("undated_id"))
        .agg(
            F.min(inspection_id).alias("inspection_id"), F.count("*").alias("row_count")
        )
    )
    bucketed_df = with_range_bucket(markers_and_undated, "inspection_id", "id_range")
    bucket = F.col("id_range")
    markers = with_neighbour(
        bucketed_df.filter(minute.isNotNull()),
        [],
        bucket,
        [inspection_id, minute],
        minute,
        "after",
    )
    markers = with_neighbour(
        markers, [], -bucket, [inspection_id.desc(), minute.desc()], minute, "before"
    )
    far_from_previous, far_from_next = (
        F.abs(minute - F.col(side)) > DAY // MINUTE for side in ("before", "after")
    )
    valid_markers = markers.filter(
        ~(far_from_previous & far_from_next).eqNullSafe(True)
    ).select(bucketed_df.columns)
    filled_df = with_running_aggregates(
        valid_markers.unionByName(bucketed_df.filter(minute.isNull())),
        keys=[],
        piece=bucket,
        order=[inspection_id, minute.asc_nulls_last()],
        measures={
            "last_mark": (
                F.max,
                F.when(minute.isNotNull(), F.struct(inspection_id, minute)),
            )
        },
    )
    estimate = from_clock_seconds(F.col("last_mark.minute") * MINUTE)
    return filled_df.filter(minute.isNull()).select(
        inspection_id, "row_count", estimate.alias("estimated_at")
    )
