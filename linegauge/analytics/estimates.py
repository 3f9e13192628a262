"""Approximate analytics on the cleaned log, using sketches and samples whose size doesn't grow with the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.measures import is_defective, sum_columns
from linegauge.operators.skew import preaggregate_hot_keys
from linegauge.operators.tasks import task_count
from linegauge.schemas import DURATION
from linegauge.warehouse.cleansing import filter_dated_rows
from linegauge.warehouse.masters import with_station

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def daily_vehicle_summaries(log: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the inspection count and a mergeable HyperLogLog sketch of VINs per day and zone, ignoring null VINs."""
    # Hash the VINs first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("vin"), _HLL_LG_CONFIG_K)
    return (
        with_station(filter_dated_rows(log, "vin"), stations, "zone_name")
        .groupBy(F.col("timestamp").cast("date").alias("day"), "zone_name")
        .agg(F.count("*").alias("inspections"), sketch.alias("vins"))
    )


def distinct_vehicles(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per zone by day, week and month, using only :func:`daily_vehicle_summaries`."""
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return (
        summaries.select(
            F.inline(F.array(*periods)), "zone_name", "inspections", "vins"
        )
        .groupBy("period", "period_start", "zone_name")
        .agg(
            *sum_columns("inspections"),
            F.hll_sketch_estimate(F.hll_union_agg("vins")).alias("approx_cars"),
        )
    )


def duration_percentile_estimates(
    log: DataFrame, stations: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate inspection duration percentiles per station, per zone and plant-wide in a single pass."""
    quantiles = F.percentile_approx(
        DURATION, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    level = F.when(F.grouping("zone_name") == 1, "plant").when(
        F.grouping("station_id") == 1, "zone"
    )
    return (
        with_station(log.filter(F.col(DURATION).isNotNull()), stations, "zone_name")
        .rollup("zone_name", "station_id")
        .agg(
            level.otherwise("station").alias("level"),
            F.count("*").alias("inspections"),
            quantiles.alias("q"),
        )
        .select(
            "level",
            "zone_name",
            "station_id",
            "inspections",
            *[
                F.col("q")[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def audit_sample(log: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``sample_size`` inspections per station and outcome (clean or defective), with sampling weights.

    Rows with the smallest hashes are selected, so the sample is deterministic. Spark keeps only each partition's
    top ``sample_size`` rows per stratum before shuffling by stratum, and the partition count scales with the log.
    """
    stratum = F.struct(
        "station_id", is_defective().cast("int").alias("is_defective_flag")
    ).alias("stratum")
    inspections = log.filter(F.col("inspection_id").isNotNull()).select(
        stratum, "inspection_id"
    )
    population = (
        preaggregate_hot_keys(
            inspections, inspections.columns, lambda hot_rows: hot_rows.distinct()
        )
        .repartition(task_count(log), *inspections.columns)
        .distinct()
    )
    window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "stratum", "inspection_id"), "inspection_id"
    )
    sampled = population.withColumn("lot", F.row_number().over(window)).filter(
        F.col("lot") <= sample_size
    )
    sizes = population.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sampled.join(sizes, "stratum").select(
        "stratum.*", "inspection_id", "stratum_size", weight.alias("weight")
    )
