"""Defect metrics by vehicle, station and shift attributes. All functions take the cleaned log and master tables."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import month_key, shift_number
from linegauge.functions.measures import (
    to_wide_decimal,
    is_defective,
    outcome_counts,
    sum_or_zero,
    sum_columns,
)
from linegauge.operators.skew import preaggregate_hot_keys
from linegauge.operators.tasks import task_count
from linegauge.schemas import CRITICAL, DURATION, MINOR
from linegauge.warehouse.masters import (
    deduplicate_vehicles,
    with_severity,
    with_station,
    with_vehicle,
)

# The cube's dimensions, and the bit each one sets in ``rollup_mask`` when it is rolled up.
CUBE_BITS = {"month_key": 8, "shift_number": 4, "zone_name": 2, "model": 1}
# Every subset of month, shift and zone is a prefix of one of these sort orders.
_CUBE_ORDERS = (
    ("month_key", "shift_number", "zone_name"),
    ("shift_number", "zone_name"),
    ("zone_name", "month_key"),
)
HOTSPOT_FACTORS = ("station_id", "model", "color", "shift_number")


def severity_pivot(
    log: DataFrame, vehicles: DataFrame, defects: DataFrame
) -> DataFrame:
    """Count inspection outcomes by severity for each model and trim, and compute defects per 100 cars.

    Aggregating by VIN first makes the join one-to-one and avoids a separate distinct count of cars.
    """
    severity = F.col("severity_level")
    defective = is_defective()
    outcomes = {
        "clean": ~defective,
        "critical": defective & (severity == CRITICAL),
        "minor": defective & (severity == MINOR),
        "unknown": defective & severity.isNull(),
        "other": defective & ~severity.isin(CRITICAL, MINOR),
    }
    defect_count = sum(F.col(name) for name in outcomes if name != "clean")
    return (
        with_severity(log, defects)
        .groupBy("vin")
        .agg(
            *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
        )
        .join(deduplicate_vehicles(vehicles, ["model", "trim"]), "vin", "left")
        .groupBy("model", "trim")
        .agg(*sum_columns(*outcomes), F.count("vin").alias("cars"))
        .withColumn("defects_per_100", F.try_divide(100 * defect_count, "cars"))
    )


def _with_first_row_flags(df: DataFrame) -> DataFrame:
    """Add ``first_<mask>`` for each grouping set that includes the model, flagging one row per VIN in each group."""
    for sort_cols in _CUBE_ORDERS:
        vin_window = Window.partitionBy("vin").orderBy(*sort_cols)
        mask = sum(CUBE_BITS.values()) - CUBE_BITS["model"]
        is_first = F.row_number().over(vin_window) == 1
        flags = {f"first_{mask}": is_first}
        for name in sort_cols:
            mask = mask - CUBE_BITS[name]
            is_first = is_first | ~F.col(name).eqNullSafe(F.lag(name).over(vin_window))
            flags[f"first_{mask}"] = is_first
        df = df.withColumns(
            {name: flag for name, flag in flags.items() if name not in df.columns}
        )
    return df


def kpi_cube(log: DataFrame, vehicles: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute inspections, defects, exact distinct cars and mean duration for all 16 dashboard filter combinations.

    A cube with a distinct count would shuffle every VIN 16 times. Instead, rows are partitioned by VIN and one row per
    VIN is flagged in each subtotal. The flags are additive like the other measures, including across models because a
    VIN has only one, so rows are exploded into the grouping sets only after the VINs have been aggregated away.
    """
    time = F.col("timestamp")
    mask = F.col("rollup_mask")
    num_partitions = task_count(log)
    masks = list(range(sum(CUBE_BITS.values()) + 1))
    sums = sum_columns("inspections", "defective", "seconds", "timed_rows")
    measures_df = with_station(log, stations, "zone_name").select(
        "vin",
        month_key(time).alias("month_key"),
        shift_number(time).alias("shift_number"),
        "zone_name",
        F.lit(1).alias("inspections"),
        is_defective().cast("int").alias("defective"),
        F.col(DURATION).alias("seconds"),
        F.col(DURATION).isNotNull().cast("int").alias("timed_rows"),
    )
    vehicle_models = (
        vehicles.select("vin", "model").distinct().repartition(num_partitions, "vin")
    )
    by_vehicle = (
        preaggregate_hot_keys(
            measures_df,
            ["vin"],
            lambda hot_df: hot_df.groupBy("vin", *_CUBE_ORDERS[0]).agg(*sums),
        )
        .repartition(num_partitions, "vin")
        .join(deduplicate_vehicles(vehicle_models, ["model"]), "vin", "left")
    )
    car_counts = [
        F.count_if(F.col("vin").isNotNull() & F.col(f"first_{m & ~CUBE_BITS['model']}"))
        for m in masks
    ]
    return (
        _with_first_row_flags(by_vehicle)
        .groupBy(*CUBE_BITS)
        .agg(*sums, F.array(*car_counts).alias("cars"))
        .withColumn("rollup_mask", F.explode(F.lit(masks)))
        .withColumns(
            {
                name: F.when(mask.bitwiseAND(bit) == 0, F.col(name))
                for name, bit in CUBE_BITS.items()
            }
        )
        .groupBy(mask, *CUBE_BITS)
        .agg(
            *sum_columns("inspections", "defective"),
            sum_or_zero(F.col("cars")[mask]).alias("cars"),
            F.try_divide(sum_or_zero("seconds"), sum_or_zero("timed_rows")).alias(
                "avg_seconds"
            ),
        )
    )


def defect_pareto(
    log: DataFrame, vehicles: DataFrame, vital_percent: int = 80
) -> DataFrame:
    """Rank each model's defect codes by descending count, flagging those needed to reach ``vital_percent``."""
    count = F.col("defect_count")
    model_window = Window.partitionBy("model")
    rank_window = model_window.orderBy(count.desc(), "defect_id")
    running_total = F.sum(count).over(rank_window)
    model_total = F.sum(count).over(model_window)
    return (
        with_vehicle(log.filter(is_defective()), vehicles, "model")
        .groupBy("model", "defect_id")
        .agg(F.count("*").alias("defect_count"))
        .withColumns(
            {
                "position": F.row_number().over(rank_window),
                "cumulative_share": running_total / model_total,
                "is_vital": (running_total - count) * 100 < model_total * vital_percent,
            }
        )
    )


def color_defect_rates(
    log: DataFrame, vehicles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the defect rate per zone and colour, and the relative risk against the zone's other colours."""
    window = Window.partitionBy("zone_name")
    other_inspections, other_defects = (
        F.sum(name).over(window) - F.col(name) for name in ("inspections", "defective")
    )
    rate = F.col("defective") / F.col("inspections")
    return (
        with_station(with_vehicle(log, vehicles, "color"), stations, "zone_name")
        .groupBy("zone_name", "color")
        .agg(*outcome_counts())
        .withColumns(
            {
                "defect_rate": rate,
                "relative_risk": F.try_divide(rate * other_inspections, other_defects),
            }
        )
    )


def hotspot_segments(
    log: DataFrame, vehicles: DataFrame, min_inspections: int = 30, min_lift: int = 2
) -> DataFrame:
    """Find pairs of factor values whose defect rate is at least ``min_lift`` times the plant-wide rate."""
    totals = log.agg(*outcome_counts()).first()
    total_rows = to_wide_decimal(F.lit(totals.inspections))
    total_defects = to_wide_decimal(F.lit(totals.defective))
    segments = [
        F.struct(
            F.lit(factor_a).alias("factor_a"),
            F.col(factor_a).cast("string").alias("value_a"),
            F.lit(factor_b).alias("factor_b"),
            F.col(factor_b).cast("string").alias("value_b"),
        )
        for factor_a, factor_b in combinations(HOTSPOT_FACTORS, 2)
    ]
    observed = to_wide_decimal("defective") * total_rows
    expected = to_wide_decimal("inspections") * total_defects
    return (
        with_vehicle(log, vehicles, "model", "color")
        .withColumn("shift_number", shift_number(F.col("timestamp")))
        .groupBy(*HOTSPOT_FACTORS)
        .agg(*outcome_counts())
        .select(F.inline(F.array(*segments)), "inspections", "defective")
        .dropna(subset=["value_a", "value_b"])
        .groupBy("factor_a", "value_a", "factor_b", "value_b")
        .agg(*sum_columns("inspections", "defective"))
        .filter(
            (F.col("inspections") >= min_inspections)
            & (observed > 0)
            & (observed >= expected * min_lift)
        )
        .withColumn(
            "lift", F.try_divide(observed.cast("double"), expected.cast("double"))
        )
    )
