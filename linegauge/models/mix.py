"""Expected defect counts based only on station, model and shift effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.calendar import shift_number
from linegauge.functions.measures import outcome_counts
from linegauge.operators.iteration import SMALL_ROW_THRESHOLD, Iteration
from linegauge.warehouse.masters import with_vehicle

FACTORS = ("station_id", "model", "shift_number")
_ITERATIONS_PER_CHECKPOINT = 4


def mix_adjusted_defects(
    log: DataFrame,
    vehicles: DataFrame,
    sweeps: int = 20,
    small_rows: int = SMALL_ROW_THRESHOLD,
) -> DataFrame:
    """Compute the inspection count, defective count and ``expected_defective`` per station, model and shift.

    Uses iterative proportional fitting: each sweep rescales the expected counts to match the observed totals
    by station, then by model, then by shift. The log is scanned once; iterations run on the aggregated counts.
    """
    iteration, cells = Iteration.start(
        with_vehicle(log, vehicles, "model")
        .withColumn("shift_number", shift_number(F.col("timestamp")))
        .groupBy(*FACTORS)
        .agg(
            *outcome_counts(), F.count("*").cast("double").alias("expected_defective")
        ),
        small_rows,
    )
    marginals = {"found": F.sum("defective"), "fitted": F.sum("expected_defective")}
    scale = F.coalesce(F.try_divide("found", "fitted"), F.lit(0.0))
    rescaled_cols = [
        *FACTORS,
        "inspections",
        "defective",
        (F.col("expected_defective") * scale).alias("expected_defective"),
    ]
    for sweep in range(1, sweeps + 1):
        for factor in FACTORS:
            cells = iteration.with_group_figures(cells, [factor], marginals).select(
                rescaled_cols
            )
        if sweep % _ITERATIONS_PER_CHECKPOINT == 0:
            cells = iteration.save(cells)
    return cells
