"""Inspection duration limits per station, computed by iterative outlier trimming (sigma clipping)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import to_wide_decimal, sum_or_zero
from linegauge.operators.iteration import SMALL_ROW_THRESHOLD, Iteration
from linegauge.schemas import DURATION

_TRIMS_PER_CHECKPOINT = 5


def _moment_aggregates() -> dict[str, Column]:
    """Return aggregates for the count, sum and sum of squares of the retained durations."""
    is_retained = F.col("removed_in").isNull()
    return {
        "kept": F.sum(F.when(is_retained, F.col("rows"))),
        "kept_sum": F.sum(F.when(is_retained, F.col("rows") * F.col("seconds"))),
        "kept_squares": F.sum(F.when(is_retained, F.col("squares"))),
    }


def _centred_moments() -> tuple[Column, Column, Column]:
    """Return the mean's integer part m, the remainder r of that division, and the sum of squares centred on m."""
    int_mean = F.call_function("div", F.col("kept_sum"), F.col("kept"))
    remainder = F.col("kept_sum") % F.col("kept")
    return (
        int_mean,
        to_wide_decimal(remainder),
        F.col("kept_squares")
        - to_wide_decimal(int_mean) * to_wide_decimal(F.col("kept_sum") + remainder),
    )


def _is_outlier(sigmas: int) -> Column:
    """Check, in integer arithmetic, if ``seconds`` is strictly more than ``sigmas`` standard deviations from the mean.

    With y = seconds - m, n rows and the centred sum of squares Q, the test (y - r/n)^2 > k^2 (Q/n - r^2/n^2)
    becomes n (k^2 Q + 2yr - ny^2) < (k^2 + 1) r^2. Only the final multiplication by n can overflow 38 digits,
    in which case the sign of the parenthesised term determines the result.
    """
    int_mean, remainder, sum_squares = _centred_moments()
    offset = to_wide_decimal(F.col("seconds") - int_mean)
    row_count = to_wide_decimal("kept")
    slack = sigmas**2 * sum_squares + offset * (2 * remainder - row_count * offset)
    return F.coalesce(
        F.try_multiply(row_count, slack) < (sigmas**2 + 1) * remainder * remainder,
        slack < 0,
    )


def compute_trimmed_duration_limits(
    log: DataFrame, sigmas: int = 3, small_rows: int = SMALL_ROW_THRESHOLD
) -> DataFrame:
    """Compute each station's mean duration, standard deviation and upper limit after trimming outliers.

    Trimming repeats until no duration is more than ``sigmas`` standard deviations from the mean. It runs on a
    per-station histogram, so the log is scanned only once.
    """
    seconds = F.col("seconds")
    removed_in = F.col("removed_in")
    iteration, histogram = Iteration.start(
        log.filter(F.col(DURATION).isNotNull())
        .groupBy("station_id", F.col(DURATION).alias("seconds"))
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "squares": to_wide_decimal("rows") * to_wide_decimal(seconds * seconds),
                "removed_in": F.lit(None).cast("int"),
            }
        ),
        small_rows,
    )
    moments = _moment_aggregates()
    is_outlier = _is_outlier(sigmas)
    for trim_round in count(1):
        histogram = (
            iteration.with_group_figures(histogram, ["station_id"], moments)
            .withColumn(
                "removed_in", F.coalesce(removed_in, F.when(is_outlier, trim_round))
            )
            .drop(*moments)
        )
        if trim_round % _TRIMS_PER_CHECKPOINT == 0:
            histogram = iteration.save(histogram)
            if histogram.filter(removed_in == trim_round).isEmpty():
                break

    _, remainder, sum_squares = _centred_moments()
    retained_count = F.col("kept")
    mean = F.col("kept_sum") / retained_count
    stddev = F.sqrt(
        F.greatest(
            sum_squares.cast("double") / retained_count
            - (remainder.cast("double") / retained_count) ** 2,
            F.lit(0.0),
        )
    )
    station_stats = histogram.groupBy("station_id").agg(
        sum_or_zero("rows").alias("inspections"),
        F.coalesce(F.max(removed_in), F.lit(0)).alias("rounds"),
        *[moment.alias(name) for name, moment in moments.items()],
    )
    return station_stats.select(
        "station_id",
        "inspections",
        retained_count,
        "rounds",
        mean.alias("mean_seconds"),
        stddev.alias("stddev_seconds"),
        (mean + sigmas * stddev).alias("upper_limit"),
    )
