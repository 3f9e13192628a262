"""Detect drift episodes in which a station was slower, or found more defects, than its baseline.

Each active hour of a station gets a log-likelihood ratio per signal, which is positive if drift explains it better
than the baseline. An hour belongs to an episode if the cumulative sum (CUSUM) of scores is positive there in both
the forward and the backward direction. This locates both ends of an episode, bridges low-volume hours, and adapts
to the station's volume without a window length to tune.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linegauge.functions.calendar import (
    HOUR,
    from_clock_seconds,
    shift_number,
    time_slot,
)
from linegauge.functions.measures import is_defective, sum_or_zero, sum_columns
from linegauge.schemas import DURATION
from linegauge.sources.scratch import materialize
from linegauge.warehouse.cleansing import filter_dated_rows
from linegauge.warehouse.masters import with_station

MORE_DEFECTS = "more_defects"
SLOWER_WORK = "slower_work"

_EPISODE_KEYS = ["station_id", "signal", "spell"]
# Variance floor that keeps the score finite for stations with near-constant durations.
_MIN_LOG_VARIANCE = 0.01
# Log durations have a heavier right tail than a normal distribution, which would overstate the evidence of a few rows.
_TAIL_ALLOWANCE = 1.5


def _hourly_code_stats(log: DataFrame) -> DataFrame:
    log_seconds = F.log(F.when(F.col(DURATION) > 0, F.col(DURATION)))
    return (
        filter_dated_rows(log, "station_id")
        .groupBy(
            "station_id", time_slot(F.col("timestamp"), HOUR).alias("hour"), "defect_id"
        )
        .agg(
            F.count("*").alias("rows"),
            F.count(log_seconds).alias("timed"),
            sum_or_zero(log_seconds).alias("log_sum"),
            sum_or_zero(log_seconds * log_seconds).alias("log_squares"),
            F.max(log_seconds).alias("slowest"),
        )
    )


def _signal_struct(
    name: str, score: Column, size_col: str, observed_col: str, baseline: Column
) -> Column:
    metrics = {
        "score": score,
        "size": F.col(size_col),
        "observed": F.col(observed_col),
        "usual": baseline * F.col(size_col),
    }
    metric_cols = [
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(key)
        for key, value in metrics.items()
    ]
    return F.struct(F.lit(name).alias("signal"), *metric_cols)


def _score_hourly_signals(
    hourly_code_stats: DataFrame, odds_factor: float, time_factor: float
) -> DataFrame:
    """Return one row per station, hour and signal, scored against the baseline for the same station and shift."""
    baseline_window = Window.partitionBy(
        "station_id", shift_number(from_clock_seconds(F.col("hour") * HOUR))
    )

    def baseline_ratio(numerator_col: str, denominator_col: str) -> Column:
        return F.try_divide(
            F.sum(numerator_col).over(baseline_window),
            F.sum(denominator_col).over(baseline_window),
        )

    hourly_stats = (
        hourly_code_stats.groupBy("station_id", "hour")
        .agg(
            *sum_columns("rows", "timed", "log_sum", "log_squares"),
            sum_or_zero("rows", where=is_defective()).alias("defects"),
            F.max("slowest").alias("slowest"),
        )
        .withColumns(
            {
                "rate": baseline_ratio("defects", "rows"),
                "mean": baseline_ratio("log_sum", "timed"),
                "square": baseline_ratio("log_squares", "timed"),
            }
        )
    )
    rate = F.col("rate")
    mean = F.col("mean")
    log_shift = math.log(time_factor)
    defect_score = F.col("defects") * math.log(odds_factor) - F.col("rows") * F.log1p(
        rate * (odds_factor - 1)
    )
    # Clip the slowest row, then the hourly excess, so that a stuck timer cannot start or end an episode.
    log_sum = F.col("log_sum") - F.greatest(
        F.col("slowest") - mean - 3 * log_shift, F.lit(0.0)
    )
    excess = F.least(
        F.greatest(F.try_divide(log_sum, "timed") - mean, F.lit(-2 * log_shift)),
        F.lit(3 * log_shift),
    )
    variance = _TAIL_ALLOWANCE * F.greatest(
        F.col("square") - mean * mean, F.lit(_MIN_LOG_VARIANCE)
    )
    time_score = F.col("timed") * log_shift * (excess - log_shift / 2) / variance
    signals = F.array(
        _signal_struct(MORE_DEFECTS, defect_score, "rows", "defects", rate),
        _signal_struct(SLOWER_WORK, time_score, "timed", "log_sum", mean),
    )
    return hourly_stats.select("station_id", "hour", "rows", F.inline(signals))


def _get_drift_episode_hours(
    hourly_scores: DataFrame, min_evidence: float
) -> DataFrame:
    """Return the hours of episodes that reach ``min_evidence``, with the episode number in ``spell``."""
    series_window = Window.partitionBy("station_id", "signal")
    forward = series_window.orderBy("hour")
    backward = series_window.orderBy(F.desc("hour"))
    cusum_windows = {"from_past": forward, "from_future": backward}
    is_cusum_positive = [
        F.col(name) > F.least(F.min(name).over(window), F.lit(0.0))
        for name, window in cusum_windows.items()
    ]
    return (
        hourly_scores.withColumns(
            {
                name: F.sum("score").over(window)
                for name, window in cusum_windows.items()
            }
        )
        .withColumns(
            {
                "inside": is_cusum_positive[0] & is_cusum_positive[1],
                "is_last": F.lead("hour").over(forward).isNull(),
            }
        )
        .withColumn("spell", F.count_if(~F.col("inside")).over(forward))
        .filter("inside")
        .withColumn("evidence", F.sum("score").over(Window.partitionBy(_EPISODE_KEYS)))
        .filter(F.col("evidence") >= min_evidence)
    )


def _get_top_excess_codes(
    hourly_code_stats: DataFrame, episode_hours: DataFrame
) -> DataFrame:
    """Return each episode's ``leading`` defect code: the one whose count most exceeds its baseline at the station."""
    baseline_shares = (
        hourly_code_stats.groupBy("station_id", "defect_id")
        .agg(*sum_columns("rows"))
        .withColumn(
            "share",
            F.col("rows") / F.sum("rows").over(Window.partitionBy("station_id")),
        )
        .drop("rows")
    )
    excess = F.col("rows") - F.col("share") * F.sum("rows").over(
        Window.partitionBy(_EPISODE_KEYS)
    )
    return (
        episode_hours.select(*_EPISODE_KEYS, "hour")
        .join(hourly_code_stats, ["station_id", "hour"])
        .groupBy(*_EPISODE_KEYS, "defect_id")
        .agg(*sum_columns("rows"))
        .join(baseline_shares, ["station_id", "defect_id"])
        .withColumn("excess", excess)
        .filter(is_defective() & (F.col("excess") >= 1))
        .groupBy(_EPISODE_KEYS)
        .agg(F.max(F.struct("excess", "defect_id")).alias("leading"))
    )


def detect_drift_episodes(
    log: DataFrame,
    stations: DataFrame,
    odds_factor: float = 3.0,
    time_factor: float = 1.4,
    min_evidence: float = 10.0,
) -> DataFrame:
    """Return one row per station, signal and episode, with its time range, inspection count and leading defect code.

    Detection is tuned to defect odds that rise by ``odds_factor`` and durations that rise by ``time_factor``.
    ``evidence`` is the episode's log-likelihood ratio: at 10, the data is 22,000 times as likely with drift as without.
    ``usual_level`` and ``episode_level`` are defect rates, or geometric mean seconds for slower work.
    ``ended_at`` is exclusive, and ``is_ongoing`` is true if the station has logged nothing since.
    """
    hourly_code_stats = materialize(_hourly_code_stats(log))
    episode_hours = materialize(
        _get_drift_episode_hours(
            _score_hourly_signals(hourly_code_stats, odds_factor, time_factor),
            min_evidence,
        )
    )

    def mean_level(total_col: str) -> Column:
        mean = F.try_divide(F.sum(total_col), F.sum("size"))
        return F.when(F.col("signal") == SLOWER_WORK, F.exp(mean)).otherwise(mean)

    metrics = {
        "started_at": from_clock_seconds(F.min("hour") * HOUR),
        "ended_at": from_clock_seconds((F.max("hour") + 1) * HOUR),
        "is_ongoing": F.bool_or("is_last"),
        "inspections": F.sum("rows"),
        "usual_level": mean_level("usual"),
        "episode_level": mean_level("observed"),
        "evidence": F.max("evidence"),
    }
    episodes = episode_hours.groupBy(_EPISODE_KEYS).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return (
        with_station(episodes, stations, "zone_name")
        .join(
            _get_top_excess_codes(hourly_code_stats, episode_hours),
            _EPISODE_KEYS,
            "left",
        )
        .select(
            "station_id",
            "zone_name",
            "signal",
            *metrics,
            F.col("leading.defect_id").alias("leading_code"),
            F.col("leading.excess").alias("leading_code_excess"),
        )
    )
