"""A vehicle's expected remaining inspections, modelling the observed flow as an absorbing Markov chain.

Each station has one linear equation: its remaining visits are the sum of its terms. A term is a ``weight`` times the
remaining visits at ``to_station``, or the constant ``weight`` if ``to_station`` is null.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.analytics.flow import vehicle_transitions
from linegauge.functions.measures import sum_or_zero
from linegauge.operators.lookup import lookup
from linegauge.operators.rows import union_by_name
from linegauge.sources.scratch import materialize


def _is_outside_core(core: list[str], column: str) -> Column:
    return F.col(column).isNotNull() & ~F.col(column).isin(core)


def _select_stations_to_eliminate(
    terms: DataFrame, core: list[str], round_num: int
) -> DataFrame:
    """Select a pseudo-random independent set of the stations outside ``core`` that equations still reference."""
    referenced = (
        terms.filter(_is_outside_core(core, "to_station"))
        .select(F.col("to_station").alias("station_id"))
        .distinct()
    )
    priorities = [
        F.struct(F.xxhash64(endpoint, F.lit(round_num)), F.col(endpoint).alias("name"))
        for endpoint in ("station_id", "to_station")
    ]
    conflicts = lookup(
        terms.filter(_is_outside_core(core, "to_station")),
        referenced,
        "station_id",
        "left_semi",
    )
    excluded = (
        conflicts.filter("station_id <> to_station")
        .select(F.greatest(*priorities)["name"].alias("station_id"))
        .distinct()
    )
    return materialize(referenced.join(excluded, "station_id", "left_anti"))


def _substitute(terms: DataFrame, chosen: DataFrame) -> DataFrame:
    """Solve each ``chosen`` station's equation for that station, and substitute the result into the other equations."""
    pivot_terms = lookup(terms, chosen, "station_id", "left_semi")
    is_self_loop = F.col("to_station").eqNullSafe(F.col("station_id"))
    self_loops = pivot_terms.filter(is_self_loop).select(
        "station_id", F.col("weight").alias("loop")
    )
    solved = pivot_terms.filter(~is_self_loop).join(self_loops, "station_id", "left")
    solved = solved.withColumn(
        "weight", F.col("weight") / (1 - F.coalesce("loop", F.lit(0)))
    ).drop("loop")
    solved = materialize(solved)
    other_terms = lookup(terms, chosen, "station_id", "left_anti")
    expanded = lookup(
        other_terms, solved.toDF("to_station", "onward", "factor"), "to_station"
    )
    target = F.nvl2("factor", "onward", "to_station").alias("to_station")
    weight = F.sum(F.col("weight") * F.coalesce("factor", F.lit(1))).alias("weight")
    return materialize(
        expanded.groupBy("station_id", target).agg(weight).unionByName(solved)
    )


def _solve_core(terms: DataFrame, core: list[str]) -> Column:
    """Solve the ``core`` equations on the driver and return a map from station to remaining visits.

    These equations must reference only stations in ``core``.
    """
    index = {station: position for position, station in enumerate([*core, None])}
    weights = np.zeros((len(core), len(index)))
    for source, target, weight in terms.filter(
        F.col("station_id").isin(core)
    ).collect():
        weights[index[source], index[target]] += weight
    solution = np.linalg.solve(
        np.eye(len(core)) - weights[:, :-1], weights[:, -1]
    ).tolist()
    return F.map_from_arrays(
        F.lit(core).cast("array<string>"), F.lit(solution).cast("array<double>")
    )


def remaining_visits(log: DataFrame, core_size: int = 500) -> DataFrame:
    """Compute each station's visit count, exit count and expected remaining visits, including rework.

    The equations are solved exactly by Gaussian elimination. Spark eliminates stations outside the ``core_size``
    busiest (for example, malformed IDs) in batches. The number of rounds depends on how those stations are connected,
    not on how often a vehicle cycles through them. The remaining fixed-size system is solved on the driver, so
    ``core_size`` does not affect the result.
    """
    station = F.col("station_id")
    target = F.col("to_station")
    grouped = vehicle_transitions(log).groupBy(
        F.col("from_station").alias("station_id"), target
    )
    transitions = materialize(grouped.agg(sum_or_zero("moves").alias("count")))
    counts = transitions.groupBy(station).agg(
        sum_or_zero("count").alias("visits"),
        sum_or_zero("count", target.isNull()).alias("exits"),
    )
    probabilities = lookup(transitions.filter(target.isNotNull()), counts, "station_id")
    probabilities = probabilities.select(
        station, target, (F.col("count") / F.col("visits")).alias("weight")
    )
    terms = union_by_name(
        [
            probabilities,
            counts.select(
                station, (1 - F.col("exits") / F.col("visits")).alias("weight")
            ),
        ]
    )
    terms, round_num = materialize(terms), 0
    core = [
        row.station_id
        for row in counts.orderBy(F.desc("visits"), station).take(core_size)
    ]
    while not terms.filter(_is_outside_core(core, "to_station")).isEmpty():
        terms = _substitute(
            terms, _select_stations_to_eliminate(terms, core, round_num)
        )
        round_num = round_num + 1
    term_value = F.col("weight") * F.nvl2(
        target, F.try_element_at(_solve_core(terms, core), target), F.lit(1)
    )
    return counts.join(
        terms.groupBy(station).agg(F.sum(term_value).alias("remaining_visits")),
        "station_id",
    )
