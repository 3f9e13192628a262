"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.operators.iteration import SMALL_ROW_THRESHOLD, Iteration


def _explode_edges(*pairs: tuple[str, str]) -> Column:
    return F.inline(
        F.array(
            *[
                F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
                for src, dst in pairs
            ]
        )
    )


def _build_neighbourhoods(iteration: Iteration, edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the source node's minimum and maximum neighbour."""
    symmetric_edges = edges.select(_explode_edges(("node", "other"), ("other", "node")))
    aggregates = {"least": F.min("other"), "greatest": F.max("other")}
    return iteration.with_group_figures(symmetric_edges, ["node"], aggregates)


def _large_star(neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = neighbourhoods.filter(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(iteration: Iteration, edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = iteration.with_group_figures(
        edges, ["node"], {"least": F.min("other")}
    )
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges_with_min.select(
        source.alias("node"), F.col("least").alias("other")
    ).distinct()


def connected_components(
    edges: DataFrame, small_rows: int = SMALL_ROW_THRESHOLD
) -> DataFrame:
    """Label each non-isolated ``node`` in the two-column ``edges`` with the minimum node of its ``component``."""
    edges = (
        edges.toDF("node", "other").filter(F.col("node") != F.col("other")).distinct()
    )
    iteration, edges = Iteration.start(edges, small_rows)
    # The graph has converged to a set of stars once every node with a smaller neighbour has no other neighbour.
    is_unconverged = (F.col("least") < F.col("node")) & (
        F.col("least") != F.col("greatest")
    )
    while True:
        neighbourhoods = iteration.save(_build_neighbourhoods(iteration, edges))
        if neighbourhoods.filter(is_unconverged).isEmpty():
            return neighbourhoods.select(
                "node", F.least("node", "least").alias("component")
            ).distinct()
        edges = _small_star(iteration, _large_star(neighbourhoods))
