"""Estimate DataFrame sizes from plan statistics without running the query. Estimates are based on file sizes."""

from pyspark.sql import DataFrame


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_output_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``, assuming filters and aggregates keep every row and joins are cross joins."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources read to compute ``df``."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _get_plan_bytes(leaf_nodes.apply(index)) for index in range(leaf_nodes.size())
    )
