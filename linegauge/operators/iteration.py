"""Partitioning and checkpointing for iterative algorithms over a summary table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window

from linegauge.operators.lookup import lookup
from linegauge.sources.scratch import checkpoint, materialize

SMALL_ROW_THRESHOLD = 250_000


@dataclass(frozen=True)
class Iteration:
    """Execution strategy for an iterative algorithm, chosen by the row count of its working table.

    On a small table, dozens of shuffles would cost far more than the computation, so it is coalesced to one
    partition, where steps run without shuffling. A larger table stays distributed, and its group
    aggregates are joined back with a skew-safe lookup.
    """

    is_small: bool

    @classmethod
    def start(
        cls, rows: DataFrame, small_rows: int = SMALL_ROW_THRESHOLD
    ) -> tuple["Iteration", DataFrame]:
        """Checkpoint and count the working table; return the execution strategy and the checkpointed rows."""
        checkpointed = checkpoint(rows)
        iteration = cls(is_small=checkpointed.count() <= small_rows)
        return iteration, iteration._place(checkpointed)

    def _place(self, rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if self.is_small else rows

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the working table to truncate its lineage, keeping plan size and recovery cost bounded."""
        return self._place(checkpoint(rows))

    def with_group_figures(
        self, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add each group's ``aggregates`` to its rows. Null keys form a group."""
        if self.is_small:
            window = Window.partitionBy(*keys)
            return rows.withColumns(
                {name: aggregate.over(window) for name, aggregate in aggregates.items()}
            )
        rows = checkpoint(rows)
        aggregated = rows.groupBy(*keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return lookup(rows, materialize(aggregated), keys, nulls_match=True)
