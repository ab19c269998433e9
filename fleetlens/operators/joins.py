"""Join helpers that keep broadcasts behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``dim`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the (small, pruned) dimension only. Beyond the bound the
    frame is returned unhinted and the planner falls back to a shuffled join,
    where adaptive execution splits skewed partitions.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a dimension, broadcasting it when its size allows."""
    return facts.join(bounded_broadcast(dim, max_rows), on=on, how=how)
