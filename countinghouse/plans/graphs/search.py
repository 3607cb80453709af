"""Multi-source breadth-first search."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from countinghouse.functions.frames import union_by_name
from countinghouse.sources.scratch import MaterializedTable, read_union, save


def multi_source_bfs(
    origins: DataFrame,
    expand_frontier: Callable[[MaterializedTable], DataFrame],
    get_visited: Callable[[Sequence[MaterializedTable]], DataFrame],
    **metrics: Column,
) -> DataFrame:
    """Return each reachable node with its minimum ``hops`` and lowest ``origin`` at that distance.

    ``origins`` has an ``origin`` column plus the columns that identify a node. ``expand_frontier``
    maps one BFS level to its successors, preserving ``origin`` and ``hops``. Given all levels so
    far, ``get_visited`` returns the visited nodes that the next expansion could reach again. Both
    callbacks can use the ``metrics`` computed for each level. Each node is expanded once.
    """
    node_cols = [name for name in origins.columns if name != "origin"]
    hops = col("hops")
    levels = [
        save(origins.distinct().withColumn("hops", lit(0).cast("bigint")), **metrics)
    ]
    while levels[-1].n_rows:
        successors = expand_frontier(levels[-1]).select(
            *node_cols, "origin", (hops + 1).alias("hops")
        )
        visited = get_visited(levels).select(*node_cols, lit(True).alias("is_known"))
        frontier = (
            union_by_name([successors, visited])
            .groupBy(*node_cols)
            .agg(*(F.min(name).alias(name) for name in ("origin", "hops", "is_known")))
            .where(col("is_known").isNull())
        )
        levels.append(save(frontier.drop("is_known"), **metrics))
    return read_union(levels)
