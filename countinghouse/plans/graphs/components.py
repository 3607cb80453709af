"""Connected components. Each component is identified by its minimum node ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from countinghouse.plans.graphs.edges import join_node_attribute
from countinghouse.plans.graphs.kernels import merge_into_stars
from countinghouse.sources.scratch import Workspace, save


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Return ``node, component`` for every node connected to another, ignoring edge direction.

    The graph is contracted until each component is a star centred on its minimum node ID. In each
    iteration, every task merges the edges in its partition, then each edge is remapped to the
    parents of its endpoints. Path lengths shrink geometrically, so long chains converge quickly.
    The result is valid for the lifetime of ``workspace``, or of the application if none is given.
    """
    workspace = workspace or Workspace()
    src = col("src")
    dst = col("dst")
    parent = col("parent")
    endpoints = array(
        struct(src.alias("node"), dst.alias("parent")),
        struct(dst.alias("node"), lit(None).alias("parent")),
    )
    previous_tables = []
    while True:
        stars = save(
            edges.select(src, dst).mapInArrow(merge_into_stars, "src long, dst long")
        )
        nodes = workspace.save(
            stars.rows.select(inline(endpoints))
            .groupBy("node")
            .agg(F.min(parent).alias("parent"), count("*").alias("degree")),
            n_unsettled=count_if(parent.isNotNull() & (col("degree") > 1)),
        )
        for table in previous_tables:
            table.discard()
        previous_tables = [stars, nodes]
        parents = nodes.rows.select("node", coalesce(parent, "node").alias("component"))
        if not nodes.figures["n_unsettled"]:
            stars.discard()
            return parents
        labelled_edges = join_node_attribute(stars.rows, parents, "component")
        is_parent_edge = dst == col("src_component")
        remapped_edges = labelled_edges.select(
            when(is_parent_edge, src).otherwise(col("src_component")).alias("src"),
            col("dst_component").alias("dst"),
        )
        edges = remapped_edges.distinct()
