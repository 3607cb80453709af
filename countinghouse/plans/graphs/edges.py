"""Helpers for edge DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from countinghouse.functions.frames import disable_broadcast


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, scanning the input once."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Inner-join ``nodes`` to both endpoints, adding ``src_<column>`` and ``dst_<column>``."""
    node_attributes = disable_broadcast(nodes.select("node", column))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            node_attributes.toDF(endpoint, f"{endpoint}_{column}"), endpoint
        )
    return edges
