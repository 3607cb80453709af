"""Louvain community detection (Blondel et al., 2008) with parallel node moves."""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from countinghouse.functions.frames import (
    disable_broadcast,
    struct_grouping_key,
    skew_join_key,
    union_by_name,
)
from countinghouse.plans.graphs.components import connected_components
from countinghouse.plans.graphs.edges import join_node_attribute
from countinghouse.sources.scratch import MaterializedTable, Workspace

SWEEPS_PER_LEVEL = 4


def modularity_communities(
    edges: DataFrame, resolution: float, workspace: Workspace
) -> DataFrame:
    """Return ``node, community`` for a materialized, symmetric ``src, dst, weight`` edge table.

    Modularity rewards intra-community weight beyond what is expected by chance for the community
    sizes, so a hub does not collapse the graph into one community. Each community is connected and
    is identified by its smallest node ID.
    """
    membership = _optimize_modularity(edges, resolution, workspace)
    # Moving a node can disconnect its old community. Splitting that into components never lowers modularity.
    labelled_edges = join_node_attribute(
        edges.where("src < dst"), membership, "community"
    )
    components = connected_components(
        labelled_edges.where("src_community = dst_community"), workspace
    )
    labelled_nodes = membership.select("node").join(
        disable_broadcast(components), "node", "left"
    )
    return labelled_nodes.select(
        "node", coalesce("component", "node").alias("community")
    )


def _optimize_modularity(
    edges: DataFrame, resolution: float, workspace: Workspace
) -> DataFrame:
    """Alternate node moves and community aggregation until no move improves modularity.

    Moves that each improve modularity can reduce it when applied together. In that case the level
    is retried with half as many nodes allowed to move.
    """
    nodes = _init_singleton_communities(edges, workspace)
    membership = nodes.rows.select("node", "community")
    if not nodes.n_rows:
        return membership
    null_model_scale = resolution / nodes.figures["weight"]
    move_fraction = 1.0
    for first_sweep in count(step=SWEEPS_PER_LEVEL):
        with Workspace() as level_workspace:
            assignments = nodes.rows
            for sweep in range(first_sweep, first_sweep + SWEEPS_PER_LEVEL):
                proposed = _move_nodes(
                    edges, assignments, null_model_scale, move_fraction, sweep
                )
                checkpoint = level_workspace.save(
                    proposed, n_restless=count_if("is_restless")
                )
                if not checkpoint.figures["n_restless"]:
                    break
                assignments = checkpoint.rows
            if assignments is nodes.rows:
                return membership
            merged_edges = workspace.materialize(
                join_node_attribute(edges, assignments, "community")
                .groupBy(
                    col("src_community").alias("src"), col("dst_community").alias("dst")
                )
                .agg(F.sum("weight").alias("weight"))
            )
            merged_nodes = _init_singleton_communities(merged_edges, workspace)
            gain = _compute_modularity(
                merged_nodes, null_model_scale
            ) - _compute_modularity(nodes, null_model_scale)
            if gain > 0:
                mapping = disable_broadcast(
                    assignments.select(col("node").alias("former"), "community")
                )
                membership = membership.toDF("node", "former").join(mapping, "former")
                membership = workspace.materialize(membership.drop("former"))
                edges, nodes, move_fraction = (
                    merged_edges,
                    merged_nodes,
                    min(1.0, 2 * move_fraction),
                )
            elif merged_nodes.n_rows < nodes.n_rows:
                move_fraction /= 2


def _init_singleton_communities(
    edges: DataFrame, workspace: Workspace
) -> MaterializedTable:
    """Assign each node to its own community and compute its ``strength`` (weighted degree)."""
    weight = col("weight")
    strength = col("strength")
    nodes = edges.groupBy(col("src").alias("node")).agg(
        F.sum(weight).alias("strength"),
        F.sum(when(col("src") == col("dst"), weight).otherwise(0)).alias("inside"),
    )
    return workspace.save(
        nodes.withColumn("community", col("node")),
        weight=F.sum(strength),
        inside=F.sum("inside"),
        squares=F.sum(strength.cast("decimal(18,0)") * strength.cast("decimal(18,0)")),
    )


def _compute_modularity(nodes: MaterializedTable, null_model_scale: float) -> Fraction:
    """Compute modularity as an exact fraction, so small gains on large graphs are not lost to rounding."""
    internal_weight, sum_squares, total_weight = (
        int(nodes.figures[name]) for name in ("inside", "squares", "weight")
    )
    return (internal_weight - Fraction(null_model_scale) * sum_squares) / total_weight


def _move_nodes(
    edges: DataFrame,
    nodes: DataFrame,
    null_model_scale: float,
    move_fraction: float,
    sweep: int,
) -> DataFrame:
    """Move about ``move_fraction`` of the nodes to their best community, if it has a higher priority.

    Community priorities are pseudorandom, and the next sweep reverses their order. They also break
    ties and prevent neighbours from swapping communities or all shifting in lockstep. ``is_restless``
    flags nodes that would gain by moving, whether or not they were allowed to move.
    """
    candidate = col("option")
    current = col("community")
    strength = col("strength")

    def hash_priority(community: Column) -> Column:
        return xxhash64(community, lit(sweep // 2)).bitwiseXOR(-(sweep % 2))

    neighbours = edges.where(col("src") != col("dst")).join(
        disable_broadcast(
            nodes.select(col("node").alias("dst"), current.alias("option"))
        ),
        "dst",
    )
    candidate_dfs = [
        neighbours.select(col("src").alias("node"), candidate, "weight"),
        nodes.select("node", current.alias("option"), lit(0).alias("weight")),
    ]
    community_strengths = nodes.groupBy(current).agg(
        skew_join_key("community").alias("option"), F.sum(strength).alias("size")
    )
    own_strength = when(candidate == current, strength).otherwise(0)
    # Add an epsilon in favour of the current community so rounding never turns a tie into a gain.
    gain = (
        col("weight")
        - strength * null_model_scale * (col("size") - own_strength)
        + 1e-12 * own_strength
    )
    best = col("best")
    is_sampled = pmod(xxhash64(lit(sweep), "node"), lit(1 << 32)) < move_fraction * (
        1 << 32
    )
    new_community = when(
        is_sampled & (hash_priority(best) > hash_priority(current)), best
    ).otherwise(current)
    return (
        union_by_name(candidate_dfs)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
        .join(disable_broadcast(community_strengths.select("option", "size")), "option")
        .join(disable_broadcast(nodes), "node")
        .groupBy(struct_grouping_key("node", "strength", "community"))
        .agg(
            F.max(struct(gain, hash_priority(candidate), candidate)).option.alias(
                "best"
            )
        )
        .select("group.*", best)
        .withColumns({"community": new_community, "is_restless": best != current})
        .drop("best")
    )
