"""Strongly connected components (SCCs), using one distributed algorithm for all graph sizes.

The graph is reduced until no edges remain. Nodes that cannot be on a cycle are trimmed, and chains
are contracted to single nodes. When that removes too few edges, forward-backward reachability
resolves some components and partitions the rest. Contraction and reachability record *merge edges*
between nodes that are either in the same SCC or both on no cycle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from countinghouse.functions.frames import skew_join_key, union_by_name
from countinghouse.plans.graphs.components import connected_components
from countinghouse.plans.graphs.edges import join_node_attribute
from countinghouse.sources.scratch import MaterializedTable, Workspace, read_union

# A cheaper step is repeated as long as it leaves at most this fraction of the edges.
_SHRINK_RATIO_THRESHOLD = 0.75
_IS_CHAINED = "src_degree = 2 AND dst_degree = 2"


def strong_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Return ``node, component`` for SCCs of two or more nodes, labelled by minimum node ID.

    The result is valid for the lifetime of ``workspace``, or of the application if none is given.
    """
    with Workspace() as scc_workspace:
        graph = scc_workspace.save(
            edges.select("src", "dst").where("src != dst").distinct()
        )
        merge_tables: list[MaterializedTable] = []
        for seed in count():
            target_edge_count = _SHRINK_RATIO_THRESHOLD * graph.n_rows
            graph = _trim(graph, scc_workspace)
            if graph.n_rows > target_edge_count or not merge_tables:
                graph = _contract_chains(graph, merge_tables, scc_workspace)
            if graph.n_rows > target_edge_count:
                graph = _split_by_reachability(graph, seed, merge_tables, scc_workspace)
            if not graph.n_rows:
                break
        merge_edges = read_union(merge_tables)
        members = connected_components(merge_edges, scc_workspace)
        cyclic_nodes = members.join(
            merge_edges.where("on_cycle"), col("node") == col("src"), "semi"
        )
        cyclic_components = scc_workspace.materialize(
            cyclic_nodes.select("component").distinct()
        )
        scc_members = members.join(cyclic_components, "component").select(
            "node", "component"
        )
        return (workspace or Workspace()).materialize(scc_members)


def _trim(graph: MaterializedTable, workspace: Workspace) -> MaterializedTable:
    """Drop nodes with no incoming or no outgoing edges.

    An edge is flagged ``is_chained`` if both endpoints had in-degree and out-degree 1.
    """
    endpoints = graph.rows.select(explode(create_map("src", lit(1), "dst", lit(0))))
    degrees = endpoints.groupBy("key").agg(
        skew_join_key("key").alias("node"),
        F.count("*").alias("degree"),
        F.sum("value").alias("n_out"),
    )
    internal_edges = join_node_attribute(
        graph.rows, degrees.where("n_out BETWEEN 1 AND degree - 1"), "degree"
    )
    is_chained = (col("src_degree") == 2) & (col("dst_degree") == 2)
    trimmed = workspace.save(
        internal_edges.select("src", "dst", is_chained.alias("is_chained"))
    )
    graph.discard()
    return trimmed


def _contract_chains(
    graph: MaterializedTable,
    merge_tables: list[MaterializedTable],
    workspace: Workspace,
) -> MaterializedTable:
    """Contract each run of chained edges into a single node."""
    chain_edges = graph.rows.where("is_chained")
    edges = graph.rows.where("NOT is_chained")
    with Workspace() as temp_workspace:
        chains = connected_components(chain_edges, temp_workspace)
        merge_tables.append(workspace.save(_map_nodes_to_chains(chains, chain_edges)))
        for endpoint in ("src", "dst"):
            labelled_edges = edges.join(
                chains.toDF(endpoint, "chain"), endpoint, "left"
            )
            edges = labelled_edges.withColumn(
                endpoint, coalesce("chain", endpoint)
            ).select("src", "dst")
        contracted = workspace.save(edges)
    graph.discard()
    return contracted


def _map_nodes_to_chains(chains: DataFrame, chain_edges: DataFrame) -> DataFrame:
    """Return a merge edge from each node to its chain. A chain with no terminal node is a cycle."""
    terminal_nodes = chains.join(chain_edges, col("node") == col("src"), "left_anti")
    with_terminal = chains.join(
        terminal_nodes.withColumnRenamed("node", "last"), "component", "left"
    )
    return with_terminal.select("node", "component", isnull("last")).toDF(
        "src", "dst", "on_cycle"
    )


def _split_by_reachability(
    graph: MaterializedTable,
    seed: int,
    merge_tables: list[MaterializedTable],
    workspace: Workspace,
) -> MaterializedTable:
    """Resolve some SCCs and return the edges that can still belong to the remaining ones.

    Nodes are ranked randomly, then labelled with their minimum-rank ancestor and minimum-rank
    descendant. Nodes in the same SCC share both labels; when the two labels are the same node,
    that node identifies the whole component.
    """
    is_forward = col("onward")
    min_rank = col("first")
    reach_labels = struct(
        F.max(when(is_forward, min_rank.node)).alias("source"),
        F.max(when(~is_forward, min_rank.node)).alias("target"),
    )
    is_resolved = col("reach.source") == col("reach.target")
    with Workspace() as temp_workspace:
        labels = _propagate_ranks(graph.rows, seed, temp_workspace)
        reachability = temp_workspace.materialize(
            labels.groupBy("node").agg(reach_labels.alias("reach"))
        )
        resolved_nodes = reachability.where(is_resolved).select(
            "node", "reach.source", lit(True)
        )
        merge_tables.append(
            workspace.save(
                resolved_nodes.toDF("src", "dst", "on_cycle").where("src != dst")
            )
        )
        unresolved_edges = join_node_attribute(
            graph.rows, reachability.where(~is_resolved), "reach"
        )
        remaining = workspace.save(
            unresolved_edges.where("src_reach = dst_reach").select("src", "dst")
        )
    graph.discard()
    return remaining


def _propagate_ranks(edges: DataFrame, seed: int, workspace: Workspace) -> DataFrame:
    """Return the minimum rank (``first``) reaching each ``node`` in each direction (``onward``).

    A node receives labels from its neighbours and also from the node whose rank it currently holds
    (pointer jumping). A lower rank therefore spreads across a whole path segment at once, and long
    paths converge in few iterations.
    """
    src = col("src")
    dst = col("dst")
    min_rank = col("first")
    arcs = union_by_name(
        edges.select(
            lit(is_forward).alias("onward"), tail.alias("node"), head.alias("next")
        )
        for is_forward, tail, head in ((True, src, dst), (False, dst, src))
    )
    # A node without edges in both directions cannot be on a cycle, so propagation can skip it.
    nodes = arcs.groupBy("node").agg(collect_set("onward").alias("ways"))
    internal_nodes = nodes.where(size("ways") == 2)
    rank = struct(xxhash64("node", lit(seed)).alias("rank"), "node")
    labels = internal_nodes.select(
        "node",
        explode("ways").alias("onward"),
        rank.alias("first"),
        lit(True).alias("changed"),
    )
    state = workspace.save(labels, n_changed=F.count("*"))
    while state.figures["n_changed"]:
        shortcuts = state.rows.select("onward", min_rank.node, "node").toDF(
            *arcs.columns
        )
        all_arcs = union_by_name([arcs, shortcuts.withColumn("is_shortcut", lit(True))])
        active_arcs = state.rows.join(all_arcs, ["onward", "node"]).where(
            "changed OR is_shortcut"
        )
        messages = active_arcs.select(
            "onward", col("next").alias("node"), min_rank.alias("offer")
        )
        labels = (
            union_by_name([state.rows, messages])
            .groupBy("onward", "node")
            .agg(F.min(min_rank).alias("first"), F.min("offer").alias("offer"))
            .where(min_rank.isNotNull())
            .withColumns(
                {"first": least(min_rank, "offer"), "changed": col("offer") < min_rank}
            )
            .drop("offer")
        )
        previous_state = state
        state = workspace.save(labels, n_changed=count_if("changed"))
        previous_state.discard()
    return state.rows
