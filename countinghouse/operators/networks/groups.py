"""Connected components, centrality and community detection on the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from countinghouse.functions.money import safe_divide, total
from countinghouse.parameters import Number, parse_decimal
from countinghouse.plans.graphs.communities import modularity_communities
from countinghouse.plans.graphs.components import connected_components
from countinghouse.plans.graphs.edges import symmetrize_edges, join_node_attribute
from countinghouse.plans.graphs.pagerank import page_rank
from countinghouse.plans.graphs.strong import strong_components
from countinghouse.plans.ledger import get_transfer_edges, select_transfers
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace, materialize


def transfer_networks(bank: Bank, min_amount: Number = 200) -> DataFrame:
    """Group accounts into connected components over transfers of at least ``min_amount``."""
    membership = connected_components(get_transfer_edges(bank.transactions, min_amount))
    sizes = materialize(
        membership.groupBy("component").agg(count("*").alias("n_accounts"))
    )
    return membership.join(sizes, "component").select(
        col("node").alias("account_id"),
        col("component").alias("network_id"),
        "n_accounts",
    )


def circular_flow_groups(bank: Bank, min_amount: Number = 200) -> DataFrame:
    """Find rings (strongly connected components) over transfers of at least ``min_amount``."""
    large_transfers = select_transfers(bank.transactions, "amount").where(
        col("amount") >= parse_decimal("min_amount", min_amount)
    )
    membership = strong_components(get_transfer_edges(bank.transactions, min_amount))
    ring_stats = (
        join_node_attribute(large_transfers, membership, "component")
        .where(col("src_component") == col("dst_component"))
        .groupBy(col("src_component").alias("ring_id"))
        .agg(
            count_distinct("src").alias("n_accounts"),
            total("amount").alias("ring_amount"),
        )
    )
    enriched = membership.toDF("account_id", "ring_id").join(
        materialize(ring_stats), "ring_id"
    )
    return enriched.select("account_id", *ring_stats.columns)


def account_centrality(
    bank: Bank, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each account's PageRank, weighting edges by the total amount transferred.

    Scores sum to 1, and each is within the relative ``tolerance`` of its exact value.
    """
    if not (
        0 < parse_decimal("damping", damping) < 1
        and 0 < parse_decimal("tolerance", tolerance) < 1
    ):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    transfers = select_transfers(bank.transactions, "amount").where(col("amount") > 0)
    edges = transfers.groupBy("src", "dst").agg(total("amount").alias("weight"))
    return page_rank(edges, float(damping), float(tolerance)).toDF(
        "account_id", "score"
    )


def transfer_communities(bank: Bank, resolution: float = 1.0) -> DataFrame:
    """Detect communities of accounts that mostly transfer to each other.

    Returns one row per account that sends or receives a transfer. ``community_id`` is the smallest
    account ID in the community, and ``internal_share`` is the fraction of its accounts' incoming and
    outgoing transfers that stay within it. A higher ``resolution`` gives smaller communities.
    """
    edge_counts = (
        select_transfers(bank.transactions)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    grouped_edges = symmetrize_edges(edge_counts).groupBy("src", "dst")
    resolution = float(parse_decimal("resolution", resolution))
    internal_weight = when(
        col("src_community") == col("dst_community"), col("weight")
    ).otherwise(0)
    with Workspace() as workspace:
        edges = workspace.materialize(
            grouped_edges.agg(F.sum("weight").alias("weight"))
        )
        membership = materialize(modularity_communities(edges, resolution, workspace))
        community_stats = materialize(
            join_node_attribute(edges, membership, "community")
            .groupBy(col("src_community").alias("community_id"))
            .agg(
                count_distinct("src").alias("n_accounts"),
                safe_divide(F.sum(internal_weight), F.sum("weight")).alias(
                    "internal_share"
                ),
            )
        )
    enriched = membership.toDF("account_id", "community_id").join(
        community_stats, "community_id"
    )
    return enriched.select("account_id", *community_stats.columns)
