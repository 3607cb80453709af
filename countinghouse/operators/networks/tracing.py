"""Trace confirmed fraud through the transfer graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from countinghouse.functions.clock import truncate_to_day
from countinghouse.parameters import Number
from countinghouse.plans.forwarding import ForwardingMatcher
from countinghouse.plans.graphs.edges import symmetrize_edges
from countinghouse.plans.graphs.search import multi_source_bfs
from countinghouse.plans.ledger import (
    get_confirmed_fraud,
    get_transfer_edges,
    select_transfers,
)
from countinghouse.sources.bank import Bank
from countinghouse.sources.days import DateRanges
from countinghouse.sources.scratch import MaterializedTable, read_union, save


def hops_from_fraud(bank: Bank, min_amount: Number = 100) -> DataFrame:
    """Compute each account's hop count from confirmed fraud over transfers of at least ``min_amount``."""
    edges = save(symmetrize_edges(get_transfer_edges(bank.transactions, min_amount)))

    def get_neighbours(frontier: MaterializedTable) -> DataFrame:
        frontier_edges = edges.rows.join(frontier.rows, col("src") == col("account_id"))
        return frontier_edges.select(col("dst").alias("account_id"), "origin", "hops")

    sources = get_confirmed_fraud(bank).select(
        "account_id", col("account_id").alias("origin")
    )
    # The graph is undirected, so only the last two BFS levels can contain already visited neighbours.
    reachable = multi_source_bfs(
        sources, get_neighbours, lambda levels: read_union(levels[-2:])
    )
    edges.discard()
    return reachable.select(
        "account_id", "hops", col("origin").alias("source_account_id")
    )


def trace_fraud_funds(
    bank: Bank, hours: Number = 24, min_ratio: Number = 0.9
) -> DataFrame:
    """Return fraudulent transfers and all transfers that forward their funds, at any depth.

    A transfer forwards one that its sender received in the preceding ``hours`` if its amount is
    between ``min_ratio`` and 1 times the amount received. Transfers are partitioned by date, and
    each hop reads only the partitions reachable from the previous hop.
    """
    matcher = ForwardingMatcher.within(hours, min_ratio)
    transfers = select_transfers(bank.transactions, "ts", "amount").where(
        col("amount") > 0
    )
    transfers = matcher.in_grid(transfers.withColumnRenamed("src", "account_id"))
    outflows = save(
        transfers.withColumn("on_date", truncate_to_day("ts")).hint(
            "rebalance", "on_date"
        ),
        "on_date",
    )
    inflow_columns = {"account_id": col("dst"), "mark": struct("origin", "hops")}

    def get_reachable_dates(frontier: MaterializedTable) -> DateRanges:
        return DateRanges.covering(frontier.figures["days"]).widened(after=matcher.span)

    def expand_frontier(frontier: MaterializedTable) -> DataFrame:
        inflows = frontier.rows.withColumns(inflow_columns)
        candidates = outflows.rows.where(get_reachable_dates(frontier).hold("on_date"))
        return matcher.pass_on_marks(inflows, candidates, frontier.n_rows).select(
            "*", "mark.*"
        )

    def get_visited_in_range(levels: Sequence[MaterializedTable]) -> DataFrame:
        dates = get_reachable_dates(levels[-1])
        overlapping = [
            level
            for level in levels
            if any(day in dates for day in level.figures["days"])
        ]
        return read_union(overlapping).where(dates.hold("on_date"))

    sources = outflows.rows.join(
        bank.fraud_reviews.where("is_fraud"), "txn_id", "left_semi"
    )
    sources = sources.withColumn("origin", col("txn_id"))
    traced = multi_source_bfs(
        sources, expand_frontier, get_visited_in_range, days=collect_set("on_date")
    )
    outflows.discard()
    return traced.select(
        "txn_id",
        "account_id",
        col("dst").alias("counterparty_id"),
        "ts",
        "amount",
        "hops",
        col("origin").alias("origin_txn_id"),
    )
