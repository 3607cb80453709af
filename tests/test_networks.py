"""Tests for graph algorithms against brute-force results on worst-case topologies."""

from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pytest

from countinghouse import Bank
from countinghouse.operators.networks import cycles, groups, tracing
from countinghouse.plans.forwarding import ForwardingMatcher
from countinghouse.plans.graphs import kernels
from countinghouse.plans.graphs.components import connected_components
from countinghouse.plans.graphs.strong import strong_components
from countinghouse.session import GROUP_ROWS_SETTING
from countinghouse.sources import scratch
from countinghouse.sql import load_reference_sql
from tests.support import (
    assert_matches_sql,
    at,
    run_duckdb,
    collect_sorted_rows,
    transfer,
)

# A job fails if it broadcasts a table that is larger than this.
BROADCAST_LIMIT_SETTING = "spark.sql.maxBroadcastTableSize"


def find_reachable_nodes(edges, start):
    visited, stack = {start}, [start]
    while stack:
        node = stack.pop()
        unvisited = {dst for src, dst in edges if src == node} - visited
        visited |= unvisited
        stack += unvisited
    return visited


def compute_modularity(edges, rows):
    community = {row.account_id: row.community_id for row in rows}
    internal_fraction = sum(
        community[src] == community[dst] for src, dst in edges
    ) / len(edges)
    degree_sums = Counter(community[node] for edge in edges for node in edge)
    return internal_fraction - sum(
        (n / (2 * len(edges))) ** 2 for n in degree_sums.values()
    )


def test_connected_components_merge_long_chain_across_batches(
    spark, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    monkeypatch.setattr(kernels, "EDGES_PER_PIECE", 16)
    chain = Random(0).sample(range(-60, 60), 120)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    components_df = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    expected = {
        **dict.fromkeys(chain, -60),
        **dict.fromkeys([999, *range(500, 600)], 500),
    }
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.parametrize("direction", [sorted, list])
def test_strong_components_match_mutual_reachability(spark, direction):
    rng = Random(4)
    edges = {tuple(direction(rng.sample(range(40), 2))) for _ in range(45)}
    for start in range(0, 36, 6):
        edges |= {(start, start + 1), (start + 1, start + 2), (start + 2, start)}
    reachable = {node: find_reachable_nodes(edges, node) for node in range(40)}
    sccs = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    components_df = strong_components(
        spark.createDataFrame(sorted(edges), "src long, dst long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, min(scc)) for node, scc in sccs.items() if len(scc) > 1
    ]


@pytest.mark.parametrize(
    "data, group_rows", [("sample_dir", 50_000), ("awkward_dir", 5)]
)
def test_centrality_is_within_one_percent_of_exact_pagerank(
    spark, request, setting, data, group_rows
):
    setting(GROUP_ROWS_SETTING, str(group_rows))
    folder = request.getfixturevalue(data)
    transfers_sql = f"SELECT account_id, counterparty_id, amount FROM ({load_reference_sql('transfers')})"
    edges = run_duckdb(folder, f"{transfers_sql} WHERE amount > 0").fetchall()
    index = {
        node: i
        for i, node in enumerate(sorted({n for edge in edges for n in edge[:2]}))
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, amount in edges:
        weights[index[dst], index[src]] += float(amount)
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))

    scores = dict(groups.account_centrality(Bank(spark, folder)).collect())
    assert scores == pytest.approx(dict(zip(index, exact)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_planted_communities_are_found_despite_a_hub(bank_of):
    members = Random(5).sample(range(1, 100), 36)
    cliques = [members[start : start + 6] for start in range(0, 36, 6)]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    edges += [(500, member) for member in members]
    bank = bank_of(
        bank_transactions=[transfer(i, *edge) for i, edge in enumerate(edges)]
    )
    rows = {row.account_id: row for row in groups.transfer_communities(bank).collect()}
    for clique in cliques:
        assert {rows[member].community_id for member in clique} == {min(clique)}
    without_hub = [
        row for row in rows.values() if row.community_id != rows[500].community_id
    ]
    assert {(row.n_accounts, row.internal_share) for row in without_hub} == {
        (6, 10 / 11)
    }


def test_communities_of_the_sample_bank_have_high_modularity(spark, sample_dir):
    edges = run_duckdb(
        sample_dir,
        f"SELECT account_id, counterparty_id FROM ({load_reference_sql('transfers')})",
    )
    edges = edges.fetchall()
    rows = groups.transfer_communities(Bank(spark, sample_dir)).collect()
    assert sorted(row.account_id for row in rows) == sorted(
        {node for edge in edges for node in edge}
    )
    assert compute_modularity(edges, rows) > 0.65


def test_communities_merge_on_rings_with_consecutive_ids(bank_of):
    edges = [
        (start + n, start + (n + 1) % 400)
        for start in range(0, 2_000, 400)
        for n in range(400)
    ]
    bank = bank_of(
        bank_transactions=[transfer(i, *edge) for i, edge in enumerate(edges)]
    )
    rows = groups.transfer_communities(bank).collect()
    assert (
        compute_modularity(edges, rows) > 0.9
        and min(row.n_accounts for row in rows) > 1
    )


def test_communities_are_found_without_broadcasting_the_graph(bank_of, setting):
    edges = [*permutations((1, 2, 3), 2), *permutations((4, 5, 6), 2), (3, 4)]
    bank = bank_of(
        bank_transactions=[transfer(i, *edge) for i, edge in enumerate(edges)]
    )
    setting(BROADCAST_LIMIT_SETTING, "1b")
    communities_df = groups.transfer_communities(bank)
    # The final community statistics are joined only once, so Spark may broadcast them.
    setting(BROADCAST_LIMIT_SETTING, "8g")
    assert collect_sorted_rows(communities_df) == [
        (n, 1 if n < 4 else 4, 3, 12 / 13) for n in range(1, 7)
    ]


def test_components_are_found_without_broadcasting_the_graph(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "1b")
    chain_df = spark.range(0, 20, numPartitions=4).selectExpr(
        "id AS src", "id + 1 AS dst"
    )
    assert collect_sorted_rows(connected_components(chain_df)) == [
        (node, 0) for node in range(21)
    ]


def test_tracing_selects_origin_by_fewest_hops_then_lowest_id(bank_of):
    ledger = [
        transfer(1, 10, 11, at(hours=0)),
        transfer(2, 11, 12, at(hours=1)),
        transfer(8, 20, 12, at(hours=1)),
        transfer(7, 21, 12, at(hours=2)),
        transfer(3, 12, 13, at(hours=3), 450),
        transfer(4, 12, 13, at(hours=3), 449.99),
    ]
    bank = bank_of(
        bank_transactions=ledger, fraud_reviews=[(i, at(), True) for i in (1, 7, 8)]
    )
    traced_df = tracing.trace_fraud_funds(bank).where("hops > 0")
    assert collect_sorted_rows(traced_df.select("txn_id", "hops", "origin_txn_id")) == [
        (2, 1, 1),
        (3, 1, 7),
    ]


def test_tracing_high_fan_in_accounts_matches_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("countinghouse.plans.forwarding.FEW_INFLOWS", 0)
    traced_df = tracing.trace_fraud_funds(Bank(spark, awkward_dir))
    assert_matches_sql(traced_df, awkward_dir, "trace_fraud_funds")
    assert not traced_df.where("hops > 0").isEmpty()


def test_each_hop_reads_only_days_in_its_time_window(bank_of, monkeypatch):
    chain = [transfer(n, n, n + 1, at(days=50, hours=20 * n)) for n in range(3)]
    daily_transfers = [
        transfer(1_000 + day, 70, 71, at(days=day)) for day in range(40, 65)
    ]
    original_pass_on_marks = ForwardingMatcher.pass_on_marks
    file_counts = []

    def spy_pass_on_marks(matcher, inflows, outflows, n_inflows):
        file_counts.append(outflows.selectExpr("input_file_name()").distinct().count())
        return original_pass_on_marks(matcher, inflows, outflows, n_inflows)

    monkeypatch.setattr(ForwardingMatcher, "pass_on_marks", spy_pass_on_marks)
    bank = bank_of(
        bank_transactions=chain + daily_transfers, fraud_reviews=[(0, at(), True)]
    )
    assert collect_sorted_rows(tracing.trace_fraud_funds(bank).select("hops")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert file_counts == [2, 2, 2]


@pytest.mark.parametrize(
    "size, steps",
    [pytest.param(100_000, "1", id="ring"), pytest.param(5_000, "1, 2", id="ladder")],
)
def test_strong_components_converge_in_bounded_passes_on_long_cycles(
    spark, monkeypatch, size, steps
):
    original_scratch_folder = scratch.scratch_folder
    passes = []
    monkeypatch.setattr(
        scratch,
        "scratch_folder",
        lambda *args: passes.append(1) or original_scratch_folder(*args),
    )
    hops_df = spark.range(size).selectExpr(
        "id AS src", f"explode(array({steps})) AS step"
    )
    ring_df = hops_df.selectExpr("src", f"(src + step) % {size} AS dst")
    tail_df = spark.range(-500, 0).selectExpr("id AS src", "id + 1 AS dst")
    assert strong_components(ring_df.union(tail_df)).groupBy(
        "component"
    ).count().collect() == [(0, size)]
    assert len(passes) < 80


def test_high_volume_triangle_avoids_join_explosion(spark):
    def make_leg(leg_id, day, n_rows):
        return spark.range(n_rows).selectExpr(
            f"id + {leg_id * 10**6} AS txn_id",
            f"{leg_id % 3} AS account_id",
            f"TIMESTAMP_NTZ'2024-01-01' + make_dt_interval({day}, 0, 0, id) AS ts",
            *(
                "'transfer' AS txn_type",
                "'posted' AS status",
                "1 AS amount",
                "NULL AS memo",
            ),
            f"{(leg_id + 1) % 3} AS counterparty_id",
            "ts AS booked_at",
        )

    # Only this third-leg transfer closes a cycle: it is within a week of just the latest first leg.
    closing_df = make_leg(5, 7, 50_000).where("txn_id % 1000000 = 49999")
    ledger_df = (
        make_leg(0, 0, 50_000)
        .union(make_leg(1, 1, 50_000))
        .union(make_leg(2, 12, 50_000))
        .union(closing_df)
    )
    cycles_df = cycles.transfer_cycles(Bank(spark, {"bank_transactions": ledger_df}))
    counts_df = cycles_df.groupBy("first_txn_id", "third_txn_id").count()
    assert counts_df.collect() == [(49_999, 5_049_999, 50_000)]


def test_cycles_among_high_volume_accounts_match_brute_force(bank_of, tiny_groups):
    rng = Random(6)
    legs = [(n, *rng.sample(range(4), 2), 12 * rng.randrange(60)) for n in range(90)]
    expected = [
        (a[0], b[0], c[0], a[1], at(hours=a[3]), at(hours=c[3]))
        for a, b, c in product(legs, repeat=3)
        if (a[2], b[2], c[2]) == (b[1], c[1], a[1]) and a[3] < b[3] < c[3] <= a[3] + 168
    ]
    bank = bank_of(
        bank_transactions=[transfer(*leg[:3], at(hours=leg[3])) for leg in legs]
    )
    assert collect_sorted_rows(cycles.transfer_cycles(bank)) == expected
