"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from countinghouse.catalog import QUERIES
from countinghouse.sql import load_reference_sql
from tests.support import run_duckdb


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_sorted_groups(folder, query_name, key_expr, value_expr):
    """Return the sorted non-null values for each key of a reference query."""
    query = f"SELECT {key_expr}, {value_expr} FROM ({load_reference_sql(query_name)}) WHERE {value_expr} IS NOT NULL"
    groups = defaultdict(list)
    for key, value in run_duckdb(folder, f"{query} ORDER BY 2").fetchall():
        groups[key].append(value)
    return groups


def assert_near_rank(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_outliers_are_exact_given_the_estimated_quartiles(spark, folder):
    amounts = load_sorted_groups(folder, "posted", "txn_type", "amount")
    outliers_by_group = defaultdict(list)
    for row in QUERIES["approx_iqr_outliers"](spark, folder).collect():
        outliers_by_group[row.txn_type, row.q1, row.q3].append(row.amount)
    assert {"deposit", "transfer", "purchase"} <= {
        txn_type for txn_type, *_ in outliers_by_group
    }
    for (txn_type, q1, q3), outliers in outliers_by_group.items():
        assert_near_rank(amounts[txn_type], q1, 0.25)
        assert_near_rank(amounts[txn_type], q3, 0.75)
        margin = (q3 - q1) * Decimal("1.5")
        assert sorted(outliers) == [
            a for a in amounts[txn_type] if not q1 - margin <= a <= q3 + margin
        ]


def test_balance_percentiles(spark, folder):
    totals = load_sorted_groups(folder, "customer_balances", "segment", "total_balance")
    rows = QUERIES["approx_balance_percentiles"](spark, folder).collect()
    assert len(rows) == 6 * len(totals)
    for row in rows:
        assert row.n_customers == len(totals[row.segment])
        assert_near_rank(totals[row.segment], row.balance, row.pct / 100)


def test_active_accounts_cover_every_day(spark, folder):
    accounts = load_sorted_groups(folder, "posted", "ts::DATE", "account_id")
    rows = QUERIES["approx_active_accounts"](spark, folder).collect()
    assert len(rows) == (max(accounts) - min(accounts)).days + 1
    for row in rows:
        for window_days in (1, 7, 30):
            days = [
                row.on_date - timedelta(days=offset) for offset in range(window_days)
            ]
            exact = len({account for day in days for account in accounts.get(day, [])})
            assert abs(row[f"active_{window_days}d"] - exact) <= (
                max(0.05 * exact, 2) if exact else 0
            )


def test_frequent_counterparties(spark, folder):
    payers = load_sorted_groups(folder, "debits", "counterparty_id", "account_id")
    del payers[None]
    n_payments = sum(map(len, payers.values()))
    rows = QUERIES["approx_frequent_counterparties"](spark, folder).collect()
    expected = {
        key: len(ids) for key, ids in payers.items() if len(ids) >= 0.005 * n_payments
    }
    assert {row.counterparty_id: row.n_txns for row in rows} == expected
    for row in rows:
        assert row.n_accounts == pytest.approx(
            len(set(payers[row.counterparty_id])), 0.05, 2
        )
