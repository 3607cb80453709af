"""Tests for fraud rule boundary conditions, rule configuration and incremental updates."""

from datetime import datetime

import pytest

from countinghouse import Bank, Store
from countinghouse.operators.fraud.incremental import (
    FLAGS,
    LATEST_CHANGES,
    update_fraud_flags,
)
from countinghouse.operators.fraud.screening import fraud_patterns
from tests.support import (
    TICK,
    assert_matches_sql,
    at,
    collect_sorted_rows,
    stop_before_commit,
    transfer,
    txn,
)


@pytest.fixture
def flagged(bank_of):
    def get_flagged_ids(rule, ledger, **settings):
        flags_df = fraud_patterns(bank_of(bank_transactions=ledger), {rule: settings})
        return sorted(row.txn_id for row in flags_df.collect())

    return get_flagged_ids


def test_large_transactions(flagged):
    ledger = [
        txn(1, at(), 200, kind=None),
        txn(1, at(), 200, kind=None),
        txn(2, at(), 199.99),
        txn(3, at(), 900, status="declined"),
        txn(4, at(), None),
    ]
    assert flagged("large_transactions", ledger) == [1]
    assert flagged("large_transactions", ledger, min_amount=199.99) == [1, 2]


def test_high_velocity_window_includes_boundary_and_timestamp_ties(flagged):
    ledger = [
        txn(1, at()),
        txn(2, at(minutes=30), status="declined"),
        txn(3, at(hours=1)),
        txn(4, at(minutes=90) + TICK),
        *(txn(i, at(hours=9)) for i in (5, 6, 7)),
    ]
    assert flagged("high_velocity", ledger) == [3, 5, 6, 7]
    assert flagged("high_velocity", ledger, hours=0.5, min_count=2) == [2, 3, 5, 6, 7]
    assert flagged("high_velocity", ledger, min_count=1) == [1, 2, 3, 4, 5, 6, 7]


def test_repeat_payments_compares_only_the_previous_debit(flagged):
    amounts = [20, 25, 30.01, None, 30.01, 30.01]
    ledger = [
        txn(i, at(hours=72 * i), amount, to=9) for i, amount in enumerate(amounts)
    ]
    ledger.append(txn(6, at(hours=72 * 6) + TICK, 30.01, to=9))
    assert flagged("repeat_payments", ledger) == [1, 5]
    assert flagged("repeat_payments", ledger, tolerance=0) == [5]


def test_structuring_requires_two_transactions_in_amount_range(flagged):
    ledger = [
        txn(1, at(), 80, "deposit"),
        txn(2, at(hours=1), 100, "deposit"),
        txn(3, at(hours=2), 90, "purchase"),
        txn(4, at(hours=24), 99.99, "withdrawal"),
        txn(5, at(hours=48) + TICK, 90, "deposit"),
    ]
    assert flagged("structuring", ledger) == [4]


def test_pass_through_requires_a_strictly_earlier_deposit(flagged):
    ledger = [
        txn(1, at(hours=3), 80, "deposit"),
        txn(2, at(hours=3), 80),
        txn(3, at(hours=3) + TICK, 72),
        txn(4, at(hours=4), 71.99),
        txn(5, at(hours=4), 80.01),
        txn(6, at(hours=27), 80),
        txn(7, at(hours=27) + TICK, 80),
    ]
    assert flagged("pass_through", ledger) == [3, 6]


def test_declines_then_success_skips_other_statuses(flagged):
    statuses = ["declined", "declined", "pending", "posted", "declined", "posted"]
    ledger = [
        txn(i, at(hours=8 * i), status=status) for i, status in enumerate(statuses)
    ]
    assert flagged("declines_then_success", ledger) == [3]
    assert flagged("declines_then_success", ledger, hours=23) == []
    assert flagged("declines_then_success", ledger, declines=1) == [3, 5]


def test_dormant_reactivation_ignores_declines_and_the_first_row(flagged):
    ledger = [
        txn(1, at(), 500),
        txn(2, at(hours=47), 500, status="declined"),
        txn(3, at(hours=48), 100),
        txn(4, at(hours=48), 100),
        txn(5, at(hours=96) - TICK, 100),
    ]
    assert flagged("dormant_reactivation", ledger) == [3]


def test_off_hours_window_can_span_midnight(flagged):
    timestamps = [
        at(),
        at(hours=5) - TICK,
        at(hours=5),
        at(hours=22),
        datetime(2024, 3, 10, 2, 30),
    ]
    ledger = [txn(i, ts, 100) for i, ts in enumerate(timestamps)]
    assert flagged("off_hours", ledger) == [0, 1, 4]
    assert flagged("off_hours", ledger, start=22, end=3) == [0, 3, 4]


def test_new_counterparty_checks_only_the_first_transfer(flagged):
    ledger = [
        transfer(2, 1, 7, amount=5),
        transfer(3, 1, 7),
        transfer(5, 1, 8),
        transfer(4, 1, 8),
    ]
    assert flagged("new_counterparty", ledger) == [4]


def test_round_trips_flag_the_return_leg(flagged):
    ledger = [
        transfer(1, 1, 2, at()),
        transfer(2, 2, 1, at()),
        transfer(3, 2, 1, at(hours=168)),
        transfer(4, 2, 1, at(hours=168) + TICK),
        transfer(5, 1, 2, at(hours=168) + TICK),
        transfer(6, 3, 3, at()),
        transfer(7, 3, 3, at(hours=1)),
    ]
    assert flagged("round_trip_transfers", ledger) == [3, 5]


@pytest.mark.parametrize(
    "rules",
    [
        [],
        ["no_such_rule"],
        {"high_velocity": {"minutes": 5}},
        {"high_velocity": {"hours": 0}},
        {"high_velocity": {"min_count": 2.5}},
        {"large_transactions": {"min_amount": "200"}},
        {"large_transactions": {"min_amount": float("nan")}},
        {"structuring": {"low": 100, "limit": 100}},
        {"pass_through": {"min_ratio": 1.1}},
        {"off_hours": {"start": 25}},
        {"repeat_payments": {"tolerance": -1}},
    ],
)
def test_invalid_rule_config_is_rejected(bank_of, rules):
    with pytest.raises(ValueError):
        fraud_patterns(bank_of(), rules)


def test_late_arriving_row_retracts_a_flag(bank_of, tmp_path):
    late_txn = txn(3, at(days=2), 5, booked_at=at(days=60))
    bank = bank_of(
        bank_transactions=[txn(1, at(), 5), txn(2, at(days=3, hours=9), 150), late_txn]
    )
    rules = ["dormant_reactivation"]
    assert (
        update_fraud_flags(bank, tmp_path, at(days=30), rules).read(FLAGS).count() == 1
    )
    store = update_fraud_flags(bank, tmp_path, rules=rules)
    assert collect_sorted_rows(
        store.read(LATEST_CHANGES).select("txn_id", "outcome")
    ) == [(2, "withdrawn")]
    assert store.read(FLAGS).count() == 0
    with pytest.raises(ValueError, match="other rules"):
        update_fraud_flags(bank, tmp_path)


def test_incremental_flags_match_full_recompute(spark, awkward_dir, tmp_path):
    bank = Bank(spark, awkward_dir)
    update_fraud_flags(bank, tmp_path, datetime(2024, 3, 9))
    update_fraud_flags(bank, tmp_path, datetime(2024, 6, 2))
    with stop_before_commit():
        update_fraud_flags(bank, tmp_path)
    for _ in range(2):
        update_fraud_flags(bank, tmp_path)
    assert_matches_sql(
        Store(spark, tmp_path).read(FLAGS), awkward_dir, "fraud_patterns"
    )
