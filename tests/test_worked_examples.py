"""Small test cases with expected results computed by hand, independently of the reference SQL."""

from datetime import date

import pytest

from countinghouse.catalog import QUERIES
from tests.support import (
    TICK,
    at,
    money,
    collect_sorted_rows,
    transfer,
    txn,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables))
    )


def test_loan_status_conflicts(answer):
    # 1,200 over twelve months from January: five instalments of 100 are due by the end of June.
    loan_terms = money(1_200), date(2024, 1, 15), 12
    paid_by_status = {
        "closed": (1_100, 1_200),
        "active": (1_200, 200, 300),
        "delinquent": (500, 499),
    }
    cases = list(
        enumerate(
            (status, total)
            for status, totals in paid_by_status.items()
            for total in totals
        )
    )
    actual = answer(
        "loan_status_conflicts",
        loans=[(n, 9, "auto", status, *loan_terms) for n, (status, _) in cases],
        loan_payments=[(n, date(2024, 6, 30), money(total)) for n, (_, total) in cases],
    )
    assert actual == [
        (0, 9, "closed", "closed_but_owing", 0, 100),
        (2, 9, "active", "open_but_repaid", 0, 0),
        (3, 9, "active", "active_but_behind", 3, 1_000),
        (5, 9, "delinquent", "delinquent_but_current", 0, 700),
    ]


def test_confirmed_fraud_profile(answer):
    night = at(hours=2)
    transactions = [
        txn(1, night, 40),
        txn(1, night, 40),
        txn(2, night, 70, status="declined"),
    ]
    transactions += [
        txn(3, night),
        txn(4, night),
        txn(5, night, status="pending"),
        txn(6, at(hours=9)),
    ]
    reviews = [
        (n, at(), is_fraud)
        for n, is_fraud in enumerate([True, True, False, None, True], 1)
    ]
    assert answer(
        "confirmed_fraud_profile", bank_transactions=transactions, fraud_reviews=reviews
    ) == [
        ("purchase", 2, 4, 3, 2, 40, 3 / 4, 2 / 3),
        ("purchase", 9, 1, 0, 0, 0, 0, None),
    ]


def test_transfer_cycles(answer):
    one_week_later = at(hours=168)
    transactions = [
        transfer(1, 10, 20),
        transfer(2, 20, 30),
        transfer(3, 20, 30, at(hours=1)),
    ]
    transactions += [
        transfer(4, 30, 10, at(hours=1)),
        transfer(5, 30, 10, one_week_later),
    ]
    transactions += [
        transfer(6, 30, 10, one_week_later + TICK),
        transfer(7, 10, 20, at(hours=169)),
    ]
    assert answer("transfer_cycles", bank_transactions=transactions * 2) == [
        (1, 3, 5, 10, at(), one_week_later),
        (3, 5, 7, 20, at(hours=1), at(hours=169)),
        (3, 6, 7, 20, at(hours=1), at(hours=169)),
    ]


def test_hops_from_fraud(answer):
    edges = [(1, 2), (3, 2), (3, 4), (5, 4), (7, 8)]
    transactions = [transfer(n, *edge, amount=100) for n, edge in enumerate(edges)]
    transactions += [
        transfer(9, 5, 6, amount=99.99),
        txn(10, at(), account=9, status="declined"),
    ]
    reviews = [(0, at(), True), (3, at(), True), (4, at(), False), (10, at(), True)]
    actual = answer(
        "hops_from_fraud", bank_transactions=transactions, fraud_reviews=reviews
    )
    assert actual == [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 1, 5), (5, 0, 5), (9, 0, 9)]


def test_rule_precision(answer):
    noon, night = at(hours=12), at(hours=2)
    purchases = [(noon, 200), (night, 200), (noon, 300), (night, 100), (noon, 5)]
    transactions = [
        txn(n, ts, amount, account=n) for n, (ts, amount) in enumerate(purchases)
    ]
    reviews = [(0, at(), False), (3, at(), None), *((n, at(), True) for n in (1, 4, 8))]
    actual = answer(
        "rule_precision", bank_transactions=transactions, fraud_reviews=reviews
    )
    assert [row for row in actual if row[1]] == [
        ("large_transactions", 3, 2, 2, 1, 1 / 2, 1 / 2),
        ("off_hours", 2, 1, 1, 1, 1, 1 / 2),
    ]
    assert [row[1:] for row in actual if not row[1]] == [(0, 0, 0, 0, None, 0)] * 8


def test_threshold_backtest(answer):
    transactions = [
        txn(n, at(hours=hours)) for n, hours in enumerate((0, 1, 6, 24, 24))
    ]
    reviews = [(2, at(), True), (3, at(), False)]
    actual = answer(
        "threshold_backtest", bank_transactions=transactions, fraud_reviews=reviews
    )
    assert len(actual) == 12
    assert [row for row in actual if row[2]] == [
        (1, 2, 3, 1, 0, 1),
        (6, 2, 4, 1, 1, 1),
        (6, 3, 1, 1, 1, 0),
        (24, 2, 4, 1, 1, 1),
        (24, 3, 3, 1, 1, 1),
        (24, 5, 2, 1, 0, 1),
    ]


def test_customer_structuring(answer):
    deposits = [(1, at(), 80), (1, at(hours=1), 90), (2, at(hours=24), 99.99)]
    deposits += [
        (2, at(hours=25) + TICK, 85),
        (2, at(hours=2), 100),
        (3, at(hours=2), 90),
    ]
    transactions = [
        txn(n, ts, amount, "deposit", account)
        for n, (account, ts, amount) in enumerate(deposits)
    ]
    accounts = [(1, 7), (2, 7), (3, 8)]
    actual = answer(
        "customer_structuring", bank_transactions=transactions, accounts=accounts
    )
    assert actual == [(2, 7, 2, at(hours=24), 3, 2, money(269.99))]


def test_loan_roll_rates(answer):
    loans = [(n, 9, "auto", "active", money(200), date(2024, 4, 20), 2) for n in (1, 2)]
    payments = [(1, date(2024, 5, 31), money(100)), (1, date(2024, 6, 1), money(100))]
    assert answer("loan_roll_rates", loans=loans, loan_payments=payments) == [
        (date(2024, 5, 1), "current", "behind_1", 1, 1 / 2),
        (date(2024, 5, 1), "current", "current", 1, 1 / 2),
        (date(2024, 6, 1), "behind_1", "behind_2", 1, 1),
        (date(2024, 6, 1), "current", "repaid", 1, 1),
    ]


def test_overdraft_periods(answer):
    # From 0, the balance goes to -10, -30, 0, -5 and -4.
    postings = [
        (10, "purchase"),
        (20, "purchase"),
        (30, "deposit"),
        (5, "transfer"),
        (1, "deposit"),
    ]
    transactions = [txn(n, at(days=n), *posting) for n, posting in enumerate(postings)]
    assert answer(
        "overdraft_spells", bank_transactions=transactions, accounts=[(1, 1, money(-4))]
    ) == [
        (1, 0, at(), at(days=2), 2, -30),
        (1, 3, at(days=3), None, 2, -5),
    ]


def test_account_history(answer):
    changes = [
        (1, 1, at(days=1), "update", 7, money(10)),
        (2, 1, at(days=2), "update", 7, money(99)),
        (3, 1, at(days=2), "update", 8, money(20)),
        (4, 1, at(days=5), "insert", 8, money(20)),
        (5, 1, at(days=3), "delete"),
        (6, 1, at(days=6), "touch"),
    ]
    assert answer(
        "account_history", accounts=[(1, 7, money(10))], account_changes=changes
    ) == [
        (1, 1, 7, 10, None, at(days=2)),
        (1, 2, 8, 20, at(days=2), at(days=3)),
        (1, 3, 8, 20, at(days=5), None),
    ]
