"""Parameter and edge-case tests for customer, loan and anomaly reports, with hand-computed results."""

from datetime import date

import pytest

from countinghouse.operators.anomalies.detectors import financial_anomalies
from countinghouse.operators.customers import activity, duplicates, statements, wealth
from countinghouse.operators.database.adhoc import run_bank_sql
from countinghouse.operators.loans import distribution, repayment
from tests.support import at, money, collect_sorted_rows, txn


@pytest.fixture
def small_bank(bank_of):
    return bank_of(
        branches=[(1, "Harbor", "East"), (2, "Hill", "West")],
        customers=[
            (1, "A", 1, "retail"),
            (2, "B", 1, "retail"),
            (3, "C", 2),
            (4, "D", 2),
            (5,),
        ],
        accounts=[
            (10, 1, money(700)),
            (11, 1, money(300)),
            (20, 2, money(1000)),
            (30, 3, money(-50)),
            (40, 4, None),
        ],
        loans=[
            (1, 1, "home", "active", money(100), date(2024, 1, 31), 3),
            (2, 2, "home", "closed", money(50), date(2024, 1, 20), 1),
            (3, 3, "auto", "delinquent", money(-0.01)),
        ],
        loan_payments=[
            (1, date(2024, 2, 15), money(33.33)),
            (2, date(2024, 2, 1), money(50.01)),
        ],
        bank_transactions=[
            txn(1, at(days=9), 60, account=30),
            txn(2, at(days=70), 1, account=10),
        ],
    )


def test_top_customers_sums_accounts_breaks_ties_by_id_and_sorts_nulls_last(small_bank):
    top_df = wealth.top_customers_by_balance(small_bank)
    assert collect_sorted_rows(top_df.select("place", "customer_id")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert wealth.top_customers_by_balance(small_bank, n=1).count() == 1


def test_top_customers_per_segment_keeps_ties(small_bank):
    top_df = wealth.top_customers_per_group(small_bank, by="segment", n=1)
    assert collect_sorted_rows(top_df.select("customer_id", "balance_rank")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    with pytest.raises(ValueError):
        wealth.top_customers_per_group(small_bank, by="customer_name")


def test_average_daily_balance_includes_inactive_days_and_months(small_bank):
    monthly_df = statements.average_daily_balance(small_bank).where("account_id = 30")
    assert collect_sorted_rows(monthly_df.drop("account_id")) == [
        (date(2024, 1, 1), (9 * 10 - 22 * 50) / 31, -50, 22),
        (date(2024, 2, 1), -50, -50, 29),
        (date(2024, 3, 1), -50, -50, 31),
    ]


def test_transaction_activity_accepts_single_grain(small_bank):
    quarterly_df = activity.transaction_activity(small_bank, "quarter")
    assert collect_sorted_rows(quarterly_df) == [
        ("quarter", date(2024, 1, 1), "purchase", 2, 2, 61)
    ]


def test_loan_distribution_groups_by_columns_from_joined_tables(small_bank):
    def count_loans(*group_cols):
        return collect_sorted_rows(
            distribution.loan_distribution(small_bank, group_cols).select(
                *group_cols, "n_loans"
            )
        )

    assert count_loans("branch_name", "loan_type") == [
        ("Harbor", "home", 2),
        ("Hill", "auto", 1),
    ]
    assert count_loans("branch_id") == [(1, 2), (2, 1)]
    assert count_loans() == [(3,)]
    with pytest.raises(ValueError, match="unknown column"):
        count_loans("balance")


def test_histogram_buckets_include_lower_bound(small_bank):
    histogram_df = distribution.loan_size_histogram(small_bank, width=50)
    assert collect_sorted_rows(histogram_df.select("bucket_start", "n_loans")) == [
        (-50, 1),
        (50, 1),
        (100, 1),
    ]


def test_sub_cent_shortfall_counts_as_month_in_arrears(small_bank):
    arrears_df = repayment.loan_arrears(small_bank, as_of=date(2024, 3, 31))
    assert collect_sorted_rows(arrears_df) == [
        (1, 1, "active", 2, money(33.33), 2, money(33.34))
    ]


def test_duplicate_customers_compares_long_names_without_truncation(bank_of):
    names = ["x" * 1500 + suffix for suffix in ("ab", "ac", "a", "yz")]
    bank = bank_of(
        customers=[(i, name, 1, None, date(1990, 1, 1)) for i, name in enumerate(names)]
    )
    pairs_df = duplicates.duplicate_customers(bank).select(
        "customer_id", "other_customer_id"
    )
    assert collect_sorted_rows(pairs_df) == [(0, 1), (0, 2), (1, 2)]


@pytest.mark.parametrize("last_amount, n_findings", [(100, 3), (10, 0)])
def test_detects_single_outlier_among_equal_purchases(bank_of, last_amount, n_findings):
    transactions = [
        txn(i, at(days=i), 10 if i < 11 else last_amount) for i in range(12)
    ]
    findings = financial_anomalies(bank_of(bank_transactions=transactions)).collect()
    assert len({row.anomaly for row in findings}) == len(findings) == n_findings
    assert all(
        (row.on_date, row.observed) == (date(2024, 1, 12), 100) for row in findings
    )


def test_detectors_accept_custom_parameters(bank_of):
    bank = bank_of(bank_transactions=[txn(i, at(days=i), i) for i in range(1, 6)])
    detector_config = {
        "zscore_outliers": {"z": 1, "min_count": 5},
        "iqr_outliers": {"by": "account_id", "k": 0.25},
    }
    findings_df = financial_anomalies(bank, detector_config)
    assert collect_sorted_rows(
        findings_df.select("anomaly", "entity_id", "baseline")
    ) == [
        ("iqr_outliers", 1, 1.5),
        ("iqr_outliers", 5, 4.5),
        ("zscore_outliers", 1, 3),
        ("zscore_outliers", 5, 3),
    ]


@pytest.mark.parametrize(
    "choice",
    [
        ["benford"],
        {"overdrafts": {"limit": 5}},
        {"zscore_outliers": {"z": -1}},
        {"iqr_outliers": {"by": "memo"}},
        {"daily_spend_spikes": {"days": 2, "min_days": 3}},
    ],
)
def test_rejects_invalid_detector_config(bank_of, choice):
    with pytest.raises(ValueError):
        financial_anomalies(bank_of(), choice)


def test_sql_parameters_are_bound_as_literals(small_bank):
    query = """SELECT customer_id FROM customers c WHERE EXISTS
               (SELECT 1 FROM loans l WHERE l.customer_id = c.customer_id AND status = :status)"""
    assert collect_sorted_rows(
        run_bank_sql(small_bank, query, {"status": "closed"})
    ) == [(2,)]
    # A synthetic SQL injection payload must be treated as a plain string.
    assert (
        collect_sorted_rows(
            run_bank_sql(small_bank, query, {"status": "x' OR '1' = '1"})
        )
        == []
    )
