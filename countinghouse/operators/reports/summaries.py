"""Summary metrics at the bank, branch and customer level.

Each table is aggregated before it is joined. This avoids join fan-out between a customer's loans
and accounts, and prevents skew by reducing even the busiest account to a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from countinghouse.functions.frames import union_by_name
from countinghouse.functions.ledger import is_attempt, is_declined
from countinghouse.functions.money import (
    coalesce_zero,
    safe_divide,
    total,
    total_or_zero,
)
from countinghouse.operators.fraud.base import RowRule
from countinghouse.operators.fraud.screening import configure_rules, apply_rules
from countinghouse.operators.loans.repayment import is_open, loan_exposure
from countinghouse.plans.ledger import select_attempts, select_posted
from countinghouse.schema import MONEY_TOTAL
from countinghouse.sources.bank import Bank


class _AllAttemptsRule(RowRule):
    """Match every attempt so it can be counted in the fraud rule pass, whose sort already deduplicates."""

    name = "every_attempt"

    def condition(self) -> Column:
        return is_attempt()


def kpi_summary(bank: Bank, flags: DataFrame | None = None) -> DataFrame:
    """Return the headline KPIs as one row. Pass precomputed fraud ``flags`` to skip screening."""
    attempts_rule = _AllAttemptsRule()
    if flags is None:
        rule_matches = apply_rules(
            bank.transactions, [*configure_rules(), attempts_rule]
        )
    else:
        attempts = select_attempts(bank.transactions).withColumn(
            "pattern", lit(attempts_rule.name)
        )
        rule_matches = union_by_name([flags, attempts])
    is_attempt_row = col("pattern").eqNullSafe(attempts_rule.name)
    n_rows = count("*")
    metrics = union_by_name(
        [
            bank.customers.agg(n_rows.alias("n_customers")),
            bank.accounts.agg(
                n_rows.alias("n_accounts"), total("balance").alias("total_balance")
            ),
            bank.loans.agg(
                n_rows.alias("n_loans"),
                total("principal").alias("total_principal"),
                safe_divide(_count_delinquent(), count_if(is_open())).alias(
                    "delinquency_rate"
                ),
            ),
            rule_matches.agg(
                count_if(is_attempt_row).alias("n_attempts"),
                count_distinct(when(~is_attempt_row, col("txn_id"))).alias("n_flagged"),
            ),
        ]
    )
    summary = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    flagged_rate = safe_divide("n_flagged", "n_attempts")
    return summary.withColumn("flagged_rate", flagged_rate).drop("n_flagged")


def customer_overview(bank: Bank) -> DataFrame:
    """Return each customer's balances, debt, net position and activity."""
    activity = (
        select_posted(bank.transactions, "account_id", "ts")
        .groupBy("account_id")
        .agg(count("*").alias("n_txns"), F.max("ts").alias("last_ts"))
    )
    holdings = (
        bank.accounts.join(activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_accounts"),
            F.sum("balance").alias("total_balance"),
            F.sum("n_txns").alias("n_txns"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    balance = coalesce_zero("total_balance")
    outstanding = coalesce_zero("outstanding")
    return (
        bank.customers.join(holdings, "customer_id", "left")
        .join(loan_exposure(bank), "customer_id", "left")
        .fillna(0, ["n_accounts", "n_open_loans", "n_txns"])
        .select(
            "customer_id",
            "segment",
            "n_accounts",
            balance.alias("total_balance"),
            "n_open_loans",
            outstanding.alias("outstanding"),
            (balance - outstanding).cast(MONEY_TOTAL).alias("net_position"),
            "n_txns",
            "last_ts",
        )
    )


def branch_scorecard(bank: Bank) -> DataFrame:
    """Return each branch's customer count, deposits, open principal, and delinquency and decline rates."""
    attempt_counts = (
        select_attempts(
            bank.transactions, "account_id", is_declined().alias("declined")
        )
        .groupBy("account_id")
        .agg(count("*").alias("n_attempts"), count_if("declined").alias("n_declined"))
    )
    account_totals = (
        bank.accounts.join(attempt_counts, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            total(greatest("balance", lit(0))).alias("deposits"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_declined").alias("n_declined"),
        )
    )
    loan_totals = (
        bank.loans.where(is_open())
        .groupBy("customer_id")
        .agg(
            total("principal").alias("open_principal"),
            count("*").alias("n_open"),
            _count_delinquent().alias("n_delinquent"),
        )
    )
    branch_metrics = (
        bank.customers.join(account_totals, "customer_id", "left")
        .join(loan_totals, "customer_id", "left")
        .groupBy("branch_id")
        .agg(
            count("*").alias("n_customers"),
            total("deposits").alias("deposits"),
            total("open_principal").alias("open_principal"),
            safe_divide(total_or_zero("open_principal"), total("deposits")).alias(
                "loan_to_deposit"
            ),
            safe_divide(F.sum("n_delinquent"), F.sum("n_open")).alias(
                "delinquency_rate"
            ),
            F.sum("n_attempts").alias("n_attempts"),
            safe_divide(F.sum("n_declined"), F.sum("n_attempts")).alias("decline_rate"),
        )
    )
    scorecard = bank.branches.join(branch_metrics, "branch_id", "left")
    return scorecard.fillna(
        0, ["n_customers", "deposits", "open_principal", "n_attempts"]
    )


def _count_delinquent() -> Column:
    return count_if(col("status") == "delinquent")
