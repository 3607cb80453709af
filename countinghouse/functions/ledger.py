"""Column expressions for ledger rows. Codes are case-sensitive: ``POSTED`` is not ``posted``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from countinghouse.schema import CREDIT_TYPE, DEBIT_TYPES, MONEY, TXN_STATUSES


def is_posted() -> Column:
    return col("status") == "posted"


def has_posted_amount() -> Column:
    return is_posted() & col("amount").isNotNull()


def is_declined() -> Column:
    return col("status") == "declined"


def is_attempt() -> Column:
    """Match attempted transactions, whether posted or declined."""
    return col("status").isin(*TXN_STATUSES)


def is_credit() -> Column:
    return col("txn_type") == CREDIT_TYPE


def is_debit() -> Column:
    return col("txn_type").isin(*DEBIT_TYPES)


def is_transfer() -> Column:
    """Match posted transfers whose counterparty is a different account."""
    is_other_account = col("counterparty_id") != col("account_id")
    return is_posted() & (col("txn_type") == "transfer") & is_other_account


def is_cash_between(lower_bound: Decimal, upper_bound: Decimal) -> Column:
    """Match posted deposits and withdrawals with ``lower_bound <= amount < upper_bound``."""
    amount = col("amount")
    is_cash = col("txn_type").isin("deposit", "withdrawal")
    return is_posted() & is_cash & (amount >= lower_bound) & (amount < upper_bound)


def signed_amount() -> Column:
    """Return the balance change for a posted row, or 0 for an unknown type or null amount."""
    amount = col("amount")
    signed = when(is_credit(), amount).when(is_debit(), -amount)
    return coalesce(signed, lit(0)).cast(MONEY)
