"""Views of the ledger with each transaction once.

Repeated exports leave exact copies in the ledger. They are dropped after filtering and
projecting, so the shuffle carries only what the caller needs, and copies that meet in a task
collapse before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from countinghouse.functions.clock import to_month_index
from countinghouse.functions.ledger import is_attempt, is_posted, is_transfer
from countinghouse.parameters import Number, parse_decimal
from countinghouse.sources.bank import DEDUPLICATED_MARKER, Bank


def deduplicate_transactions(rows: DataFrame) -> DataFrame:
    """Each of these ledger rows once. That costs nothing if they come from a checked database."""
    return (
        rows
        if rows.schema["txn_id"].metadata.get(DEDUPLICATED_MARKER)
        else rows.distinct()
    )


def select_unique_transactions(
    transactions: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """``txn_id`` and ``columns`` of the transactions that meet ``condition``."""
    return deduplicate_transactions(
        transactions.where(condition).select("txn_id", *columns)
    )


def select_posted(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    return select_unique_transactions(transactions, is_posted(), *columns)


def select_attempts(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    return select_unique_transactions(transactions, is_attempt(), *columns)


def select_transfers(transactions: DataFrame, *columns: Column | str) -> DataFrame:
    """Posted transfers between two different accounts, from ``src`` to ``dst``."""
    return select_unique_transactions(
        transactions, is_transfer(), *_endpoint_columns(), *columns
    )


def get_transfer_edges(transactions: DataFrame, min_amount: Number) -> DataFrame:
    """The distinct ``src, dst`` pairs with a transfer of at least ``min_amount``."""
    is_large = col("amount") >= parse_decimal("min_amount", min_amount)
    return (
        transactions.where(is_transfer() & is_large)
        .select(*_endpoint_columns())
        .distinct()
    )


def collect_ledger_months(transactions: DataFrame) -> Column:
    """An array of every month number from the first to the last posted time, read right away."""
    ends = to_month_index(F.min("ts")), to_month_index(F.max("ts"))
    first, last = transactions.where(is_posted()).agg(*ends).first()
    return sequence(lit(first).cast("int"), lit(last).cast("int"))


def get_confirmed_fraud(bank: Bank) -> DataFrame:
    """The ledger rows, copies included, whose review found fraud."""
    return bank.transactions.join(
        bank.fraud_reviews.where("is_fraud"), "txn_id", "left_semi"
    )


def _endpoint_columns() -> tuple[Column, Column]:
    return col("account_id").alias("src"), col("counterparty_id").alias("dst")
