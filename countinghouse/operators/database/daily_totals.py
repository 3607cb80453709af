"""Daily account totals, maintained incrementally from the ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.ledger import signed_amount
from countinghouse.plans.ledger import select_posted
from countinghouse.schema import DATE, ID, MONEY_TOTAL, columns
from countinghouse.sources.bank import Bank
from countinghouse.sources.increments import Increment, add_to_totals, ingest_bookings
from countinghouse.sources.store import Commit, Store, StoredTable

DAILY_TOTALS = StoredTable(
    "daily_totals",
    columns(
        account_id=ID,
        on_date=DATE,
        n_txns=LongType(),
        net_amount=MONEY_TOTAL,
        n_added=LongType(),
    ),
    key=("account_id", "on_date"),
    dated_by="on_date",
)


def update_daily_totals(
    bank: Bank, folder: str, booked_before: datetime | None = None
) -> DataFrame:
    """Add the transactions received since the last call to the totals and return the full table.

    Only affected account-days are written, including earlier days with late-arriving rows.
    ``n_added`` counts the transactions added after the initial load.
    """
    store = Store(bank.spark, folder)
    ingest_bookings(store, bank, booked_before, _add_increment)
    return store.read(DAILY_TOTALS)


def _add_increment(commit: Commit, increment: Increment) -> None:
    on_date = truncate_to_day("ts").alias("on_date")
    net_amount = signed_amount().alias("net_amount")
    count_cols = {"n_txns": lit(1), "n_added": lit(0 if increment.is_first else 1)}
    posted_df = select_posted(
        increment.new, "account_id", on_date, net_amount
    ).withColumns(count_cols)
    add_to_totals(commit, DAILY_TOTALS, posted_df, increment.days)
