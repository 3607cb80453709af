"""Streaming jobs that keep balances up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, when
from pyspark.sql.types import LongType

from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.operators.customers.wealth import richest
from countinghouse.operators.database.account_changes import (
    ACCOUNT_STATES,
    apply_changes,
    init_account_states,
)
from countinghouse.operators.database.feeds import FEED_FIELDS
from countinghouse.operators.database.posting import (
    BALANCES,
    id_range_partitioned_table,
    open_balances,
    open_ledger,
    post_feed_lines,
)
from countinghouse.parameters import validate_int
from countinghouse.schema import (
    ACCOUNT_CHANGES,
    FEED,
    ID,
    MONEY_TOTAL,
    TEXT,
    TRANSACTIONS,
    columns,
)
from countinghouse.sources.bank import Bank
from countinghouse.sources.increments import add_to_totals
from countinghouse.sources.store import Commit, Snapshot, StoredTable
from countinghouse.streaming.runner import StreamJob


class AccountBalances(StreamJob):
    """Updates the bank's closing balances as new feed records and corrections arrive."""

    source = FEED
    OPENING_LEDGER = id_range_partitioned_table(
        "opening_ledger", (TRANSACTIONS.schema[name] for name in FEED_FIELDS)
    )

    def __init__(self, bank: Bank):
        self.bank = bank

    def open(self, commit: Commit) -> None:
        open_ledger(commit, self.OPENING_LEDGER, self.bank.transactions)
        open_balances(commit, self.bank.accounts)

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        post_feed_lines(commit, batch_df, self.OPENING_LEDGER)

    def result(self, store: Snapshot) -> DataFrame:
        live_balance = col("balance").alias("live_balance")
        return store.read(BALANCES).select("account_id", live_balance, "last_ts")


class TopCustomers(StreamJob):
    """Publishes the top ``n`` customers by total balance after each batch of account changes.

    Totals are updated incrementally, and only for the owners of changed accounts, by subtracting
    the old account state and adding the new one. Totals are kept only for known customers, so the
    top ``n`` can be selected before joining in customer names.
    """

    source = ACCOUNT_CHANGES
    HOLDINGS = StoredTable(
        "holdings",
        columns(
            customer_id=ID,
            n_accounts=LongType(),
            n_balances=LongType(),
            total_balance=MONEY_TOTAL,
        ),
        key=("customer_id",),
    )
    LEADERS = StoredTable(
        "top_customers",
        columns(
            place=LongType(),
            customer_id=ID,
            customer_name=TEXT,
            n_accounts=LongType(),
            total_balance=MONEY_TOTAL,
        ),
    )

    def __init__(self, bank: Bank, n: int = 10):
        self.bank = bank
        self.n = validate_int("n", n)

    def open(self, commit: Commit) -> None:
        init_account_states(commit, self.bank.accounts)
        self._publish(commit, _compute_customer_deltas(commit.read(ACCOUNT_STATES), 1))

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        new_states_df = apply_changes(commit, batch_df)
        old_states_df = semi_join(
            commit.before.read(ACCOUNT_STATES), new_states_df, "account_id"
        )
        self._publish(
            commit,
            union_by_name(
                [
                    _compute_customer_deltas(new_states_df, 1),
                    _compute_customer_deltas(old_states_df, -1),
                ]
            ),
        )

    def result(self, store: Snapshot) -> DataFrame:
        return store.read(self.LEADERS)

    def _publish(self, commit: Commit, deltas_df: DataFrame) -> None:
        known_customers_df = semi_join(self.bank.customers, deltas_df, "customer_id")
        add_to_totals(
            commit,
            self.HOLDINGS,
            deltas_df.join(known_customers_df, "customer_id", "left_semi"),
        )
        customer_totals_df = (
            commit.read(self.HOLDINGS)
            .where(col("n_accounts") > 0)
            .withColumn(
                "total_balance", when(col("n_balances") > 0, col("total_balance"))
            )
        )
        # Safe to broadcast: at most n rows.
        top_customers_df = broadcast(richest(customer_totals_df, self.n))
        commit.replace(
            self.LEADERS, self.bank.customers.join(top_customers_df, "customer_id")
        )


def _compute_customer_deltas(states_df: DataFrame, sign: int) -> DataFrame:
    """Convert account states to customer total deltas; ``sign`` is 1 to add or -1 to retract."""
    balance = col("balance")
    return states_df.where(col("is_present") & col("customer_id").isNotNull()).select(
        "customer_id",
        lit(sign).alias("n_accounts"),
        when(balance.isNotNull(), sign).alias("n_balances"),
        (balance * sign).alias("total_balance"),
    )
