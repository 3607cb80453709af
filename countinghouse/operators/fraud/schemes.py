"""Detect fraud schemes that span multiple accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.frames import struct_grouping_key
from countinghouse.functions.ledger import is_posted
from countinghouse.functions.money import safe_divide, total, total_or_zero
from countinghouse.operators.fraud.rules import Structuring
from countinghouse.parameters import Number, parse_decimal, parse_hours, validate_int
from countinghouse.plans.ledger import (
    get_confirmed_fraud,
    select_unique_transactions,
    select_transfers,
)
from countinghouse.plans.timeline import Timeline
from countinghouse.plans.trailing import with_trailing_sums
from countinghouse.schema import MONEY_TOTAL
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize, save


def customer_structuring(
    bank: Bank,
    low: Number = 80,
    limit: Number = 100,
    hours: Number = 24,
    min_accounts: int = 2,
) -> DataFrame:
    """Find cash transactions just under ``limit`` across a customer's accounts within ``hours``.

    The rolling distinct account count avoids collecting account IDs. A row increments the count if
    its account has no earlier row within ``hours``, and decrements it on leaving the window if its
    account has no later row within ``hours``.
    """
    rule = Structuring(low, limit, hours)
    owners_df = bank.accounts.select("account_id", "customer_id").dropna()
    cash_df = select_unique_transactions(
        bank.transactions, rule.in_band(), "account_id", "ts", "amount"
    )
    customer_txns = save(cash_df.join(owners_df, "account_id"))

    account_timeline = Timeline.of(
        customer_txns, ["account_id"], ["ts", "txn_id"], lags=1, leads=1
    )
    prev_in_window = (
        lag("ts").over(account_timeline.window) >= col("ts") - rule.look_back
    )
    next_in_window = (
        lead("ts").over(account_timeline.window) <= col("ts") + rule.look_back
    )
    count_deltas = account_timeline.with_columns(
        enters=when(prev_in_window, 0).otherwise(1),
        leaves=when(next_in_window, 0).otherwise(1),
    )
    rolling_df = with_trailing_sums(
        materialize(count_deltas.rows()),
        ["customer_id"],
        rule.look_back,
        n_txns=lit(1),
        n_accounts=(col("enters"), col("leaves")),
        total_amount=col("amount"),
    )
    customer_txns.discard()
    return rolling_df.where(
        col("n_accounts") >= validate_int("min_accounts", min_accounts)
    ).select(
        "txn_id",
        "customer_id",
        "account_id",
        "ts",
        "n_txns",
        "n_accounts",
        col("total_amount").cast(MONEY_TOTAL),
    )


def funnel_accounts(
    bank: Bank, min_senders: int = 5, min_ratio: Number = 0.9
) -> DataFrame:
    """Find days when an account received from many senders and forwarded most by the next day."""
    day = col("day")
    sender = col("sender")
    amount = col("amount")

    def build_entry(account_col: str, on_date: Column, sender_id: Column) -> Column:
        account_id = col(account_col).alias("account_id")
        return struct(account_id, on_date.alias("on_date"), sender_id.alias("sender"))

    # Count each transfer as a same-day inflow, and as an outflow on that day and the day before.
    entries = array(
        build_entry("dst", day, col("src")),
        build_entry("src", day, lit(None)),
        build_entry("src", day - 1, lit(None)),
    )
    return (
        select_transfers(
            bank.transactions, truncate_to_day("ts").alias("day"), "amount"
        )
        .where(amount > 0)
        .select(inline(entries), amount)
        .groupBy("account_id", "on_date")
        .agg(
            count_distinct(sender).alias("n_senders"),
            total(when(sender.isNotNull(), amount)).alias("received"),
            total_or_zero(when(sender.isNull(), amount)).alias("sent_on"),
        )
        .where(col("n_senders") >= validate_int("min_senders", min_senders))
        .where(
            col("sent_on") >= col("received") * parse_decimal("min_ratio", min_ratio)
        )
    )


def compromised_merchants(bank: Bank, hours: Number = 720) -> DataFrame:
    """Find merchants that accounts bought from in the ``hours`` before their first confirmed fraud."""
    look_back = parse_hours("hours", hours)
    first_fraud_df = (
        get_confirmed_fraud(bank)
        .groupBy("account_id")
        .agg(F.min("ts").alias("fraud_at"))
    )
    purchases_df = bank.transactions.where(
        is_posted() & (col("txn_type") == "purchase")
    )
    fraud_at = col("fraud_at")
    in_pre_fraud_window = (col("ts") < fraud_at) & (col("ts") >= fraud_at - look_back)
    return (
        purchases_df.where(col("counterparty_id").isNotNull())
        .join(materialize(first_fraud_df), "account_id", "left")
        .groupBy(struct_grouping_key("counterparty_id", "account_id"))
        .agg(bool_or(in_pre_fraud_window).alias("is_victim"))
        .groupBy("group.counterparty_id")
        .agg(count_if("is_victim").alias("n_victims"), count("*").alias("n_accounts"))
        .where(col("n_victims") > 0)
        .withColumn("victim_share", safe_divide("n_victims", "n_accounts"))
    )
