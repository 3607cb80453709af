"""Historical account balances, computed backwards from the closing balance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lag,
    last_day,
    lit,
    when,
)

from countinghouse.functions.clock import (
    truncate_to_day,
    timestamp_literal,
    from_month_index,
    truncate_to_month,
)
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.ledger import is_credit, is_debit, is_posted, signed_amount
from countinghouse.functions.money import coalesce_zero, safe_divide, total_or_zero
from countinghouse.plans.ledger import collect_ledger_months, select_posted
from countinghouse.plans.timeline import WindowFrame, Timeline, running_max, running_sum
from countinghouse.schema import MONEY_TOTAL
from countinghouse.sources.bank import Bank

_MAX_ID = 2**63 - 1


def balance_timeline(bank: Bank) -> Timeline:
    """Order each account's posted transactions and add ``signed_amount`` and ``balance_after``.

    The closing balance is appended as a final sentinel row per account, which avoids joining the
    ledger to the accounts. ``is_booking`` is true only for transactions of known accounts.
    """
    posted_df = bank.transactions.where(is_posted()).select(
        "txn_id", "account_id", "ts", signed_amount().alias("signed_amount")
    )
    closing_df = bank.accounts.select(
        lit(_MAX_ID).alias("txn_id"),
        "account_id",
        timestamp_literal(datetime.max).alias("ts"),
        "balance",
        lit(True).alias("is_closing"),
    )
    timeline = Timeline.of(
        union_by_name([posted_df, closing_df]),
        ["account_id"],
        ["ts", "txn_id"],
        drop_copies=True,
    )
    return timeline.with_running(
        is_booking=running_max("is_closing", WindowFrame.AFTER),
        closing=running_max("balance", WindowFrame.AFTER),
        moved_later=running_sum("signed_amount", WindowFrame.AFTER),
    ).with_columns(
        balance_after=(col("closing") - col("moved_later")).cast(MONEY_TOTAL)
    )


def running_balance(bank: Bank) -> DataFrame:
    """Return the balance after each posted transaction of a known account."""
    posted_df = balance_timeline(bank).rows().where("is_booking")
    return posted_df.select(
        "txn_id", "account_id", "ts", "signed_amount", "balance_after"
    )


def monthly_statements(bank: Bank) -> DataFrame:
    """Return the starting balance, credits, debits and ending balance per account and month."""
    posted_df = select_posted(
        bank.transactions,
        "account_id",
        truncate_to_month("ts").alias("month"),
        when(is_credit(), col("amount")).alias("credit"),
        when(is_debit(), col("amount")).alias("debit"),
    )
    monthly_df = (
        union_by_name([posted_df, _account_months(bank)])
        .groupBy("account_id", "month")
        .agg(
            count("txn_id").alias("n_txns"),
            total_or_zero("credit").alias("credits"),
            total_or_zero("debit").alias("debits"),
            F.max("balance").alias("balance"),
            F.max("is_known").alias("is_known"),
        )
        .where("is_known")
    )
    net_amount = col("credits") - col("debits")
    end_balance = col("balance") - _sum_later_movements(
        net_amount, _latest_first_window("month")
    )
    return monthly_df.withColumn("end_balance", end_balance.cast(MONEY_TOTAL)).select(
        "account_id",
        "month",
        "n_txns",
        (col("end_balance") - net_amount).cast(MONEY_TOTAL).alias("start_balance"),
        "credits",
        "debits",
        "end_balance",
    )


def average_daily_balance(bank: Bank) -> DataFrame:
    """Return average and minimum end-of-day balance, and days overdrawn, per account and month.

    Each balance is weighted by its duration in days, so days without transactions need no rows.
    """
    posted_df = select_posted(
        bank.transactions,
        "account_id",
        truncate_to_day("ts").alias("day"),
        signed_amount().alias("net"),
    )
    month_starts_df = _account_months(bank).withColumnRenamed("month", "day")
    daily_df = (
        union_by_name([posted_df, month_starts_df])
        .groupBy("account_id", "day")
        .agg(F.sum("net").alias("net"), F.max("balance").alias("balance"))
    )
    desc_window = _latest_first_window("day")
    account_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_change_date = coalesce(lag("day").over(desc_window), last_day("day") + 1)
    intervals_df = daily_df.select(
        "account_id",
        truncate_to_month("day").alias("month"),
        (
            F.max("balance").over(account_window)
            - _sum_later_movements("net", desc_window)
        ).alias("balance"),
        datediff(next_change_date, "day").alias("n_days"),
    )
    balance = col("balance")
    n_days = col("n_days")
    return (
        intervals_df.where(balance.isNotNull())
        .groupBy("account_id", "month")
        .agg(
            safe_divide(F.sum(balance * n_days), F.sum(n_days)).alias("avg_balance"),
            F.min(balance).cast(MONEY_TOTAL).alias("min_balance"),
            F.sum(when(balance < 0, n_days).otherwise(0)).alias("days_overdrawn"),
        )
    )


def _account_months(bank: Bank) -> DataFrame:
    """Return one row per account and ledger month, with the account's closing balance."""
    month_index = explode(collect_ledger_months(bank.transactions))
    exploded_df = bank.accounts.select(
        "account_id", "balance", month_index.alias("month")
    )
    return exploded_df.withColumns(
        {"month": from_month_index(col("month")), "is_known": lit(True)}
    )


def _latest_first_window(period_col: str) -> WindowSpec:
    """Return a descending per-account window, bounded in size by the number of days or months."""
    return Window.partitionBy("account_id").orderBy(desc(period_col))


def _sum_later_movements(net_amount: Column | str, desc_window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(net_amount).over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
