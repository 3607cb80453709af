"""Aggregate fraud flags into review cases and evaluate rules against review outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    struct,
    when,
)

from countinghouse.functions.frames import create_literal_df, union_by_name
from countinghouse.functions.ledger import is_attempt, is_posted
from countinghouse.functions.money import safe_divide, total, total_or_zero
from countinghouse.operators.fraud.base import FLAG_COLUMNS
from countinghouse.operators.fraud.rules import RULES
from countinghouse.parameters import Number, parse_hours, validate_int
from countinghouse.plans.episodes import merge_episodes
from countinghouse.plans.ledger import select_attempts, get_confirmed_fraud
from countinghouse.plans.ranking import rank_top_n
from countinghouse.plans.timeline import Timeline
from countinghouse.plans.trailing import nth_latest_time
from countinghouse.sources.bank import Bank

# Pattern sets are bitmasks with one bit per rule, so they merge like any other aggregate.
_RULE_BITS = {name: 1 << position for position, name in enumerate(sorted(RULES))}


def account_risk(flags: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` accounts by distinct rules triggered, then by flagged amount."""
    accounts_df = (
        _aggregate_flags_by_transaction(flags)
        .groupBy("account_id")
        .agg(
            bit_count(bit_or("patterns")).cast("bigint").alias("n_patterns"),
            F.count("*").alias("n_flagged_txns"),
            total("amount").alias("flagged_amount"),
        )
    )
    order_by = desc("n_patterns"), desc_nulls_last("flagged_amount"), asc("account_id")
    return rank_top_n(accounts_df, n, *order_by)


def alert_cases(flags: DataFrame, gap_hours: Number = 24) -> DataFrame:
    """Sessionize each account's flagged transactions into cases, split at gaps over ``gap_hours``."""
    intervals_df = _aggregate_flags_by_transaction(flags).select(
        "account_id",
        col("ts").alias("started_at"),
        col("ts").alias("ended_at"),
        struct("ts", "txn_id").alias("first"),
        lit(1).alias("n_txns"),
        col("amount").alias("flagged_amount"),
        "patterns",
    )
    max_gap = parse_hours("gap_hours", gap_hours)
    aggregations = {
        "first": F.min,
        "n_txns": F.sum,
        "flagged_amount": total,
        "patterns": bit_or,
    }
    return merge_episodes(intervals_df, "account_id", max_gap, **aggregations).select(
        "account_id",
        col("first.txn_id").alias("first_txn_id"),
        "started_at",
        "ended_at",
        "n_txns",
        "flagged_amount",
        concat_ws(",", _decode_pattern_names()).alias("patterns"),
    )


def rule_precision(bank: Bank, flags: DataFrame) -> DataFrame:
    """Count each rule's flags, the flags raised by no other rule, and the review outcomes.

    ``hit_rate`` (precision) is the share of the rule's flags with a review outcome that were fraud.
    ``catch_rate`` (recall) is the share of all confirmed fraudulent attempts that the rule flagged.
    """
    outcomes_df = _aggregate_flags_by_transaction(flags).join(
        bank.fraud_reviews, "txn_id", "left"
    )
    exploded_df = outcomes_df.withColumn(
        "pattern", explode(_decode_pattern_names())
    ).dropna(subset="pattern")
    total_fraud_count = (
        select_attempts(get_confirmed_fraud(bank)).agg(F.count("*")).scalar()
    )
    return (
        union_by_name([exploded_df, create_literal_df(bank.spark, pattern=list(RULES))])
        .groupBy("pattern")
        .agg(
            F.count("txn_id").alias("n_flagged"),
            count_if(bit_count("patterns") == 1).alias("n_alone"),
            F.count("is_fraud").alias("n_reviewed"),
            count_if("is_fraud").alias("n_confirmed"),
        )
        .withColumn("hit_rate", safe_divide("n_confirmed", "n_reviewed"))
        .withColumn("catch_rate", safe_divide("n_confirmed", total_fraud_count))
    )


def confirmed_fraud_profile(bank: Bank) -> DataFrame:
    """Summarise confirmed fraud by transaction type and hour of day.

    Reviews are biased towards suspicious attempts, so ``fraud_rate`` (the share of completed
    reviews that confirmed fraud) is reported with ``review_rate`` (the share of attempts reviewed).
    """
    hour = F.hour("ts").cast("bigint").alias("hour")
    posted_amount = when(is_posted(), col("amount")).alias("moved")
    return (
        select_attempts(bank.transactions, "txn_type", hour, posted_amount)
        .join(bank.fraud_reviews, "txn_id", "left")
        .groupBy("txn_type", "hour")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count("is_fraud").alias("n_reviewed"),
            count_if("is_fraud").alias("n_confirmed"),
            total_or_zero(when(col("is_fraud"), col("moved"))).alias(
                "posted_fraud_amount"
            ),
        )
        .withColumn("review_rate", safe_divide("n_reviewed", "n_attempts"))
        .withColumn("fraud_rate", safe_divide("n_confirmed", "n_reviewed"))
    )


def threshold_backtest(
    bank: Bank,
    span_hours: Sequence[int] = (1, 6, 24),
    min_counts: Sequence[int] = (2, 3, 5, 10),
) -> DataFrame:
    """Backtest the velocity rule over a parameter grid, sorting the ledger only once."""
    spans = {
        hours: parse_hours("span_hours", validate_int("span_hours", hours))
        for hours in span_hours
    }
    counts = sorted({validate_int("min_counts", count) for count in min_counts})
    param_grid = list(product(spans, counts))
    if not param_grid:
        raise ValueError("choose at least one span and one count")
    attempts_df = bank.transactions.where(is_attempt()).select(
        "txn_id", "account_id", "ts"
    )
    max_offset = counts[-1] - 1
    timeline = Timeline.of(
        attempts_df,
        ["account_id"],
        ["ts", "txn_id"],
        lags=max_offset,
        leads=max_offset,
        drop_copies=True,
    )
    elapsed_cols = {
        f"took_{count}": col("ts") - nth_latest_time(timeline, count)
        for count in counts
    }
    grid_aggs = [
        struct(
            lit(hours).cast("bigint").alias("span_hours"),
            lit(count).cast("bigint").alias("min_count"),
            count_if(col(f"took_{count}") <= spans[hours]).alias("n"),
        )
        for hours, count in param_grid
    ]
    grid_df = create_literal_df(
        bank.spark, **dict(zip(("span_hours", "min_count"), zip(*param_grid)))
    )
    flag_count = col("n")
    is_fraud = col("is_fraud")
    return (
        timeline.with_columns(**elapsed_cols)
        .rows()
        .join(bank.fraud_reviews, "txn_id", "left")
        .groupBy("account_id", "is_fraud")
        .agg(array(*grid_aggs).alias("settings"))
        .select("account_id", "is_fraud", inline("settings"))
        .groupBy("span_hours", "min_count")
        .agg(
            F.sum(flag_count).alias("n_flagged"),
            count_distinct(when(flag_count > 0, col("account_id"))).alias("n_accounts"),
            F.sum(when(is_fraud, flag_count).otherwise(0)).alias("n_confirmed"),
            F.sum(when(~is_fraud, flag_count).otherwise(0)).alias("n_cleared"),
        )
        .join(grid_df, ["span_hours", "min_count"], "right")
        .fillna(0)
    )


def _aggregate_flags_by_transaction(flags: DataFrame) -> DataFrame:
    """Return one row per flagged transaction, with its rules in the ``patterns`` bitmask."""
    rule_bit = coalesce(
        *(when(col("pattern") == name, bit) for name, bit in _RULE_BITS.items())
    )
    return flags.groupBy(*FLAG_COLUMNS).agg(bit_or(rule_bit).alias("patterns"))


def _decode_pattern_names() -> Column:
    """Decode the ``patterns`` bitmask into alphabetical rule names, with nulls for unset bits."""
    bitmask = col("patterns")
    return array(
        *(when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in _RULE_BITS.items())
    )
