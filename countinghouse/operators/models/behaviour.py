"""Behavioural features that compare each transaction attempt with its account's history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lag,
    lit,
    log1p,
    when,
    zeroifnull,
)

from countinghouse.functions.ledger import is_attempt, is_credit, is_declined
from countinghouse.plans.timeline import WindowFrame, Timeline, running_min, running_sum

# Smoothing priors: pad each account's history so that a short history carries little weight.
PRIOR_ATTEMPTS = 2
PRIOR_AGE = timedelta(days=1)
# Sum logarithms as integer thousandths, because floating-point sums are order-dependent.
_FIXED_POINT_SCALE = 1000


def build_attempt_features(transactions: DataFrame) -> DataFrame:
    """Return deduplicated attempts with point-in-time features that use no later data.

    ``size`` is the log of the amount and ``usual_gap`` is the log of the account's mean time
    between attempts. ``relative_size`` and ``relative_gap`` measure how far the attempt exceeds
    the account's baseline. These four columns are never null.
    """
    log_amount = log1p(greatest(col("amount").cast("double"), lit(0.0)))
    attempts = transactions.where(is_attempt()).select(
        "txn_id",
        "account_id",
        "ts",
        "txn_type",
        "amount",
        is_declined().alias("declined"),
    )
    timeline = Timeline.of(
        attempts, ["account_id"], ["ts", "txn_id"], lags=1, drop_copies=True
    )
    history = timeline.with_columns(
        size=log_amount,
        gap=col("ts") - lag("ts").over(timeline.window),
        follows_decline=lag("declined").over(timeline.window),
        deposit_before=lag(when(is_credit(), col("amount"))).over(timeline.window),
    ).with_running(
        n_before=running_sum(lit(1), WindowFrame.BEFORE),
        size_before=running_sum(
            floor(log_amount * _FIXED_POINT_SCALE), WindowFrame.BEFORE
        ),
        first_ts=running_min("ts"),
    )
    n_before = col("n_before")
    usual_gap = log1p(
        _to_seconds(col("ts") - col("first_ts") + PRIOR_AGE) / (n_before + 1)
    )
    total_deviation = col("size") * n_before - col("size_before") / _FIXED_POINT_SCALE
    return history.rows().withColumns(
        {
            "relative_size": total_deviation / (n_before + PRIOR_ATTEMPTS),
            "usual_gap": usual_gap,
            "relative_gap": zeroifnull(log1p(_to_seconds(col("gap"))) - usual_gap),
        }
    )


def _to_seconds(interval: Column) -> Column:
    return interval.cast("bigint")
