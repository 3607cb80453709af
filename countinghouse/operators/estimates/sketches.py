"""Approximate quantiles and distinct counts using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.ledger import is_debit, is_posted
from countinghouse.operators.anomalies.detectors import IqrOutliers
from countinghouse.operators.customers.wealth import customer_balances
from countinghouse.parameters import Number, parse_decimal, validate_int
from countinghouse.plans.ledger import select_unique_transactions
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize, save

# A quantile's relative rank error within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# HyperLogLog with 2 ** 14 registers has a standard error below 1%.
HLL_PRECISION = 14


class ApproxIqrOutliers(IqrOutliers):
    """IQR outlier detector that uses approximate quartiles."""

    def quartiles(self, amounts_df: DataFrame) -> DataFrame:
        q1_q3 = percentile_approx("amount", [0.25, 0.75], QUANTILE_ACCURACY)
        return materialize(
            amounts_df.groupBy(self.by).agg(q1_q3[0].alias("q1"), q1_q3[1].alias("q3"))
        )


def approx_iqr_outliers(bank: Bank, by: str = "txn_type", k: Number = 1.5) -> DataFrame:
    """Return transactions outside their group's IQR bounds, using approximate quartiles."""
    outliers_df = ApproxIqrOutliers(by, k).outliers(bank)
    return outliers_df.select("txn_id", by, "amount", "q1", "q3").distinct()


def approx_balance_percentiles(
    bank: Bank, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of total customer balance for each segment."""
    percentiles = sorted(
        {validate_int("percentile", pct, 0, 100) for pct in percentiles}
    )
    fractions = [pct / 100 for pct in percentiles]
    balance_quantiles = percentile_approx("total_balance", fractions, QUANTILE_ACCURACY)
    percentile_map = map_from_arrays(lit(percentiles).cast("array<bigint>"), "balances")
    return (
        customer_balances(bank)
        .dropna(subset="total_balance")
        .groupBy("segment")
        .agg(count("*").alias("n_customers"), balance_quantiles.alias("balances"))
        .select("*", explode(percentile_map).alias("pct", "balance"))
        .select("segment", "pct", "n_customers", "balance")
    )


def approx_active_accounts(bank: Bank, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimate distinct active accounts for each date over trailing windows of ``spans`` days.

    The ledger is scanned once to build one sketch per day; longer windows merge those sketches.
    """
    spans = sorted({validate_int("span", span) for span in spans})
    daily_sketches_df = (
        bank.transactions.where(is_posted())
        .groupBy(unix_date(truncate_to_day("ts")).alias("day"))
        .agg(_account_sketch().alias("accounts"))
    )
    day_offsets = explode(sequence(lit(0), lit(max(spans) - 1)))
    calendar_df = daily_sketches_df.agg(
        sequence(F.min("day"), F.max("day")).alias("days")
    )

    def estimate_active_accounts(span: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < span, col("accounts")))
        return hll_sketch_estimate(merged_sketch).alias(f"active_{span}d")

    estimates_df = (
        daily_sketches_df.withColumn("age", day_offsets)
        .groupBy((col("day") + col("age")).alias("on_date"))
        .agg(*map(estimate_active_accounts, spans))
    )
    return (
        calendar_df.select(explode("days").alias("on_date"))
        .join(estimates_df, "on_date", "left")
        .fillna(0)
        .withColumn("on_date", date_from_unix_date("on_date"))
    )


def approx_frequent_counterparties(bank: Bank, min_share: Number = 0.005) -> DataFrame:
    """Estimate distinct payers for each counterparty with at least ``min_share`` of all debits.

    Sketches are built only for these heavy hitters, not for the millions of small counterparties.
    """
    share_threshold = parse_decimal("min_share", min_share, minimum=0.00001)
    is_payment = is_posted() & is_debit() & col("counterparty_id").isNotNull()
    counts = save(
        select_unique_transactions(bank.transactions, is_payment, "counterparty_id")
        .groupBy("counterparty_id")
        .agg(count("*").alias("n_txns")),
        n_payments=zeroifnull(F.sum("n_txns")),
    )
    # Safe to broadcast: at most 1 / min_share counterparties can meet the threshold.
    frequent_df = counts.rows.where(
        col("n_txns") >= share_threshold * counts.figures["n_payments"]
    )
    return (
        bank.transactions.where(is_payment)
        .join(broadcast(frequent_df), "counterparty_id")
        .groupBy("counterparty_id", "n_txns")
        .agg(hll_sketch_estimate(_account_sketch()).alias("n_accounts"))
    )


def _account_sketch() -> Column:
    return hll_sketch_agg("account_id", HLL_PRECISION)
