"""Audit checks over the whole ledger."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log10,
    posexplode,
    struct,
    substring,
    when,
)

from countinghouse.functions.clock import truncate_to_month
from countinghouse.functions.frames import null_safe_join
from countinghouse.functions.ledger import (
    has_posted_amount,
    is_debit,
    is_posted,
    signed_amount,
)
from countinghouse.functions.money import to_cents, coalesce_zero, safe_divide, total
from countinghouse.operators.customers.statements import balance_timeline
from countinghouse.parameters import Number, parse_decimal
from countinghouse.plans.ledger import select_unique_transactions, select_posted
from countinghouse.plans.quantiles import exact_quantiles
from countinghouse.plans.timeline import WindowFrame, running_min
from countinghouse.schema import MONEY_TOTAL
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize


def benford_profile(bank: Bank) -> DataFrame:
    """Compare the leading-digit distribution of positive amounts with Benford's law."""
    leading_digit = (
        substring(to_cents("amount").cast("string"), 1, 1).cast("int").alias("digit")
    )
    digits = select_unique_transactions(
        bank.transactions, is_posted() & (col("amount") > 0), leading_digit
    )
    counts = array(*(count_if(col("digit") == digit) for digit in range(1, 10)))
    digit = (col("position") + 1).cast("bigint")
    return (
        digits.agg(counts.alias("counts"), count("*").alias("n_all"))
        .select(posexplode("counts").alias("position", "n_txns"), "n_all")
        .select(
            digit.alias("digit"),
            "n_txns",
            safe_divide("n_txns", "n_all").alias("observed_share"),
            log10(1 + 1 / digit).alias("expected_share"),
        )
    )


def balance_reconciliation(bank: Bank) -> DataFrame:
    """Return accounts whose opening balance and net amount do not reconcile to the closing balance."""
    net_amounts = (
        select_posted(
            bank.transactions, "account_id", signed_amount().alias("signed_amount")
        )
        .groupBy("account_id")
        .agg(total("signed_amount").alias("net_amount"))
    )
    net = coalesce_zero("net_amount")
    difference = (col("balance") - col("opening_balance") - net).cast(MONEY_TOTAL)
    finding = (
        when(col("is_known").isNull(), "unknown_account")
        .when(difference.isNull(), "missing_balance")
        .when(difference != 0, "mismatch")
    )
    return (
        bank.accounts.withColumn("is_known", lit(True))
        .join(net_amounts, "account_id", "full")
        .select(
            "account_id",
            finding.alias("finding"),
            net.alias("net_amount"),
            difference.alias("difference"),
        )
        .dropna(subset="finding")
    )


def overdraft_spells(bank: Bank) -> DataFrame:
    """Return each run of consecutive overdrawn transactions per account, with its lowest balance.

    All rows of a period share the recovery transaction that ends it, which is the grouping key.
    """
    balance = col("balance_after")
    sort_key = struct("ts", "txn_id")
    recovery = running_min(when(balance >= 0, sort_key), WindowFrame.AFTER)
    return (
        balance_timeline(bank)
        .with_running(recovery=recovery)
        .rows()
        .where(balance < 0)
        .groupBy("account_id", "recovery")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("n_txns"),
            F.min(balance).alias("lowest_balance"),
        )
        .select(
            "account_id",
            col("first.txn_id").alias("first_txn_id"),
            col("first.ts").alias("started_at"),
            col("recovery.ts").alias("ended_at"),
            "n_txns",
            "lowest_balance",
        )
    )


def peer_group_outliers(bank: Bank, k: Number = 5) -> DataFrame:
    """Return customers whose monthly spend is an outlier within their segment.

    An outlier is more than ``k`` median absolute deviations (MAD) above the segment's median.
    """
    factor = parse_decimal("k", k)
    is_spending = has_posted_amount() & is_debit()
    month = truncate_to_month("ts").alias("month")
    spending = materialize(
        select_unique_transactions(
            bank.transactions, is_spending, "account_id", month, "amount"
        )
        .groupBy("account_id", "month")
        .agg(total("amount").alias("spend"))
        .join(bank.accounts, "account_id")
        .groupBy("customer_id", "month")
        .agg(total("spend").alias("spend"))
        .join(bank.customers, "customer_id")
        .select("customer_id", "month", "segment", "spend")
    )
    peer_keys = ["month", "segment"]
    median_quantile = Decimal("0.5")
    excess = col("spend") - col("peer_median")
    medians = exact_quantiles(
        spending, peer_keys, col("spend"), peer_median=median_quantile
    )
    with_medians = null_safe_join(spending, medians, peer_keys)
    deviations = exact_quantiles(
        with_medians, peer_keys, F.abs(excess), peer_mad=median_quantile
    )
    return (
        null_safe_join(with_medians, deviations, peer_keys)
        .where((col("peer_mad") > 0) & (excess > col("peer_mad") * factor))
        .withColumns(
            {name: col(name).cast("double") for name in ("peer_median", "peer_mad")}
        )
    )
