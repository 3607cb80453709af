"""The five anomaly detectors. Each validates its parameters on construction.

Findings share the schema ``anomaly, entity_type, entity_id, on_date, observed, baseline``, where
``observed`` is the anomalous value and ``baseline`` is the value it was compared with.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    stddev_samp,
    unix_date,
    when,
)

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.frames import null_safe_join, union_by_name
from countinghouse.functions.ledger import has_posted_amount, is_debit
from countinghouse.functions.money import safe_divide, total
from countinghouse.operators.customers.statements import running_balance
from countinghouse.parameters import (
    Number,
    Selection,
    parse_decimal,
    validate_choice,
    select,
    validate_int,
)
from countinghouse.plans.ledger import (
    select_unique_transactions,
    select_posted,
    deduplicate_transactions,
)
from countinghouse.plans.quantiles import exact_quantiles
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace, materialize


class Detector(ABC):
    """Base class for anomaly detectors.

    ``ledger_columns`` lists the columns read from posted transactions, in addition to ``txn_id``.
    """

    name: str
    ledger_columns: tuple[str, ...] = (
        "account_id",
        "ts",
        "txn_type",
        "status",
        "amount",
    )

    @abstractmethod
    def findings(self, bank: Bank) -> DataFrame:
        """Return one row per finding."""


class ZScoreOutliers(Detector):
    """Flags amounts more than ``z`` sample standard deviations from their account's mean.

    Accounts with fewer than ``min_count`` amounts are skipped.
    """

    name = "zscore_outliers"

    def __init__(self, z: Number = 3, min_count: int = 12):
        self.z = float(parse_decimal("z", z))
        self.min_count = validate_int("min_count", min_count, minimum=2)

    def findings(self, bank: Bank) -> DataFrame:
        def is_outlier(amount_col: str) -> Column:
            return F.abs(col(amount_col) - col("mean")) > col("deviation") * self.z

        account_stats = (
            select_unique_transactions(
                bank.transactions, has_posted_amount(), "account_id", "amount"
            )
            .groupBy("account_id")
            .agg(
                count("*").alias("n"),
                safe_divide(F.sum("amount"), count("*")).alias("mean"),
                stddev_samp("amount").alias("deviation"),
                F.min("amount").alias("least"),
                F.max("amount").alias("most"),
            )
            .where((col("n") >= self.min_count) & (col("least") < col("most")))
            .where(is_outlier("least") | is_outlier("most"))
            .select("account_id", "mean", "deviation")
        )
        amounts = bank.transactions.where(has_posted_amount())
        outliers = amounts.join(materialize(account_stats), "account_id").where(
            is_outlier("amount")
        )
        return _to_transaction_findings(
            outliers, self.name, "amount", "mean"
        ).distinct()


class IqrOutliers(Detector):
    """Flags amounts more than ``k`` interquartile ranges below their group's Q1 or above its Q3."""

    name = "iqr_outliers"

    def __init__(self, by: str = "txn_type", k: Number = 1.5):
        self.by = validate_choice(
            "group", by, ("txn_type", "account_id", "counterparty_id")
        )
        self.k = parse_decimal("k", k)
        self.ledger_columns += (self.by,)

    def quartiles(self, amounts: DataFrame) -> DataFrame:
        """Return a materialized table with ``q1`` and ``q3`` for each group."""
        quantiles = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
        return exact_quantiles(amounts, [self.by], col("amount"), **quantiles)

    def outliers(self, bank: Bank) -> DataFrame:
        """Return the ledger rows beyond a ``fence``, including duplicates, with their quartiles."""
        amount = col("amount")
        q1 = col("q1")
        q3 = col("q3")
        low = q1 - (q3 - q1) * self.k
        high = q3 + (q3 - q1) * self.k
        amounts = select_unique_transactions(
            bank.transactions, has_posted_amount(), self.by, "amount"
        )
        fences = self.quartiles(amounts).withColumns({"low": low, "high": high})
        joined = null_safe_join(
            bank.transactions.where(has_posted_amount()), fences, [self.by]
        )
        crossed_fence = when(amount < col("low"), col("low")).otherwise(col("high"))
        return joined.where(~amount.between(col("low"), col("high"))).withColumn(
            "fence", crossed_fence
        )

    def findings(self, bank: Bank) -> DataFrame:
        return _to_transaction_findings(
            self.outliers(bank), self.name, "amount", "fence"
        ).distinct()


class DailySpendSpikes(Detector):
    """Flags days on which an account spends more than ``factor`` times its trailing daily mean.

    The mean covers days with debits in the preceding ``days`` days, and needs at least ``min_days``.
    """

    name = "daily_spend_spikes"

    def __init__(self, days: int = 7, factor: Number = 3, min_days: int = 3):
        self.days = validate_int("days", days)
        self.factor = parse_decimal("factor", factor)
        self.min_days = validate_int("min_days", min_days, maximum=days)

    def debits(self, transactions: DataFrame, *extra_cols: Column) -> DataFrame:
        """Return the posted debits, including duplicates, with ``extra_cols`` appended."""
        debits = transactions.where(has_posted_amount() & is_debit())
        return debits.select(
            "txn_id",
            "account_id",
            truncate_to_day("ts").alias("on_date"),
            "amount",
            *extra_cols,
        )

    def spikes(self, daily_totals: DataFrame) -> DataFrame:
        """Filter ``account_id, on_date, day_total`` rows to spikes and add their ``baseline``."""
        account_window = Window.partitionBy("account_id").orderBy(unix_date("on_date"))
        lookback = account_window.rangeBetween(-self.days, -1)
        trailing_stats = {
            "n_days": count("*").over(lookback),
            "spent": F.sum("day_total").over(lookback),
        }
        n_days, spent = col("n_days"), col("spent")
        return (
            daily_totals.withColumns(trailing_stats)
            .where(
                (n_days >= self.min_days)
                & (col("day_total") * n_days > spent * self.factor)
            )
            .select(*daily_totals.columns, safe_divide(spent, n_days).alias("baseline"))
        )

    def findings(self, bank: Bank) -> DataFrame:
        debits = deduplicate_transactions(self.debits(bank.transactions))
        daily_totals = debits.groupBy("account_id", "on_date").agg(
            total("amount").alias("day_total")
        )
        spikes = self.spikes(daily_totals).select(
            "account_id", "on_date", "day_total", "baseline"
        )
        return _to_findings(spikes, lit(self.name), "account")


class Overdrafts(Detector):
    """Flags transactions that take a balance below zero.

    ``observed`` is the balance after the transaction and ``baseline`` is the balance before it.
    """

    name = "overdrafts"

    def findings(self, bank: Bank) -> DataFrame:
        balance_after = col("balance_after")
        balances = running_balance(bank).withColumn(
            "before", balance_after - col("signed_amount")
        )
        overdrafts = balances.where((balance_after < 0) & (col("before") >= 0))
        return _to_transaction_findings(
            overdrafts, self.name, "balance_after", "before"
        )


class LoanPaymentAnomalies(Detector):
    """Flags loans that were overpaid (``overpaid_loan``) or paid before issue (``payment_before_issue``)."""

    name = "loan_payment_anomalies"
    ledger_columns = ()

    def findings(self, bank: Bank) -> DataFrame:
        paid_early = when(col("paid_on") < col("issued_on"), col("amount"))
        loans = (
            bank.loan_payments.where(col("amount").isNotNull())
            .groupBy("loan_id", "paid_on")
            .agg(total("amount").alias("amount"))
            .join(bank.loans, "loan_id")
            .groupBy("loan_id", "principal")
            .agg(
                total("amount").alias("paid"),
                total(paid_early).alias("paid_early"),
                F.min("paid_on").alias("first_paid_on"),
                F.max("paid_on").alias("last_paid_on"),
            )
        )
        anomaly_types = array(
            when(col("paid") > col("principal"), "overpaid_loan"),
            when(col("paid_early").isNotNull(), "payment_before_issue"),
        )
        is_overpaid = col("kind") == "overpaid_loan"
        anomalies = loans.withColumn(
            "kind", explode(array_compact(anomaly_types))
        ).select(
            "loan_id",
            when(is_overpaid, col("last_paid_on"))
            .otherwise(col("first_paid_on"))
            .alias("day"),
            when(is_overpaid, col("paid")).otherwise(col("paid_early")).alias("paid"),
            when(is_overpaid, col("principal")).otherwise(0).alias("due"),
            "kind",
        )
        return _to_findings(anomalies, col("kind"), "loan")


DETECTORS: dict[str, type[Detector]] = {
    detector.name: detector
    for detector in (
        ZScoreOutliers,
        IqrOutliers,
        DailySpendSpikes,
        Overdrafts,
        LoanPaymentAnomalies,
    )
}


def financial_anomalies(
    bank: Bank,
    detectors: Selection = None,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run the selected detectors, all five by default, and persist their findings with ``keep``.

    ``detectors`` lists names or maps them to parameters, as in ``{"zscore_outliers": {"z": 4}}``.
    Unknown names and invalid parameters raise ``ValueError`` before any work is done.
    """
    configs = select("detector", detectors, DETECTORS)
    selected = [DETECTORS[name](**params) for name, params in configs.items()]
    required_cols = [
        detector.ledger_columns for detector in selected if detector.ledger_columns
    ]
    with Workspace() as workspace:
        if len(required_cols) > 1 and not bank.free_of_copies:
            # Deduplicate once for all detectors, keeping only the columns they read.
            ledger = select_posted(
                bank.transactions, *sorted(set().union(*required_cols))
            )
            bank = bank.with_checked_ledger(workspace.materialize(ledger))
        findings = run_concurrently(
            bank.spark, [partial(detector.findings, bank) for detector in selected]
        )
        return keep(union_by_name(findings))


def _to_transaction_findings(
    df: DataFrame, anomaly: str, observed_col: str, baseline_col: str
) -> DataFrame:
    projected = df.select(
        "txn_id", truncate_to_day("ts").alias("day"), observed_col, baseline_col
    )
    return _to_findings(projected, lit(anomaly), "transaction")


def _to_findings(df: DataFrame, anomaly: Column, entity_type: str) -> DataFrame:
    """Map the first four columns (id, date, observed value, baseline) to the findings schema."""
    entity_id, on_date, observed, baseline = map(col, df.columns[:4])
    return df.select(
        anomaly.alias("anomaly"),
        lit(entity_type).alias("entity_type"),
        entity_id.alias("entity_id"),
        on_date.alias("on_date"),
        observed.cast("double").alias("observed"),
        baseline.cast("double").alias("baseline"),
    )
