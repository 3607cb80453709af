"""Anomaly reports over a folder of extracts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.anomalies import audit, detectors
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.sources.tables import publish


def financial_anomalies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all five anomaly detectors and publish their findings."""
    publish_findings = partial(publish, path=resolve_output_folder(spark, output))
    return detectors.financial_anomalies(Bank(spark, data_dir), keep=publish_findings)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts more than three standard deviations from their account's mean."""
    return detectors.ZScoreOutliers().findings(Bank(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts outside the exact IQR fences of their transaction type."""
    return detectors.IqrOutliers().findings(Bank(spark, data_dir))


def daily_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which an account spent over three times its trailing seven-day mean."""
    return detectors.DailySpendSpikes().findings(Bank(spark, data_dir))


def overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that took an account's balance below zero."""
    return detectors.Overdrafts().findings(Bank(spark, data_dir))


def loan_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans that were overpaid or had payments before their issue date."""
    return detectors.LoanPaymentAnomalies().findings(Bank(spark, data_dir))


def benford_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leading-digit distribution of amounts with Benford's law."""
    return audit.benford_profile(Bank(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose balances do not reconcile with the ledger."""
    return audit.balance_reconciliation(Bank(spark, data_dir))


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and lowest balance of every overdraft period."""
    return audit.overdraft_spells(Bank(spark, data_dir))


def peer_group_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose monthly spend is far above their segment's median."""
    return audit.peer_group_outliers(Bank(spark, data_dir))
