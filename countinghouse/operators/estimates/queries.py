"""Approximate query entry points for a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.estimates import sketches
from countinghouse.sources.bank import Bank


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts outside the IQR bounds computed from approximate quartiles."""
    return sketches.approx_iqr_outliers(Bank(spark, data_dir))


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance percentiles per customer segment."""
    return sketches.approx_balance_percentiles(Bank(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active account counts over trailing 1-, 7- and 30-day windows."""
    return sketches.approx_active_accounts(Bank(spark, data_dir))


def approx_frequent_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparties with at least 0.5% of all payments and estimate their distinct payers."""
    return sketches.approx_frequent_counterparties(Bank(spark, data_dir))
