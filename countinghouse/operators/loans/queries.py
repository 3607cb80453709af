"""Loan reports over a directory of data extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.loans import distribution, repayment
from countinghouse.periods import REPORT_DATE
from countinghouse.sources.bank import Bank


def loan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, principal and principal share per loan type."""
    return distribution.loan_distribution(Bank(spark, data_dir))


def loan_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count, principal and principal share per region, customer segment and status."""
    by = ("region_name", "segment", "status")
    return distribution.loan_distribution(Bank(spark, data_dir), by)


def loan_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan totals per principal bucket of width 50,000."""
    return distribution.loan_size_histogram(Bank(spark, data_dir))


def loan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan totals per branch, per region and for the whole bank."""
    return distribution.loan_rollup(Bank(spark, data_dir))


def loan_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly new lending and its month-over-month growth."""
    return distribution.loan_trend(Bank(spark, data_dir))


def loan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's outstanding principal on open loans."""
    return repayment.loan_exposure(Bank(spark, data_dir))


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans in arrears on the report date, with the amount overdue."""
    return repayment.loan_arrears(Bank(spark, data_dir), REPORT_DATE)


def loan_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans whose payments contradict their recorded status."""
    return repayment.loan_status_conflicts(Bank(spark, data_dir), REPORT_DATE)


def loan_book_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding principal per loan type at each month end."""
    return repayment.loan_book_by_month(Bank(spark, data_dir), REPORT_DATE)


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly loan transitions between the current, behind and repaid states."""
    return repayment.loan_roll_rates(Bank(spark, data_dir), REPORT_DATE)


def loan_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of principal repaid by issue month and loan age."""
    return repayment.loan_vintage_curves(Bank(spark, data_dir), REPORT_DATE)
