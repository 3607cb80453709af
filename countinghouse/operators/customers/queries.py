"""Customer and account reports over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.customers import activity, duplicates, statements, wealth
from countinghouse.periods import REPORT_DATE
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.sources.tables import publish


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count and total balance for each account holder."""
    return wealth.customer_balances(Bank(spark, data_dir))


def top_customers_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total balance."""
    return wealth.top_customers_by_balance(Bank(spark, data_dir))


def top_customers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by total balance in each branch, including ties."""
    return wealth.top_customers_per_group(Bank(spark, data_dir))


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers at each month end, with their previous month's rank."""
    return wealth.top_customers_by_month(Bank(spark, data_dir))


def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of deposits by customer percentile, highest balances first."""
    return wealth.balance_concentration(Bank(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account balance after each posted transaction."""
    return statements.running_balance(Bank(spark, data_dir))


def monthly_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's statement totals, partitioned by month."""
    statements_df = statements.monthly_statements(Bank(spark, data_dir))
    return publish(
        statements_df, resolve_output_folder(spark, output), partition_by=["month"]
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and minimum end-of-day balance per account and month."""
    return statements.average_daily_balance(Bank(spark, data_dir))


def transaction_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, active accounts and volume per type, by day, week and month."""
    return activity.transaction_activity(Bank(spark, data_dir))


def inactive_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that had been inactive for 90 days as of the report date."""
    return activity.inactive_accounts(Bank(spark, data_dir), REPORT_DATE)


def monthly_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, retained, reactivated and churned customers per month."""
    return activity.monthly_customer_retention(Bank(spark, data_dir))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer records that are likely duplicates."""
    return duplicates.duplicate_customers(Bank(spark, data_dir))
