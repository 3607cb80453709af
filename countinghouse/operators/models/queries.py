"""Model training and scoring over a directory of data extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse import periods
from countinghouse.operators.models import (
    cash_demand,
    clusters,
    delinquency,
    fraud_scores,
    unusual,
)
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder


def fraud_score_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return fraud probabilities for attempts from May onwards, trained on earlier reviews."""
    bank = Bank(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return fraud_scores.fraud_score_model(bank, folder, periods.FRAUD_TRAINING_END)


def loan_delinquency_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return delinquency probabilities for loans from 2023 onwards, trained on earlier loans."""
    bank = Bank(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    return delinquency.loan_delinquency_model(bank, folder, periods.LOAN_TRAINING_END)


def unusual_transaction_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an anomaly score for each attempt, with the top 1% flagged."""
    return unusual.unusual_transaction_scores(
        Bank(spark, data_dir), resolve_output_folder(spark, output)
    )


def account_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five clusters, with its distance from the centroid."""
    return clusters.account_behaviour_clusters(Bank(spark, data_dir))


def cash_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual cash withdrawals per region for each day of the last month."""
    date_bounds = (
        periods.PERIOD_START,
        periods.LAST_MONTH_START.date(),
        periods.REPORT_DATE,
    )
    return cash_demand.cash_demand_forecast(Bank(spark, data_dir), *date_bounds)
