"""Entry points for management reports over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.reports import analysis, summaries
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.sources.tables import publish


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs for customers, balances, loans and the flagged attempt rate."""
    return summaries.kpi_summary(Bank(spark, data_dir))


def customer_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per customer with holdings, debt and activity."""
    return publish(
        summaries.customer_overview(Bank(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of performance metrics per branch."""
    return summaries.branch_scorecard(Bank(spark, data_dir))


def full_analysis_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the validated database and the five main reports, resuming any interrupted run."""
    return analysis.run_analysis(spark, data_dir, resolve_output_folder(spark, output))
