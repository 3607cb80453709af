"""Entry points for network analyses over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.networks import cycles, groups, tracing
from countinghouse.sources.bank import Bank


def transfer_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-transfer cycles that return money to the original sender within a week."""
    return cycles.transfer_cycles(Bank(spark, data_dir))


def transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components over transfers of at least 200."""
    return groups.transfer_networks(Bank(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (strongly connected components) over transfers of at least 200."""
    return groups.circular_flow_groups(Bank(spark, data_dir))


def account_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank, weighted by transfer amount."""
    return groups.account_centrality(Bank(spark, data_dir))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer to each other."""
    return groups.transfer_communities(Bank(spark, data_dir))


def hops_from_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count from confirmed fraud over transfers of at least 100."""
    return tracing.hops_from_fraud(Bank(spark, data_dir))


def trace_fraud_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from confirmed fraudulent transfers through downstream transfers."""
    return tracing.trace_fraud_funds(Bank(spark, data_dir))
