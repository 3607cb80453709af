"""Entry points that run each streaming job over all available extracts in a directory.

When rerun with the same ``output``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.sources.bank import Bank, find_extract
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.streaming import accounts, alerts, ledger
from countinghouse.streaming.runner import StreamJob, catch_up, read_file_stream


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest or quarantine incoming transactions and return counts per booking date."""
    return _run(ledger.LedgerIngest(), spark, data_dir, output)


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate attempts, decline rate and volume by hour and transaction type."""
    return _run(ledger.HourlyActivity(), spark, data_dir, output)


def stream_large_transaction_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on transactions of at least 200, enriched with customer and branch details."""
    return _run(
        alerts.LargeTransactionAlerts(Bank(spark, data_dir)), spark, data_dir, output
    )


def stream_high_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on an account's third and subsequent attempts within an hour."""
    return _run(alerts.VelocityAlerts(), spark, data_dir, output)


def stream_pass_through(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on debits that drain a deposit within a day."""
    return _run(alerts.PassThroughAlerts(), spark, data_dir, output)


def stream_decline_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of three or more declines, an indicator of card testing."""
    return _run(alerts.DeclineBursts(), spark, data_dir, output)


def stream_spend_spikes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on days when an account spends more than three times its recent baseline."""
    return _run(alerts.SpendSpikeAlerts(), spark, data_dir, output)


def stream_account_balances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the balances of all accounts from the transaction feed."""
    return _run(
        accounts.AccountBalances(Bank(spark, data_dir)), spark, data_dir, output
    )


def stream_top_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top ten customers by balance from the account change log."""
    return _run(accounts.TopCustomers(Bank(spark, data_dir)), spark, data_dir, output)


def _run(
    job: StreamJob, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    stream_df = read_file_stream(
        spark, job.source, *find_extract(spark, data_dir, job.source)
    )
    return catch_up(job, stream_df, resolve_output_folder(spark, output))
