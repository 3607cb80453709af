"""Database job entry points for a directory of extracts. Jobs write their tables to ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countinghouse.operators.database import (
    account_changes,
    adhoc,
    daily_totals,
    export,
    feeds,
    integrity,
    loading,
    posting,
)
from countinghouse.periods import LAST_MONTH_START
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.sources.tables import publish


def load_bank(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the validated database and reconcile it against the raw rows."""
    return loading.load_bank(
        Bank(spark, data_dir), resolve_output_folder(spark, output)
    )


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, not-null, code, sign and foreign key violations per table."""
    return integrity.integrity_violations(Bank(spark, data_dir))


def export_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ledger as Parquet and gzipped CSV and JSON; return the files' control totals."""
    bank = Bank(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    return export.compute_control_totals(
        export.export_ledger(bank, output_dir, gzip_text=True)
    )


def well_off_delinquents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delinquent borrowers at or above their branch's mean balance via parameterised SQL."""
    args = {"loan_status": "delinquent"}
    return adhoc.run_bank_sql(
        Bank(spark, data_dir), adhoc.HIGH_BALANCE_BORROWERS_SQL, args
    )


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV feed into typed records and quarantine invalid lines."""
    lines_df = Bank(spark, data_dir).feed.where(col("file_format") == "csv")
    return feeds.ingest_feed(lines_df, resolve_output_folder(spark, output))


def ingest_json_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON feed into typed records and quarantine invalid lines."""
    lines_df = Bank(spark, data_dir).feed.where(col("file_format") == "json")
    return feeds.ingest_feed(lines_df, resolve_output_folder(spark, output))


def post_transaction_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post the feed to the ledger and return each account's posting counts and new balance."""
    store = posting.post_transaction_feed(
        Bank(spark, data_dir), resolve_output_folder(spark, output)
    )
    return store.read(posting.BALANCES).select(
        "account_id", "n_inserted", "n_replaced", col("balance").alias("new_balance")
    )


def merge_account_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the stored accounts table and return the result."""
    output_dir = resolve_output_folder(spark, output)
    return account_changes.merge_account_changes(Bank(spark, data_dir), output_dir)


def account_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each account with its validity period (SCD Type 2)."""
    history_df = account_changes.account_history(Bank(spark, data_dir))
    return publish(history_df, resolve_output_folder(spark, output))


def incremental_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily account totals, then update them with the last month's bookings."""
    bank = Bank(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    daily_totals.update_daily_totals(bank, output_dir, booked_before=LAST_MONTH_START)
    return daily_totals.update_daily_totals(bank, output_dir)
