"""Fraud report entry points for a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators.fraud import casework, incremental, schemes, screening
from countinghouse.periods import LAST_MONTH_START
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import resolve_output_folder
from countinghouse.sources.tables import publish


def fraud_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all ten fraud rules and write the resulting flags."""
    return publish(
        screening.fraud_patterns(Bank(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posted transactions of at least 200."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["large_transactions"])


def high_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts that are at least the account's third within an hour."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["high_velocity"])


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-duplicates of the previous debit to the same counterparty within three days."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["repeat_payments"])


def structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeated cash transactions just under 100 within 24 hours."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["structuring"])


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits of 90% to 100% of a deposit received in the previous 24 hours."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["pass_through"])


def declines_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag posted debits that immediately follow two declined attempts."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["declines_then_success"])


def dormant_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions of at least 100 after two days of inactivity."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["dormant_reactivation"])


def off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag debits of at least 100 between midnight and 05:00."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["off_hours"])


def new_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an account's first transfer to a counterparty if the amount is at least 100."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["new_counterparty"])


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers back to an account that sent money in the previous seven days."""
    return screening.fraud_patterns(Bank(spark, data_dir), ["round_trip_transfers"])


def incremental_fraud_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the flags added or withdrawn by incrementally loading the last month's bookings."""
    bank = Bank(spark, data_dir)
    output_dir = resolve_output_folder(spark, output)
    incremental.update_fraud_flags(bank, output_dir, booked_before=LAST_MONTH_START)
    return incremental.update_fraud_flags(bank, output_dir).read(
        incremental.LATEST_CHANGES
    )


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk accounts."""
    return casework.account_risk(screening.fraud_patterns(Bank(spark, data_dir)))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flags into one case per account and episode."""
    return casework.alert_cases(screening.fraud_patterns(Bank(spark, data_dir)))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each rule."""
    bank = Bank(spark, data_dir)
    return casework.rule_precision(bank, screening.fraud_patterns(bank))


def confirmed_fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise confirmed fraud counts and posted amounts by transaction type and hour."""
    return casework.confirmed_fraud_profile(Bank(spark, data_dir))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and confirmed fraud for 12 parameter combinations of the velocity rule."""
    return casework.threshold_backtest(Bank(spark, data_dir))


def customer_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cash transactions just under 100 that one customer spreads across several accounts."""
    return schemes.customer_structuring(Bank(spark, data_dir))


def funnel_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that receive funds from five or more senders and forward most by the next day."""
    return schemes.funnel_accounts(Bank(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants whose customers had their first confirmed fraud within 30 days of a purchase."""
    return schemes.compromised_merchants(Bank(spark, data_dir))
