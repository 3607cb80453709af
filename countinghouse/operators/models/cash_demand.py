"""Forecast daily cash withdrawals per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.ledger import is_posted
from countinghouse.functions.money import coalesce_zero, safe_divide, total
from countinghouse.plans.ledger import select_unique_transactions
from countinghouse.schema import MONEY_TOTAL
from countinghouse.sources.bank import Bank

# Withdrawals are higher just after payday, in the first days of the month.
PAYDAYS = 3
# Weight of a region's own weekly seasonality when blended with the bank-wide seasonality.
REGION_SEASONALITY_WEIGHT = 0.5


def cash_demand_forecast(
    bank: Bank, since: date, first_day: date, last_day: date
) -> DataFrame:
    """Return ``actual`` and ``forecast`` per region and day, trained on ``[since, first_day)``.

    The forecast is the region's weekday mean, shrunk towards the bank-wide weekly seasonality and
    multiplied by the bank-wide payday or non-payday factor. After the daily aggregation, all steps
    operate on one row per region and day.
    """
    if not since + timedelta(weeks=1) <= first_day <= last_day:
        raise ValueError(
            "a forecast needs a week of history and at least one day to predict"
        )
    days = sequence(unix_date(lit(since)), unix_date(lit(last_day)))
    calendar = (
        bank.branches.select("region_name").distinct().withColumn("day", explode(days))
    )
    daily_totals = (
        calendar.withColumn("on_date", date_from_unix_date("day"))
        .join(
            _aggregate_daily_withdrawals(bank, since, last_day),
            ["region_name", "on_date"],
            "left",
        )
        .withColumn("actual", coalesce_zero("actual"))
    )
    train_actual = when(col("on_date") < first_day, col("actual"))
    region = col("region_name")
    weekday = dayofweek("on_date")

    def mean_by(*partition_cols: Column) -> Column:
        window = Window.partitionBy(*partition_cols)
        return safe_divide(
            F.sum(train_actual).over(window), count(train_actual).over(window)
        )

    def seasonal_factor(observed: Column, expected: Column) -> Column:
        return coalesce(safe_divide(observed, expected), lit(1.0))

    regional = mean_by(region, weekday)
    pooled = mean_by(region) * seasonal_factor(mean_by(weekday), mean_by())
    baseline = (
        REGION_SEASONALITY_WEIGHT * regional + (1 - REGION_SEASONALITY_WEIGHT) * pooled
    ).cast(MONEY_TOTAL)
    payday_window = Window.partitionBy(dayofmonth("on_date") <= PAYDAYS)
    expected = F.sum(when(train_actual.isNotNull(), col("usual"))).over(payday_window)
    return (
        daily_totals.withColumn("usual", baseline)
        .withColumn(
            "forecast",
            col("usual")
            * seasonal_factor(F.sum(train_actual).over(payday_window), expected),
        )
        .where(col("on_date") >= first_day)
        .select("region_name", "on_date", "actual", "forecast")
    )


def _aggregate_daily_withdrawals(
    bank: Bank, first_day: date, last_day: date
) -> DataFrame:
    day = truncate_to_day("ts")
    is_withdrawal = (
        is_posted() & (col("txn_type") == "withdrawal") & (col("amount") > 0)
    )
    predicate = is_withdrawal & day.between(first_day, last_day)
    account_regions = bank.accounts.join(bank.customers, "customer_id").join(
        bank.branches, "branch_id"
    )
    return (
        select_unique_transactions(
            bank.transactions, predicate, "account_id", day.alias("on_date"), "amount"
        )
        .groupBy("account_id", "on_date")
        .agg(total("amount").alias("amount"))
        .join(account_regions, "account_id")
        .groupBy("region_name", "on_date")
        .agg(total("amount").alias("actual"))
    )
