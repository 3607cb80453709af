"""Transaction activity, inactive accounts and customer retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    lag,
    lead,
    lit,
    map_from_arrays,
    transform,
    trunc,
    when,
)

from countinghouse.functions.clock import (
    truncate_to_day,
    from_month_index,
    to_month_index,
)
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.ledger import is_posted
from countinghouse.functions.money import total
from countinghouse.parameters import validate_choice, validate_int
from countinghouse.plans.ledger import collect_ledger_months, select_posted
from countinghouse.sources.bank import Bank

GRAINS = ("day", "week", "month", "quarter", "year")
_RETENTION_STATUSES = ("new", "retained", "returned", "lapsed")


def transaction_activity(
    bank: Bank, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Return the posted transaction count, distinct accounts and total amount per period and type.

    Coarser grains are rolled up from daily totals and each account's set of active days, so
    additional grains need no additional shuffle of the ledger.
    """
    grains = [grains] if isinstance(grains, str) else list(dict.fromkeys(grains))
    if not grains:
        raise ValueError("choose at least one grain")

    def truncate_days(grain: str) -> Column:
        if validate_choice("grain", grain, GRAINS) == "day":
            return col("days")
        return array_distinct(transform("days", lambda day: trunc(day, grain)))

    day = truncate_to_day("ts").alias("day")
    daily_totals = (
        select_posted(bank.transactions, day, "txn_type", "amount")
        .groupBy("day", "txn_type")
        .agg(count("*").alias("n_txns"), total("amount").alias("amount"))
        .withColumn("days", array("day"))
    )
    active_days = (
        bank.transactions.where(is_posted())
        .groupBy("account_id", "txn_type")
        .agg(collect_set(day).alias("days"))
    )
    periods_by_grain = map_from_arrays(lit(grains), array(*map(truncate_days, grains)))
    return (
        union_by_name([daily_totals, active_days])
        .select("*", explode(periods_by_grain).alias("grain", "periods"))
        .withColumn("period", explode("periods"))
        .groupBy("grain", "period", "txn_type")
        .agg(
            F.sum("n_txns").alias("n_txns"),
            count("account_id").alias("n_accounts"),
            total("amount").alias("total_amount"),
        )
    )


def inactive_accounts(bank: Bank, as_of: date, min_idle_days: int = 90) -> DataFrame:
    """Return accounts that, on ``as_of``, were idle for at least ``min_idle_days`` or never used."""
    last_activity = (
        bank.transactions.where(is_posted() & (truncate_to_day("ts") <= as_of))
        .groupBy("account_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    idle_days = datediff(lit(as_of), truncate_to_day("last_ts")).cast("bigint")
    return (
        bank.accounts.join(last_activity, "account_id", "left")
        .where(
            idle_days.isNull()
            | (idle_days >= validate_int("min_idle_days", min_idle_days))
        )
        .select(
            "account_id",
            "customer_id",
            "balance",
            "last_ts",
            idle_days.alias("idle_days"),
        )
    )


def monthly_customer_retention(bank: Bank) -> DataFrame:
    """Count active, new, retained, returned and lapsed customers per month."""
    month = col("month")
    active_months = (
        bank.transactions.where(is_posted())
        .select("account_id", to_month_index("ts").alias("month"))
        .distinct()
        .join(bank.accounts.where(col("customer_id").isNotNull()), "account_id")
        .select("customer_id", "month")
        .distinct()
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_month = lag(month).over(customer_window)
    next_month = lead(month).over(customer_window)
    active_status = when(prev_month.isNull(), "new").when(
        prev_month == month - 1, "retained"
    )
    lapsed_status = when(~next_month.eqNullSafe(month + 1), "lapsed")
    status_by_month = create_map(
        month, active_status.otherwise("returned"), month + 1, lapsed_status
    )
    transitions = active_months.select(status_by_month.alias("moves")).select(
        explode("moves").alias("month", "kind")
    )
    status = col("kind")
    counts = transitions.groupBy("month").agg(
        count_if(status != "lapsed").alias("n_active"),
        *(count_if(status == name).alias(f"n_{name}") for name in _RETENTION_STATUSES),
    )
    return (
        bank.spark.range(1)
        .select(explode(collect_ledger_months(bank.transactions)).alias("month"))
        .join(counts, "month", "left")
        .fillna(0)
        .withColumn("month", from_month_index(month))
    )
