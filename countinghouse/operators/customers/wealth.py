"""Customer balance totals, rankings and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from countinghouse.functions.money import floor_div, safe_divide, total
from countinghouse.operators.customers.statements import monthly_statements
from countinghouse.parameters import validate_choice, validate_int
from countinghouse.plans.ranking import rank_top_n
from countinghouse.plans.timeline import WindowFrame, Timeline, running_sum
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize, save


def customer_balances(bank: Bank) -> DataFrame:
    """Return each customer who owns an account, with ``n_accounts`` and ``total_balance``."""
    totals_df = bank.accounts.groupBy("customer_id").agg(
        count("*").alias("n_accounts"), total("balance").alias("total_balance")
    )
    return bank.customers.drop("born_on").join(totals_df, "customer_id")


def richest(balances_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``total_balance``, breaking ties by lowest customer id."""
    return rank_top_n(
        balances_df, n, desc_nulls_last("total_balance"), asc("customer_id")
    )


def top_customers_by_balance(bank: Bank, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by total balance, with their rank in ``place``."""
    return richest(customer_balances(bank), n)


def top_customers_per_group(bank: Bank, by: str = "branch_id", n: int = 3) -> DataFrame:
    """Return the top ``n`` customers by balance in each branch or segment, including ties.

    Spark also applies the rank limit before the shuffle, so large groups are not fully sorted.
    """
    group_window = Window.partitionBy(
        validate_choice("group", by, ("branch_id", "segment"))
    )
    rank = F.rank().over(group_window.orderBy(desc_nulls_last("total_balance")))
    ranked_df = customer_balances(bank).withColumn("balance_rank", rank)
    top_df = ranked_df.where(col("balance_rank") <= validate_int("n", n))
    return top_df.withColumn("balance_rank", col("balance_rank").cast("bigint"))


def top_customers_by_month(bank: Bank, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by month-end balance, with their previous month's rank.

    The previous rank can be far outside the top ``n``. It is computed by counting the customers
    ahead of each top customer, which avoids ranking all customers.
    """
    owners_df = bank.accounts.where(col("balance").isNotNull()).select(
        "account_id", "customer_id"
    )
    totals_df = materialize(
        monthly_statements(bank)
        .join(owners_df.join(bank.customers, "customer_id", "left_semi"), "account_id")
        .groupBy("month", "customer_id")
        .agg(
            total("end_balance").alias("total_balance"),
            total("start_balance").alias("earlier"),
        )
    )
    rank_window = Window.partitionBy("month").orderBy(
        desc("total_balance"), "customer_id"
    )
    ranked_df = totals_df.withColumn("place", row_number().over(rank_window))
    top_df = materialize(ranked_df.where(col("place") <= validate_int("n", n)))

    previous_totals_df = totals_df.select(
        add_months("month", 1).alias("month"),
        col("customer_id").alias("rival_id"),
        col("total_balance").alias("rival_balance"),
    )
    is_tied = col("rival_balance") == col("earlier")
    ranks_at_or_above = (col("rival_balance") > col("earlier")) | (
        is_tied & (col("rival_id") <= col("customer_id"))
    )
    previous_ranks_df = (
        previous_totals_df.join(top_df, "month")
        .where(ranks_at_or_above)
        .groupBy("month", "place")
        .agg(count("*").alias("previous_place"))
    )
    return top_df.join(previous_ranks_df, ["month", "place"], "left").select(
        "month",
        col("place").cast("bigint"),
        "customer_id",
        "total_balance",
        "previous_place",
    )


def balance_concentration(bank: Bank, n_bands: int = 100) -> DataFrame:
    """Return the cumulative share of deposits per equal-sized band of customers.

    Only customers with a positive total balance are included, highest balances first.
    """
    positive_df = customer_balances(bank).where(col("total_balance") > 0)
    saved_balances = save(
        positive_df.select(
            "customer_id", "total_balance", (-col("total_balance")).alias("lack")
        )
    )
    ranked_df = (
        Timeline.of(saved_balances.rows, [], ["lack", "customer_id"])
        .with_running(n_ahead=running_sum(lit(1), WindowFrame.BEFORE))
        .rows()
    )
    band = 1 + floor_div(
        col("n_ahead") * validate_int("n_bands", n_bands), lit(saved_balances.n_rows)
    )
    bands_df = ranked_df.groupBy(band.alias("band")).agg(
        count("*").alias("n_customers"),
        total("total_balance").alias("total_balance"),
        F.min("total_balance").alias("min_balance"),
    )
    balance_sum = F.sum("total_balance")
    share = safe_divide(
        balance_sum.over(Window.orderBy("band")), balance_sum.over(Window.partitionBy())
    )
    return bands_df.withColumn("cumulative_share", share)
