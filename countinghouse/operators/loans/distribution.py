"""Loan portfolio composition. All loans are included, regardless of status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, grouping_id, lit, pmod

from countinghouse.functions.clock import truncate_to_month
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.money import safe_divide, total
from countinghouse.parameters import Number, parse_decimal, validate_choice
from countinghouse.schema import BRANCHES, CUSTOMERS, LOANS, MONEY_TOTAL
from countinghouse.sources.bank import Bank


def loan_distribution(bank: Bank, by: Sequence[str] = ("loan_type",)) -> DataFrame:
    """Return loan count and principal sum, mean and share by loan, customer or branch columns."""
    by = [by] if isinstance(by, str) else list(dict.fromkeys(by))
    portfolio_principal = bank.loans.agg(F.sum("principal")).scalar()
    grouped = _compute_partial_totals(bank, by).groupBy(*by)
    return grouped.agg(
        *_merge_total_aggs(),
        safe_divide(F.sum("total_principal"), F.sum("n_priced")).alias("avg_principal"),
    ).withColumn("principal_share", safe_divide("total_principal", portfolio_principal))


def loan_rollup(bank: Bank) -> DataFrame:
    """Return loan totals per branch (``level`` 0), per region (1) and for the whole bank (3)."""
    group_cols = ["region_name", "branch_name"]
    subtotals = (
        _compute_partial_totals(bank, group_cols)
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(grouping_id().alias("level"), *_merge_total_aggs())
    )
    # Unlike a rollup's grand total, a global aggregate returns a row even when there are no loans.
    return union_by_name(
        [subtotals, bank.loans.agg(lit(3).alias("level"), *_total_aggs())]
    )


def loan_size_histogram(bank: Bank, width: Number = 50_000) -> DataFrame:
    """Return loan totals per principal bucket ``[bucket_start, bucket_start + width)``."""
    principal = col("principal")
    bucket_start = principal - pmod(
        principal.cast(MONEY_TOTAL), lit(parse_decimal("width", width, 0.01))
    )
    return bank.loans.groupBy(bucket_start.cast(MONEY_TOTAL).alias("bucket_start")).agg(
        *_total_aggs()
    )


def loan_trend(bank: Bank) -> DataFrame:
    """Return new lending per month and its growth over the previous calendar month."""
    monthly_totals = bank.loans.groupBy(
        truncate_to_month("issued_on").alias("month")
    ).agg(*_total_aggs())
    previous_totals = monthly_totals.select(
        add_months("month", 1).alias("month"), col("total_principal").alias("before")
    )
    return (
        monthly_totals.join(previous_totals, "month", "left")
        .withColumn("growth", safe_divide("total_principal", "before") - 1)
        .drop("before")
    )


def _total_aggs() -> list[Column]:
    return [count("*").alias("n_loans"), total("principal").alias("total_principal")]


def _merge_total_aggs() -> list[Column]:
    return [
        F.sum("n_loans").alias("n_loans"),
        total("total_principal").alias("total_principal"),
    ]


def _compute_partial_totals(bank: Bank, by: Sequence[str]) -> DataFrame:
    """Return partial loan totals with the ``by`` columns, joining only the required tables.

    Loans are pre-aggregated per borrower, so a borrower with many loans does not skew the join.
    """
    for name in by:
        validate_choice(
            "column",
            name,
            dict.fromkeys(LOANS.columns + CUSTOMERS.columns + BRANCHES.columns),
        )
    dimension_cols = set(by) - set(LOANS.columns)
    required_cols = {*by, "customer_id"} if dimension_cols else set(by)
    grouped = bank.loans.groupBy(
        *(name for name in LOANS.columns if name in required_cols)
    )
    partial_totals = grouped.agg(*_total_aggs(), count("principal").alias("n_priced"))
    if dimension_cols:
        partial_totals = partial_totals.join(bank.customers, "customer_id", "left")
    if dimension_cols - set(CUSTOMERS.columns):
        partial_totals = partial_totals.join(bank.branches, "branch_id", "left")
    return partial_totals
