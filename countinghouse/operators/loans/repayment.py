"""Loan repayment analytics. Loans are interest-free and due in equal monthly installments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from countinghouse.functions.clock import from_month_index, to_month_index
from countinghouse.functions.money import floor_div, coalesce_zero, safe_divide, total
from countinghouse.parameters import validate_int
from countinghouse.schema import MONEY_TOTAL, OPEN_LOAN_STATUSES
from countinghouse.sources.bank import Bank


def is_open() -> Column:
    return col("status").isin(*OPEN_LOAN_STATUSES)


def loan_exposure(bank: Bank) -> DataFrame:
    """Return each borrower's open loan balance. Overpaying one loan does not offset another."""
    payment_totals = bank.loan_payments.groupBy("loan_id").agg(
        F.sum("amount").alias("paid")
    )
    return (
        bank.loans.where(is_open())
        .join(payment_totals, "loan_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_open_loans"),
            total(_outstanding_principal()).alias("outstanding"),
        )
    )


def loan_arrears(bank: Bank, as_of: date) -> DataFrame:
    """Return the loans in arrears on ``as_of``, regardless of their recorded status."""
    n_due = col("n_due")
    term = col("term_months").cast("bigint")
    cents_due_half_up = floor_div(col("principal") * n_due * 200 + term, term * 2)
    arrears = (cents_due_half_up.cast(MONEY_TOTAL) / 100 - col("paid")).cast(
        MONEY_TOTAL
    )
    overdue_loans = _compute_repayment_status(bank, as_of).where(
        col("months_behind") >= 1
    )
    detail_cols = ("customer_id", "status", "n_due", "paid", "months_behind")
    return overdue_loans.select("loan_id", *detail_cols, arrears.alias("arrears"))


def loan_status_conflicts(
    bank: Bank, as_of: date, delinquent_after: int = 3
) -> DataFrame:
    """Return the loans whose payments contradict their recorded status, with their balances.

    These loans distort the delinquency rate and exposure, which rely on the status. ``conflict``
    is ``closed_but_owing``, ``open_but_repaid``, ``delinquent_but_current``, or
    ``active_but_behind`` (at least ``delinquent_after`` months in arrears).
    """
    status = col("status")
    months_behind = col("months_behind")
    outstanding = col("outstanding")
    is_delinquent = months_behind >= validate_int("delinquent_after", delinquent_after)
    conflict = (
        when((status == "closed") & (outstanding > 0), "closed_but_owing")
        .when(is_open() & (outstanding == 0), "open_but_repaid")
        .when((status == "delinquent") & (months_behind == 0), "delinquent_but_current")
        .when((status == "active") & is_delinquent, "active_but_behind")
    )
    return (
        _compute_repayment_status(bank, as_of)
        .withColumn("outstanding", _outstanding_principal().cast(MONEY_TOTAL))
        .select(
            "loan_id",
            "customer_id",
            status,
            conflict.alias("conflict"),
            months_behind,
            outstanding,
        )
        .dropna(subset="conflict")
    )


def loan_book_by_month(bank: Bank, as_of: date) -> DataFrame:
    """Return outstanding loan count and principal by type at each month end up to ``as_of``."""
    outstanding = col("principal") - col("paid")
    return (
        _build_month_end_snapshots(bank, _get_issued_loans(bank, as_of), as_of)
        .where(outstanding > 0)
        .groupBy("month", "loan_type")
        .agg(count("*").alias("n_loans"), total(outstanding).alias("outstanding"))
        .withColumn("month", from_month_index(col("month")))
    )


def loan_roll_rates(bank: Bank, as_of: date) -> DataFrame:
    """Return monthly transition counts and roll rates between repayment states."""
    principal = col("principal")
    paid = col("paid")
    behind = col("behind")
    # Scale months behind by the principal to keep comparisons exact and avoid a decimal division.
    scaled_months_behind = _installments_due(col("month")) * principal - paid * col(
        "term_months"
    )
    state = (
        when(paid >= principal, "repaid")
        .when(behind <= 0, "current")
        .when(behind <= principal, "behind_1")
        .when(behind <= principal * 2, "behind_2")
        .otherwise("behind_3_plus")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    from_state_window = Window.partitionBy("month", "from_state")
    return (
        _build_month_end_snapshots(
            bank, _get_issued_loans(bank, as_of).where(col("term_months") > 0), as_of
        )
        .withColumn("behind", scaled_months_behind)
        .withColumn("to_state", state)
        .withColumn("from_state", lag("to_state").over(loan_window))
        .where(col("from_state").isNotNull())
        .groupBy("month", "from_state", "to_state")
        .agg(count("*").alias("n_loans"))
        .withColumn(
            "roll_rate",
            safe_divide("n_loans", F.sum("n_loans").over(from_state_window)),
        )
        .withColumn("month", from_month_index(col("month")))
    )


def loan_vintage_curves(bank: Bank, as_of: date) -> DataFrame:
    """Return the cumulative share of principal repaid by issue month and loan age in months."""
    loans = _get_issued_loans(bank, as_of)
    age_at_payment = greatest(col("month") - col("issue_month"), lit(0))
    paid_by_age = (
        _aggregate_monthly_payments(bank, as_of)
        .join(loans, "loan_id")
        .groupBy("issue_month", age_at_payment.alias("age_months"))
        .agg(F.sum("amount").alias("amount"))
    )
    ages = sequence(lit(0), to_month_index(lit(as_of)) - col("issue_month"))
    repaid = coalesce_zero(
        F.sum("amount").over(Window.partitionBy("issue_month").orderBy("age_months"))
    )
    return (
        loans.groupBy("issue_month")
        .agg(count("*").alias("n_loans"), total("principal").alias("total_principal"))
        .withColumn("age_months", explode(ages))
        .join(paid_by_age, ["issue_month", "age_months"], "left")
        .withColumn("repaid", repaid)
        .select(
            from_month_index(col("issue_month")).alias("vintage"),
            col("age_months").cast("bigint"),
            "n_loans",
            "total_principal",
            "repaid",
            safe_divide("repaid", "total_principal").alias("repaid_share"),
        )
    )


def _get_issued_loans(bank: Bank, as_of: date) -> DataFrame:
    loans = bank.loans.where((col("principal") > 0) & (col("issued_on") <= as_of))
    return loans.withColumn("issue_month", to_month_index("issued_on"))


def _get_payments_as_of(bank: Bank, as_of: date) -> DataFrame:
    return bank.loan_payments.where(col("paid_on") <= as_of)


def _compute_repayment_status(bank: Bank, as_of: date) -> DataFrame:
    """Return loans that have a schedule, with ``n_due``, ``paid`` and ``months_behind`` on ``as_of``."""
    payment_totals = (
        _get_payments_as_of(bank, as_of)
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("paid"))
    )
    return (
        _get_issued_loans(bank, as_of)
        .where(col("term_months") > 0)
        .join(payment_totals, "loan_id", "left")
        .withColumns(
            {
                "n_due": _installments_due(to_month_index(lit(as_of))),
                "paid": coalesce_zero("paid"),
            }
        )
        .withColumn("months_behind", _months_behind())
    )


def _aggregate_monthly_payments(bank: Bank, as_of: date) -> DataFrame:
    grouped = _get_payments_as_of(bank, as_of).groupBy(
        "loan_id", to_month_index("paid_on").alias("month")
    )
    return grouped.agg(total("amount").alias("amount"))


def _build_month_end_snapshots(bank: Bank, loans: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan and ``month`` since issue, with cumulative ``paid`` at month end.

    Each loan is joined as a single row with a map of its monthly totals and exploded into months
    afterwards, which avoids shuffling the much larger set of loan-month rows.
    """
    payment_histories = (
        _aggregate_monthly_payments(bank, as_of)
        .groupBy("loan_id")
        .agg(
            map_from_entries(collect_list(struct("month", "amount"))).alias("paid_in"),
            F.min("month").alias("first_paid"),
        )
    )
    months = sequence(least("issue_month", "first_paid"), to_month_index(lit(as_of)))
    cumulative_window = Window.partitionBy("loan_id").orderBy("month")
    return (
        loans.join(payment_histories, "loan_id", "left")
        .withColumn("month", explode(months))
        .withColumn(
            "paid",
            coalesce_zero(
                F.sum(try_element_at("paid_in", "month")).over(cumulative_window)
            ),
        )
        .where(col("month") >= col("issue_month"))
    )


def _installments_due(month: Column) -> Column:
    """Count the installments due by the end of ``month``; the first is due the month after issue."""
    return least(month - col("issue_month"), col("term_months")).cast("bigint")


def _months_behind() -> Column:
    """Count the installments due but not fully paid; 0 for a loan on or ahead of schedule."""
    n_paid = floor_div(
        least("paid", "principal") * col("term_months"), col("principal")
    )
    return greatest(col("n_due") - n_paid, lit(0))


def _outstanding_principal() -> Column:
    return greatest(col("principal") - coalesce_zero("paid"), lit(0))
