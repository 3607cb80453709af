"""Predict the probability that a loan becomes delinquent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, log, log1p, when
from pyspark.sql.types import DoubleType

from countinghouse.functions.money import safe_divide
from countinghouse.operators.models.classifier import feature_struct, train, with_scores
from countinghouse.operators.models.quality import report_metrics
from countinghouse.schema import ID, LOAN_STATUSES, columns
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Store, StoredTable

SCORES = StoredTable("scores", columns(loan_id=ID, score=DoubleType()))
REG_PARAM = 0.003

# Loan types and segments to one-hot encode; all other values share the baseline category.
LOAN_TYPES = ("personal", "auto", "home", "business", "education")
SEGMENTS = ("retail", "premium", "student", "business", "private")


def loan_delinquency_model(bank: Bank, folder: str, trained_before: date) -> DataFrame:
    """Train on loans issued before ``trained_before`` and score those issued on or after it.

    Writes the ``model``, the ``scores`` and the holdout ``quality`` metrics to ``folder``.
    """
    mean_balances = bank.accounts.groupBy("customer_id").agg(
        avg("balance").alias("mean_balance")
    )
    borrowers = bank.customers.select("customer_id", "segment").join(
        mean_balances, "customer_id", "full"
    )
    status = col("status")
    loans = bank.loans.join(borrowers, "customer_id", "left").select(
        "loan_id",
        (col("issued_on") >= trained_before).alias("is_later"),
        when(status.isin(*LOAN_STATUSES), status == "delinquent").alias("label"),
        feature_struct(_build_features()),
    )
    store = Store(bank.spark, folder)
    with Workspace() as workspace, store.commit() as commit:
        loans = workspace.materialize(loans)
        train(commit, loans.where(~col("is_later")).dropna(), REG_PARAM)
        commit.replace(SCORES, with_scores(commit, loans.where("is_later")))
        report_metrics(commit, commit.read(SCORES).join(loans, "loan_id"))
    return store.read(SCORES)


def _build_features() -> dict[str, Column]:
    balance = col("mean_balance")
    features = {
        "instalment": log(safe_divide("principal", "term_months")),
        "term": log("term_months"),
        "savings": when(balance <= 0, 0).otherwise(log1p(balance)),
        "no_savings": balance <= 0,
    }
    for column, categories in (("loan_type", LOAN_TYPES), ("segment", SEGMENTS)):
        for category in categories:
            features[f"{column}_{category}"] = col(column).rlike(
                rf"(?i)^\s*{category}\s*$"
            )
    return features
