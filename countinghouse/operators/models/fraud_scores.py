"""Predict the fraud probability of transaction attempts, using fraud reviews as labels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, hour, least, lit
from pyspark.sql.types import DoubleType

from countinghouse.functions.clock import timestamp_literal
from countinghouse.functions.ledger import is_credit
from countinghouse.operators.models.behaviour import build_attempt_features
from countinghouse.operators.models.classifier import feature_struct, train, with_scores
from countinghouse.operators.models.quality import report_metrics
from countinghouse.schema import ID, columns
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Store, StoredTable

SCORES = StoredTable("scores", columns(txn_id=ID, account_id=ID, score=DoubleType()))
REG_PARAM = 0.01


def fraud_score_model(bank: Bank, folder: str, trained_before: datetime) -> DataFrame:
    """Train on labels known before ``trained_before`` and score all attempts at or after it.

    Writes the ``model``, the ``scores`` and the holdout ``quality`` metrics to ``folder``.
    """
    cutoff = timestamp_literal(trained_before)
    labels = bank.fraud_reviews.withColumnRenamed("is_fraud", "label").dropna()
    train_labels = labels.where(col("reviewed_at") < cutoff)
    is_holdout = col("ts") >= cutoff
    attempts = (
        build_attempt_features(bank.transactions)
        .join(train_labels, "txn_id", "left")
        .where(is_holdout | col("label").isNotNull())
        .select(
            "txn_id", "account_id", "ts", "label", feature_struct(_build_features())
        )
    )
    store = Store(bank.spark, folder)
    with Workspace() as workspace, store.commit() as commit:
        attempts = workspace.materialize(attempts)
        train(commit, attempts.where(~is_holdout), REG_PARAM)
        commit.replace(SCORES, with_scores(commit, attempts.where(is_holdout)))
        report_metrics(commit, commit.read(SCORES).join(labels, "txn_id"))
    return store.read(SCORES)


def score_attempts(bank: Bank, folder: str, since: datetime) -> DataFrame:
    """Score the attempts at or after ``since`` with the model saved in ``folder``."""
    attempts = build_attempt_features(bank.transactions).where(
        col("ts") >= timestamp_literal(since)
    )
    features_df = attempts.select(
        "txn_id", "account_id", feature_struct(_build_features())
    )
    return with_scores(Store(bank.spark, folder), features_df).select(
        *SCORES.schema.names
    )


def _build_features() -> dict[str, Column]:
    amount = col("amount")
    prev_deposit = col("deposit_before")
    size_excess = greatest("relative_size", lit(0.0))
    gap_shortfall = greatest(-col("relative_gap"), lit(0.0))
    is_cash = col("txn_type").isin("deposit", "withdrawal")
    drains_deposit = amount.between(prev_deposit * 0.9, prev_deposit) & (
        col("gap") <= timedelta(days=1)
    )
    return {
        "size": col("size"),
        "relative_size": col("relative_size"),
        "usual_gap": col("usual_gap"),
        "larger_than_usual": size_excess,
        "sooner_than_usual": gap_shortfall,
        "later_than_usual": greatest("relative_gap", lit(0.0)),
        "larger_and_sooner": size_excess * least(gap_shortfall, lit(6.0)),
        "at_night": hour("ts") < 5,
        "declined": col("declined"),
        "follows_decline": col("follows_decline"),
        "deposit": is_credit(),
        "transfer": col("txn_type") == "transfer",
        "withdrawal": col("txn_type") == "withdrawal",
        "multiple_of_ten": amount % 10 == 0,
        "just_under_cash_limit": is_cash & (amount >= 80) & (amount < 100),
        "drains_deposit": drains_deposit.eqNullSafe(True),
    }
