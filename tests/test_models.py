"""Tests for model quality on held-out data, data leakage and reproducibility."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from countinghouse import Bank, Store
from countinghouse.catalog import QUERIES
from countinghouse.operators.models.cash_demand import cash_demand_forecast
from countinghouse.operators.models.clusters import (
    FEATURE_COLUMNS,
    account_behaviour_clusters,
)
from countinghouse.operators.models.delinquency import loan_delinquency_model
from countinghouse.operators.models.fraud_scores import (
    fraud_score_model,
    score_attempts,
)
from countinghouse.periods import FRAUD_TRAINING_END
from countinghouse.sql import load_reference_sql
from tests.awkward import make_edge_case_tables
from tests.support import assert_same_rows, at, run_duckdb, collect_sorted_rows, txn


def area_under_roc(scores, labels):
    labeled_keys = [key for key in scores if labels.get(key) is not None]
    ranks = pd.Series([scores[key] for key in labeled_keys]).rank().to_numpy()
    is_positive = np.array([labels[key] for key in labeled_keys])
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labeled_keys) - n_pos)
    )


def load_fraud_labels(folder):
    return dict(
        run_duckdb(folder, "SELECT txn_id, is_fraud FROM fraud_reviews").fetchall()
    )


def load_attempt_ids(folder, condition="true"):
    query = f"SELECT txn_id FROM ({load_reference_sql('attempts')}) WHERE {condition} ORDER BY 1"
    return [txn_id for (txn_id,) in run_duckdb(folder, query).fetchall()]


def assert_model_metrics(spark, output_dir, scores, labels, at_least):
    auc = area_under_roc(scores, labels)
    assert auc >= at_least
    reported_metrics = Store(spark, output_dir).read("quality").first()
    assert reported_metrics.area_under_roc == pytest.approx(auc, rel=1e-12)


def test_fraud_model_meets_auc_threshold_on_holdout(spark, sample_dir, tmp_path):
    rows = collect_sorted_rows(
        QUERIES["fraud_score_model"](spark, sample_dir, tmp_path)
    )
    assert [row[0] for row in rows] == load_attempt_ids(
        sample_dir, "ts >= '2024-05-01'"
    )
    scores = {txn_id: score for txn_id, _, score in rows}
    assert all(0 <= score <= 1 for score in scores.values())
    assert_model_metrics(
        spark, tmp_path, scores, load_fraud_labels(sample_dir), at_least=0.85
    )
    assert (
        collect_sorted_rows(
            score_attempts(Bank(spark, sample_dir), tmp_path, FRAUD_TRAINING_END)
        )
        == rows
    )


def test_fraud_model_does_not_leak_future_data(bank_of, tmp_path):
    tables = make_edge_case_tables()
    full_scores = collect_sorted_rows(
        fraud_score_model(bank_of(**tables), tmp_path / "full", FRAUD_TRAINING_END)
    )
    truncated_bank = bank_of(
        bank_transactions=[
            row for row in tables["bank_transactions"] if row["ts"] < at(days=150)
        ],
        fraud_reviews=[
            row for row in tables["fraud_reviews"] if row[1] < FRAUD_TRAINING_END
        ],
    )
    partial_scores = collect_sorted_rows(
        fraud_score_model(truncated_bank, tmp_path / "partial", FRAUD_TRAINING_END)
    )
    assert partial_scores and set(partial_scores) < set(full_scores)


def test_loan_model_meets_auc_threshold_on_holdout(spark, large_sample_dir, tmp_path):
    scores = dict(
        QUERIES["loan_delinquency_model"](spark, large_sample_dir, tmp_path).collect()
    )
    holdout_sql = "SELECT loan_id, status FROM loans WHERE issued_on >= '2023-01-01'"
    statuses = dict(run_duckdb(large_sample_dir, holdout_sql).fetchall())
    assert scores.keys() == statuses.keys()
    label_by_status = {"delinquent": True, "active": False, "closed": False}
    labels = {
        loan_id: label_by_status.get(status) for loan_id, status in statuses.items()
    }
    assert_model_metrics(spark, tmp_path, scores, labels, at_least=0.65)


def test_loan_model_does_not_leak_holdout_labels(bank_of, tmp_path):
    tables = make_edge_case_tables()
    cutoff = date(2024, 3, 1)
    scores = collect_sorted_rows(
        loan_delinquency_model(bank_of(**tables), tmp_path / "one", cutoff)
    )
    assert scores and all(0 <= score <= 1 for _, score in scores)
    tables["loans"] = [
        (*loan[:3], "closed", *loan[4:]) if loan[5] and loan[5] >= cutoff else loan
        for loan in tables["loans"]
    ]
    assert (
        collect_sorted_rows(
            loan_delinquency_model(bank_of(**tables), tmp_path / "other", cutoff)
        )
        == scores
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_anomaly_scores_flag_exactly_the_top_one_percent(
    spark, request, tiny_groups, tmp_path, data
):
    folder = request.getfixturevalue(data)
    rows = QUERIES["unusual_transaction_scores"](spark, folder, tmp_path).collect()
    assert sorted(row.txn_id for row in rows) == load_attempt_ids(folder)
    assert all(math.isfinite(row.score) for row in rows)
    flags = [
        row.is_unusual for row in sorted(rows, key=lambda row: (-row.score, row.txn_id))
    ]
    n_unusual = math.ceil(len(rows) / 100)
    assert flags == [True] * n_unusual + [False] * (len(rows) - n_unusual)


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir, tmp_path):
    result_df = QUERIES["unusual_transaction_scores"](spark, sample_dir, tmp_path)
    scores = dict(result_df.select("txn_id", "score").collect())
    assert_model_metrics(
        spark, tmp_path, scores, load_fraud_labels(sample_dir), at_least=0.7
    )


def test_clusters_are_compact_and_deterministic(spark, sample_dir):
    bank = Bank(spark, sample_dir)
    result_df = account_behaviour_clusters(bank)
    features_sql = f"""SELECT account_id, ln(count(*)), ln(avg(amount)),
                        count(*) FILTER (txn_type = 'deposit') / count(*),
                        count(*) FILTER (txn_type = 'transfer') / count(*)
                 FROM ({load_reference_sql("posted")}) WHERE amount > 0 GROUP BY account_id"""
    assert_same_rows(
        result_df.select("account_id", *FEATURE_COLUMNS),
        run_duckdb(sample_dir, features_sql).fetchall(),
    )

    result_pdf = pd.DataFrame(collect_sorted_rows(result_df), columns=result_df.columns)
    features = result_pdf[list(FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result_pdf.distance) == pytest.approx(
        distances[result_pdf.index, result_pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.95
    assert (result_pdf.distance**2).mean() <= 2.6

    repartitioned_bank = Bank(
        spark, {"bank_transactions": bank.transactions.repartition(5)}
    )
    assert_same_rows(
        account_behaviour_clusters(repartitioned_bank), result_df.collect()
    )


def test_identical_accounts_form_one_cluster(bank_of):
    bank = bank_of(bank_transactions=[txn(i, at(), 0.1, account=i) for i in range(3)])
    assert {row.distance for row in account_behaviour_clusters(bank).collect()} == {0}


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_cash_forecast_is_competitive_with_weekday_mean_baseline(spark, request, data):
    folder = request.getfixturevalue(data)
    daily_sql = f"""SELECT region_name, ts::DATE, sum(amount)
                FROM ({load_reference_sql("posted")}) JOIN accounts USING (account_id)
                JOIN customers USING (customer_id) JOIN branches USING (branch_id)
                WHERE txn_type = 'withdrawal' AND amount > 0 GROUP BY ALL"""
    withdrawals = defaultdict(
        int, {row[:2]: row[2] for row in run_duckdb(folder, daily_sql).fetchall()}
    )
    training_days = [date(2024, 1, 1) + timedelta(days=n) for n in range(152)]
    rows = QUERIES["cash_demand_forecast"](spark, folder).collect()
    assert len(rows) == 6 * 30
    error = baseline_error = 0
    for region, day, actual, forecast in rows:
        assert actual == withdrawals[region, day] and forecast >= 0
        weekday_amounts = [
            float(withdrawals[region, d])
            for d in training_days
            if d.weekday() == day.weekday()
        ]
        error += abs(float(actual) - forecast)
        baseline_error += abs(float(actual) - np.mean(weekday_amounts))
    assert error <= 1.05 * baseline_error


def test_cash_forecast_does_not_leak_forecast_period(bank_of):
    tables = make_edge_case_tables()
    june = (date(2024, 6, 1), date(2024, 6, 30))
    training_rows = [
        row for row in tables["bank_transactions"] if row["ts"].date() < june[0]
    ]
    full_bank = bank_of(**tables)
    truncated_bank = bank_of(**{**tables, "bank_transactions": training_rows})
    forecasts = (
        cash_demand_forecast(bank, date(2024, 1, 1), *june)
        for bank in (full_bank, truncated_bank)
    )
    with_june, without_june = (
        collect_sorted_rows(forecast.drop("actual")) for forecast in forecasts
    )
    assert with_june == without_june and len(with_june) == 3 * 30
