"""Unsupervised anomaly detection for transaction attempts."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, hour, lit

from countinghouse.operators.models.behaviour import build_attempt_features
from countinghouse.operators.models.fraud_scores import SCORES
from countinghouse.operators.models.quality import report_metrics
from countinghouse.parameters import Number, parse_decimal
from countinghouse.plans.timeline import Timeline, running_sum
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import save
from countinghouse.sources.store import Store

# For amounts, only the upper tail is anomalous; for the other features, any rare value is.
_ONE_SIDED_FEATURES = ("size", "relative_size")
_SKETCH_ERROR = 0.002


def unusual_transaction_scores(
    bank: Bank, folder: str, unusual_share: Number = 0.01
) -> DataFrame:
    """Compute an anomaly score for each attempt and flag the top ``unusual_share`` fraction.

    The model is one histogram for each of four features: the amount, the amount and the time since
    the previous attempt relative to the account's baseline, and the hour. The score is the sum of
    the features' negative log frequencies. Writes ``scores`` and ``quality`` metrics to ``folder``.
    """
    share = min(parse_decimal("unusual_share", unusual_share), 1)
    bins = {
        "size": floor(col("size") * 10),
        "relative_size": floor(col("relative_size") * 10),
        "relative_gap": floor(col("relative_gap") * 2),
        "hour": hour("ts").cast("bigint"),
    }
    features_df = build_attempt_features(bank.transactions)
    binned = save(features_df.withColumns(bins).select("txn_id", "account_id", *bins))
    store = Store(bank.spark, folder)
    with store.commit() as commit:
        scored_df = binned.rows.withColumn(
            "score", _build_anomaly_score(binned.rows, list(bins))
        )
        commit.replace(SCORES, scored_df)
        scores = commit.read(SCORES)
        labels = bank.fraud_reviews.withColumnRenamed("is_fraud", "label")
        report_metrics(commit, scores.join(labels, "txn_id"))
    binned.discard()
    n_unusual = math.ceil(binned.n_rows * share)
    return scores.withColumn(
        "is_unusual", _is_in_top_n(scores, n_unusual, binned.n_rows)
    )


def _build_anomaly_score(binned_df: DataFrame, feature_names: list[str]) -> Column:
    """Fit the histograms and build the score. Log-scale bins number a few hundred at most."""
    histograms: dict[str, dict[int, int]] = defaultdict(dict)
    counts_df = (
        binned_df.unpivot([], feature_names, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    for feature, bin_id, count in sorted(counts_df.collect()):
        histograms[feature][bin_id] = count
    score = lit(0.0)
    for feature, histogram in histograms.items():
        min_bin, n_total = min(histogram), sum(histogram.values())
        bin_counts = [
            histogram.get(bin_id, 0) for bin_id in range(min_bin, max(histogram) + 1)
        ]
        if feature in _ONE_SIDED_FEATURES:
            bin_counts = [sum(bin_counts[i:]) for i in range(len(bin_counts))]
        neg_log_probs = lit([math.log(n_total / max(count, 1)) for count in bin_counts])
        score += neg_log_probs[(col(feature) - min_bin).cast("int")]
    return score


def _is_in_top_n(scores: DataFrame, n: int, n_total: int) -> Column:
    """Return whether a row is in the top ``n`` by descending score, then ascending ``txn_id``.

    An approximate quantile gives a threshold that at least ``n`` rows meet, and only those rows
    are ranked exactly.
    """
    if not n:
        return lit(False)
    lower_quantile = max(1 - n / n_total - 2 * _SKETCH_ERROR, 0.0)
    (threshold,) = scores.approxQuantile("score", [lower_quantile], _SKETCH_ERROR)
    score = col("score")
    candidates = scores.where(score >= threshold).withColumn("lack", -score)
    by_score_desc = Timeline.of(candidates, [], ["lack", "txn_id"])
    ranked = by_score_desc.with_running(place=running_sum(lit(1)))
    nth_row = ranked.rows().where(col("place") == n).first()
    return (score > nth_row.score) | (
        (score == nth_row.score) & (col("txn_id") <= nth_row.txn_id)
    )
