"""Evaluation metrics for binary classification scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull
from pyspark.sql.types import DoubleType, LongType

from countinghouse.functions.money import safe_divide
from countinghouse.plans.timeline import WindowFrame, Timeline, running_sum
from countinghouse.schema import columns
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Commit, StoredTable

MODEL_METRICS = StoredTable(
    "quality",
    columns(n_positive=LongType(), n_negative=LongType(), area_under_roc=DoubleType()),
)

_log = logging.getLogger(__name__)


def roc_summary(scored_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row with the class counts and ROC AUC. Null labels and scores are ignored."""
    label = col("label")
    positives = col("positives")
    negatives = col("negatives")
    curve = scored_df.dropna(subset="score").groupBy("score")
    curve = curve.agg(
        count_if(label).alias("positives"), count_if(~label).alias("negatives")
    )
    by_score = Timeline.of(workspace.save(curve), [], ["score"])
    curve = by_score.with_running(
        below=running_sum(negatives, WindowFrame.BEFORE)
    ).rows()
    negatives_outranked = col("below") + negatives / 2
    return curve.withColumn("wins", positives * negatives_outranked).agg(
        zeroifnull(F.sum(positives)).alias("n_positive"),
        zeroifnull(F.sum(negatives)).alias("n_negative"),
        safe_divide(
            safe_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
        ).alias("area_under_roc"),
    )


def report_metrics(commit: Commit, scored_df: DataFrame) -> None:
    """Save the :func:`roc_summary` alongside the scores and log it."""
    with Workspace() as workspace:
        commit.replace(MODEL_METRICS, roc_summary(scored_df, workspace))
    if _log.isEnabledFor(logging.INFO):
        summary = commit.read(MODEL_METRICS).first().asDict()
        _log.info("quality of the scores in %s: %s", commit.folder, summary)
