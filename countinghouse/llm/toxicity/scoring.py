"""Score texts by their toxic passages.

By chance alone, a clean text of n words has about ``rate * n * exp(-decay * s)`` maximal segments
that score s or more (Karlin and Altschul, 1990). This is the segment's expectation (E-value), and a
segment with a small E-value is a significant passage. The negative log E-values of a text's
passages, relative to the cutoff, are summed and calibrated to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, log, log1p, size, transform

from countinghouse.functions.frames import union_by_name
from countinghouse.llm.learning import fit_platt_scaling
from countinghouse.llm.toxicity.lexicon import (
    Lexicon,
    train_lexicon,
    build_weighted_examples,
)
from countinghouse.llm.toxicity.segments import find_maximal_segments
from countinghouse.llm.words import WordBatch
from countinghouse.sources.scratch import Workspace


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the tail distribution of clean segment scores, and Platt scaling coefficients."""

    lexicon: Lexicon
    max_expectation: float
    log_rate: float
    decay: float
    slope: float = 0.0
    intercept: float = -1.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 1.0,
    min_log_odds: float = 2.5,
    min_support: float = 10.0,
    max_expectation: float = 0.1,
) -> ToxicityModel:
    """Train a model on all ``labels`` (``doc_id``, ``label`` 1 for toxic), using only text features.

    The tail distribution and the calibration are fitted on leave-one-out scores of the same texts.
    Duplicate rows share the weight of one row. With no examples, the model predicts nothing as toxic.
    """
    with Workspace() as workspace:
        examples = workspace.materialize(
            build_weighted_examples(docs, labels, workspace)
        )
        lexicon = train_lexicon(examples, prior, min_log_odds, min_support, workspace)
        segmented = workspace.materialize(
            union_by_name(
                _with_segments(examples.where(col("label") == label), lexicon, label)
                for label in (0, 1)
            ).drop("text")
        )
        tail_params = _fit_tail(segmented.where("label = 0"), min_log_odds)
        model = ToxicityModel(lexicon, max_expectation, *tail_params)
        # Bin the log-scale score in steps of 0.05, so few rows are collected for any corpus size.
        score_bin = (
            F.round(20 * _evidence_score(_filter_significant_passages(model), model))
            / 20
        )
        weight, label = col("weight"), col("label")
        counts = segmented.groupBy(score_bin).agg(
            F.sum(weight * label), F.sum(weight * (1 - label))
        )
        counts = np.array(counts.collect())
    if not len(counts):
        return model
    slope, intercept = fit_platt_scaling(*counts.T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``n_words``, ``passages``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    ``passages`` has ``start`` and ``end`` (code points, end exclusive), ``log_odds`` and
    ``log_expectation`` for every significant passage. Texts without any, such as null and empty
    ones, all get the same low score. If the lexicon is too large to send to the tasks, its rare
    words are looked up eagerly in a separate pass, so ``docs`` must be deterministic.
    """
    with_passages = _with_segments(docs, model.lexicon).withColumn(
        "passages", _filter_significant_passages(model)
    )
    margin = model.slope * _evidence_score(col("passages"), model) + model.intercept
    scored = with_passages.withColumn("score", 1 / (1 + exp(-margin)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _with_segments(docs: DataFrame, lexicon: Lexicon, *label: int) -> DataFrame:
    def extract_segments(words: WordBatch, scores: np.ndarray) -> dict:
        first, last, totals = find_maximal_segments(scores, words.bounds)
        segments = words.spans(first, last, log_odds=totals)
        return {"n_words": np.diff(words.bounds), "passages": segments}

    schema = (
        "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
    )
    return lexicon.with_scanned(docs, extract_segments, schema, *label)


def _fit_tail(clean_df: DataFrame, min_score: float) -> tuple[float, float]:
    """Fit the log rate and decay of scores above ``min_score``, with a pseudocount of one as prior."""
    excess = aggregate(
        "passages.log_odds", lit(0.0), lambda acc, score: acc + score - min_score
    )
    weighted_sums = (
        F.sum(col("weight") * x) for x in (col("n_words"), size("passages"), excess)
    )
    n_words, n_segments, total_excess = (
        1 + (x or 0) for x in clean_df.agg(*weighted_sums).first()
    )
    decay = n_segments / total_excess
    return math.log(n_segments / n_words) + decay * min_score, decay


def _filter_significant_passages(model: ToxicityModel) -> Column:
    def add_log_expectation(segment: Column) -> Column:
        log_expectation = (
            model.log_rate + log("n_words") - model.decay * segment.log_odds
        )
        return segment.withField("log_expectation", log_expectation)

    log_cutoff = math.log(model.max_expectation)
    return F.filter(
        transform("passages", add_log_expectation),
        lambda p: p.log_expectation <= log_cutoff,
    )


def _evidence_score(passages: Column, model: ToxicityModel) -> Column:
    log_cutoff = math.log(model.max_expectation)
    total = aggregate(
        passages, lit(0.0), lambda acc, p: acc + log_cutoff - p.log_expectation
    )
    return log1p(total)
