"""Weighted PageRank with a guaranteed per-node error bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, when, zeroifnull

from countinghouse.functions.frames import skew_join_key, union_by_name
from countinghouse.functions.money import safe_divide
from countinghouse.session import get_max_group_rows
from countinghouse.sources.scratch import Workspace, save

STEPS_PER_CHECKPOINT = 8


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return ``node, score`` for a graph of distinct ``src, dst`` pairs with positive ``weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly, which only scales the
    solution. This therefore iterates ``score = 1 + damping * incoming`` and normalises once at the
    end. When no score increases by more than ``e`` in an iteration, each is within a relative
    error of ``e`` of its limit.
    """
    with Workspace() as workspace:
        raw_scores = save(
            _run_power_iteration(edges, damping, tolerance, workspace),
            total=F.sum("score"),
        )
    normalised_score = col("score") / lit(raw_scores.figures["total"])
    return raw_scores.rows.select("src", normalised_score).toDF("node", "score")


def _run_power_iteration(
    edges: DataFrame, damping: float, tolerance: float, workspace: Workspace
) -> DataFrame:
    edges = workspace.materialize(edges)
    endpoint_weights = create_map("src", "weight", "dst", lit(None))
    nodes = workspace.save(
        edges.select(explode(endpoint_weights).alias("src", "weight"))
        .groupBy("src")
        .agg(F.sum("weight").alias("sent"), count("weight").alias("n_edges")),
        most_edges=zeroifnull(F.max("n_edges")),
    )
    damped_weight = (safe_divide("weight", "sent") * damping).alias("share")
    # Self-loops with a null share keep every node and its previous score in the aggregation.
    self_loops = nodes.rows.select("src", col("src").alias("dst"))
    weighted_edges = edges.join(nodes.rows, "src").select("src", "dst", damped_weight)
    links = workspace.materialize(union_by_name([weighted_edges, self_loops]))

    is_skewed = nodes.figures["most_edges"] > get_max_group_rows(edges.sparkSession)
    dst_key = skew_join_key("dst") if is_skewed else col("dst")
    score = col("score")
    score_aggs = (
        dst_key.alias("src"),
        (1 + zeroifnull(F.sum(score * col("share")))).alias("score"),
        F.max(when(col("share").isNull(), score)).alias("before"),
    )

    def propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
        return (
            scores.join(transitions, "src").groupBy("dst").agg(*score_aggs).drop("dst")
        )

    # Sinks do not affect other nodes, so they are scored once, after convergence.
    initial_scores = nodes.rows.withColumn("score", lit(1.0))
    non_sinks = initial_scores.where("n_edges > 0")
    sinks = initial_scores.where("n_edges = 0")
    non_sink_links = workspace.materialize(
        links.join(non_sinks.selectExpr("src AS dst"), "dst", "semi")
    )
    scores, previous_checkpoint = non_sinks, None
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = propagate_scores(scores, non_sink_links)
        checkpoint = workspace.save(
            scores, growth=zeroifnull(F.max(score - col("before")))
        )
        if previous_checkpoint:
            previous_checkpoint.discard()
        scores, previous_checkpoint = checkpoint.rows, checkpoint
        if checkpoint.figures["growth"] <= tolerance / (1 + tolerance):
            return propagate_scores(union_by_name([scores, sinks]), links)
