"""Sessionization: merge intervals that are close in time into episodes of any length."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from countinghouse.functions.clock import time_bucket


def merge_episodes(
    pieces: DataFrame, key: str, gap: timedelta, **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into episodes.

    Each row of ``pieces`` is an interval from ``started_at`` to ``ended_at``, such as a point event
    or a previously merged episode. ``measures`` maps each other column to an aggregate function
    that can be reapplied to its own partial results, such as ``F.sum``. Returns one row per episode
    with the key, both timestamps and the measures.

    Intervals that start in the same time bucket of length ``gap`` always share an episode, so they
    are pre-aggregated before the shuffle. Even for a hot key, the window processes at most one row
    per bucket.
    """
    agg_funcs = {"started_at": F.min, "ended_at": F.max, **measures}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucket = time_bucket(col("started_at"), gap).alias("stretch")
    bucketed = pieces.groupBy(key, bucket).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("stretch")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = bucketed.withColumn(
        "follows_gap", col("started_at") > prev_max_end + gap
    )
    with_episode_id = with_gap_flag.withColumn(
        "episode", count_if("follows_gap").over(window)
    )
    return with_episode_id.groupBy(key, "episode").agg(*agg_exprs).drop("episode")
