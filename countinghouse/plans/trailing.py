"""Counts and sums over a trailing time window ending at each row.

Spark recomputes a sliding range frame for every row, which is quadratic on a high-volume account.
Both functions here need only one sort and one linear pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct

from countinghouse.plans.sampled import SampledFrame
from countinghouse.plans.timeline import Timeline, running_sum

_ENTERS, _IS_READ, _LEAVES = range(3)


def nth_latest_time(timeline: Timeline, n: int) -> Column:
    """Return the ``ts`` of the ``n``-th latest row up to the current timestamp, including ties.

    A trailing window contains at least ``n`` rows if and only if it includes that timestamp.
    The timeline must be ordered by ``ts`` first, with ``lags`` and ``leads`` of ``n - 1``.
    """
    range_window = timeline.window.orderBy("ts").rangeBetween(
        Window.unboundedPreceding, 0
    )
    return F.max(lag("ts", n - 1).over(timeline.window)).over(range_window)


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    **weights: Column | tuple[Column, Column],
) -> DataFrame:
    """Add the sum of each weight over the key's rows with ``ts`` in ``[ts - duration, ts]``.

    ``rows`` must be unique by ``txn_id``. Each row's weight is added to a running sum at its
    timestamp and subtracted ``duration`` later. Pass an ``(added, subtracted)`` pair to specify
    the two values separately.
    """
    ts, null = col("ts"), lit(None)
    weight_pairs = {
        name: w if isinstance(w, tuple) else (w, w) for name, w in weights.items()
    }
    payload_cols = [
        name for name in rows.columns if name not in (*keys, "txn_id", "ts")
    ]

    def build_event(
        phase: int, event_time: Column, deltas: dict[str, Column]
    ) -> Column:
        fields = {"_phase": lit(phase), "ts": event_time}
        fields |= {
            name: col(name) if phase == _IS_READ else null for name in payload_cols
        }
        fields |= {f"_{name}": deltas.get(name, null) for name in weight_pairs}
        return struct(*(value.alias(name) for name, value in fields.items()))

    events = array(
        build_event(
            _ENTERS, ts, {name: added for name, (added, _) in weight_pairs.items()}
        ),
        build_event(_IS_READ, ts, {}),
        build_event(
            _LEAVES,
            ts + duration,
            {name: -subtracted for name, (_, subtracted) in weight_pairs.items()},
        ),
    )
    exploded_events = SampledFrame.of(rows).select(*keys, "txn_id", inline(events))
    timeline = Timeline.of(exploded_events, keys, ["ts", "_phase", "txn_id"])
    running_totals = timeline.with_running(
        **{name: running_sum(f"_{name}") for name in weight_pairs}
    ).rows()
    return running_totals.where(col("_phase") == _IS_READ).select(
        *rows.columns, *weight_pairs
    )
