"""Detect transfer cycles that return money to the originating account."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from countinghouse.functions.clock import time_bucket
from countinghouse.parameters import Number, parse_hours
from countinghouse.plans.ledger import select_transfers
from countinghouse.plans.timeline import Timeline, running_max, running_sum
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace, materialize

# Event roles, in sort order for equal timestamps: each leg must be strictly later than the previous
# one, but the third leg may fall exactly on the deadline set by the first.
_THIRD, _SECOND, _FIRST, _DEADLINE = range(4)
_TRIANGLE_KEY = ["period", "x", "y", "z"]
_LEG_ENDPOINTS = {_FIRST: ("x", "y"), _SECOND: ("y", "z"), _THIRD: ("z", "x")}
_EXPLODE_CHUNK_SIZE = 4096


def transfer_cycles(bank: Bank, hours: Number = 168) -> DataFrame:
    """Find every time-ordered transfer cycle X -> Y -> Z -> X that completes within ``hours``.

    A direct self-join would cross join a hub's incoming and outgoing transfers. Instead, time is
    split into overlapping periods of twice ``hours``, and account triangles are found per period.
    Each cycle is assigned to the period whose first half contains its first transfer.

    A single pass numbers the transfers on each triangle edge and computes the range of sequence
    numbers that can follow each transfer and still complete the cycle in time. Transfers are then
    joined on sequence number, so every joined pair is part of a cycle.
    """
    span = parse_hours("hours", hours)
    with Workspace() as workspace:
        bucket = time_bucket(col("ts"), span)
        transfers = workspace.materialize(select_transfers(bank.transactions, "ts"))
        legs = transfers.withColumn("period", explode(array(bucket, bucket - 1)))
        time_range = struct(
            F.min("ts").alias("since"), F.max("ts").alias("until")
        ).alias("used")
        edges = workspace.materialize(
            legs.groupBy("period", "src", "dst").agg(time_range)
        )
        triangles = _filter_triangles_by_time(
            _find_triangles(edges.drop("used"), workspace), edges, span
        )
        events = workspace.materialize(
            _build_leg_events(workspace.materialize(triangles), legs, span)
        )
        return _match_cycles(materialize(_add_leg_counts(events)))


def _filter_triangles_by_time(
    triangles: DataFrame, edges: DataFrame, span: timedelta
) -> DataFrame:
    """Keep triangles whose edge time ranges allow a cycle within ``span``."""
    for role, endpoints in _LEG_ENDPOINTS.items():
        triangles = triangles.join(
            edges.toDF("period", *endpoints, f"used_{role}"), ["period", *endpoints]
        )
    first, second, third = (col(f"used_{role}") for role in _LEG_ENDPOINTS)
    is_ordered = (first.since < second.until) & (second.since < third.until)
    return triangles.where(is_ordered & (third.since <= first.until + span)).select(
        *_TRIANGLE_KEY
    )


def _build_leg_events(
    triangles: DataFrame, legs: DataFrame, span: timedelta
) -> DataFrame:
    """Return each triangle's transfers tagged with a ``role``, plus a deadline event per first leg."""
    role, ts = col("role"), col("ts")
    triangle_edges = (
        struct(lit(role).alias("role"), col(src).alias("src"), col(dst).alias("dst"))
        for role, (src, dst) in _LEG_ENDPOINTS.items()
    )
    roles = when(role == _FIRST, lit([_FIRST, _DEADLINE])).otherwise(array(role))
    return (
        triangles.select("*", inline(array(*triangle_edges)))
        .join(legs, ["period", "src", "dst"])
        .where((role != _FIRST) | (time_bucket(ts, span) == col("period")))
        .select(*_TRIANGLE_KEY, "txn_id", "ts", explode(roles).alias("role"))
        .withColumn("at", when(role == _DEADLINE, ts + span).otherwise(ts))
    )


def _add_leg_counts(events: DataFrame) -> DataFrame:
    """Add running counts of second legs, third legs, and second legs followed by a third leg."""
    role = col("role")
    return (
        Timeline.of(events, _TRIANGLE_KEY, ["at", "role", "txn_id"])
        .with_running(
            n_seconds=running_sum((role == _SECOND).cast("int")),
            n_thirds=running_sum((role == _THIRD).cast("int")),
        )
        .with_running(n_followed=running_max(when(role == _THIRD, col("n_seconds"))))
        .rows()
    )


def _match_cycles(events: DataFrame) -> DataFrame:
    def select_role(role: int, **columns: str) -> DataFrame:
        aliased = (col(column).alias(name) for name, column in columns.items())
        return events.where(col("role") == role).select(*_TRIANGLE_KEY, *aliased)

    first_legs = select_role(
        _FIRST, first_txn_id="txn_id", started_at="ts", seconds_before="n_seconds"
    )
    deadlines = select_role(
        _DEADLINE, first_txn_id="txn_id", seconds="n_followed", thirds="n_thirds"
    )
    second_legs = select_role(
        _SECOND, second_txn_id="txn_id", number="n_seconds", thirds_before="n_thirds"
    )
    third_legs = select_role(
        _THIRD, third_txn_id="txn_id", number="n_thirds", ended_at="ts"
    )
    cycles = first_legs.join(deadlines, [*_TRIANGLE_KEY, "first_txn_id"])
    for name, next_legs in (("seconds", second_legs), ("thirds", third_legs)):
        exploded = _explode_range(cycles, col(f"{name}_before") + 1, col(name))
        cycles = exploded.join(next_legs, [*_TRIANGLE_KEY, "number"])
    id_columns = ["first_txn_id", "second_txn_id", "third_txn_id"]
    return cycles.select(
        *id_columns, col("x").alias("account_id"), "started_at", "ended_at"
    )


def _explode_range(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one per ``number`` in ``[first, last]``, in chunks to bound array size."""
    chunk_starts = explode(sequence(first, last, lit(_EXPLODE_CHUNK_SIZE)))
    numbers = sequence("number", least(last, col("number") + _EXPLODE_CHUNK_SIZE - 1))
    chunks = df.where(first <= last).withColumn("number", chunk_starts)
    return chunks.withColumn("number", explode(numbers))


def _find_triangles(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``period, x, y, z`` for all three rotations of each directed triangle.

    Each triangle is enumerated from its lowest-degree account, using only edges to higher-degree
    accounts. A hub has almost no such edges, which avoids a quadratic self-join on its edges.
    """
    endpoints = create_map("src", lit(True), "dst", lit(False))
    degrees = workspace.materialize(
        edges.select("period", explode(endpoints).alias("account", "sends"))
        .groupBy("period", "account")
        .agg(count("*").alias("degree"), count_if("sends").alias("n_out"))
        .where(col("n_out").between(1, col("degree") - 1))
        .select("period", "account", struct("degree", "account").alias("rank"))
    )
    ranked = edges
    for endpoint in ("src", "dst"):
        ranked = ranked.join(
            degrees.toDF("period", endpoint, f"{endpoint}_rank"), ["period", endpoint]
        )
    ranked = workspace.materialize(
        ranked.selectExpr(*edges.columns, "src_rank < dst_rank AS ascends")
    )

    def alias_endpoints(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.select("period", col("src").alias(src), col("dst").alias(dst))

    is_ascending = col("ascends")
    rotations = [
        struct(*(col(old).alias(new) for old, new in zip(order, "xyz")))
        for order in ("xyz", "yzx", "zxy")
    ]
    return (
        alias_endpoints(ranked.where(is_ascending), "x", "y")
        .join(alias_endpoints(ranked.where(~is_ascending), "z", "x"), ["period", "x"])
        .join(alias_endpoints(ranked, "y", "z"), ["period", "y", "z"], "left_semi")
        .select("period", inline(array(*rotations)))
    )
