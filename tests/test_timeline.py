"""Test split windows, trailing sums, quantiles, episodes and forwarding against brute-force results."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, lit, row_number, when

from countinghouse.plans.episodes import merge_episodes
from countinghouse.plans.forwarding import ForwardingMatcher
from countinghouse.plans.quantiles import exact_quantiles
from countinghouse.plans.timeline import (
    WindowFrame,
    Timeline,
    running_max,
    running_min,
    running_sum,
)
from countinghouse.plans.trailing import with_trailing_sums
from countinghouse.session import GROUP_ROWS_SETTING
from tests.support import TICK, assert_same_rows, at, money, collect_sorted_rows

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("n_rows, group_rows", [(25, 1), (600, 3), (600, 10_000)])
def test_split_windows_match_unsplit_windows(spark, setting, n_rows, group_rows):
    setting(GROUP_ROWS_SETTING, str(group_rows))
    rng = Random(n_rows)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{i % 9}"]), i, rng.choice([None, -3, 1, i]))
        for i in range(n_rows)
    ]
    df = spark.createDataFrame(
        rows + rng.choices(rows, k=n_rows), "k string, i long, v long"
    )
    timeline = Timeline.of(df, ["k"], ["i"], lags=3, leads=2, drop_copies=True)
    result = timeline.with_columns(
        back=lag("i", 3).over(timeline.window), ahead=lead("i", 2).over(timeline.window)
    ).with_running(
        total=running_sum("v"),
        most_before=running_max("v", WindowFrame.BEFORE),
        least_after=running_min("v", WindowFrame.AFTER),
    )

    expected = []
    for key, i, value in rows:
        preceding = [row for row in rows if row[0] == key and row[1] < i]
        following = [row for row in rows if row[0] == key and row[1] > i]
        lag_value = preceding[-3][1] if len(preceding) >= 3 else None
        lead_value = following[1][1] if len(following) >= 2 else None
        total = sum(v or 0 for *_, v in preceding) + (value or 0)
        max_preceding = max((v for *_, v in preceding if v is not None), default=None)
        min_following = min((v for *_, v in following if v is not None), default=None)
        expected.append(
            (key, i, value, lag_value, lead_value, total, max_preceding, min_following)
        )
    assert_same_rows(result.rows(), expected)


def test_hot_key_with_tied_timestamps_is_split_across_window_partitions(spark, setting):
    setting(GROUP_ROWS_SETTING, "100")
    skewed_key = when(col("id") < 20_000, 0).otherwise(col("id"))
    df = spark.range(60_000).select(
        "id", skewed_key.alias("k"), lit(7).alias("instant")
    )
    timeline = Timeline.of(df, ["k"], ["instant", "id"])
    numbered_df = timeline.with_columns(place=row_number().over(timeline.window)).rows()
    assert numbered_df.agg(F.max("place")).first()[0] < 4_000


def test_deduplicates_when_a_third_of_rows_are_identical(spark, setting):
    setting(GROUP_ROWS_SETTING, "100")
    df = spark.range(9_000).select(greatest("id", lit(3_000)).alias("i"))
    timeline = Timeline.of(df, [], ["i"], drop_copies=True)
    numbered_df = timeline.with_running(place=running_sum(lit(1))).rows()
    assert collect_sorted_rows(numbered_df) == [
        (3_000 + n, n + 1) for n in range(6_000)
    ]


def test_trailing_sums_include_both_bounds_and_all_ties(spark, tiny_groups):
    rng = Random(1)
    rows = [
        (
            i,
            rng.choice([1, 1, 2]),
            at(minutes=30 * rng.randrange(9)) + TICK * (i % 2),
            i % 5,
        )
        for i in range(150)
    ]
    df = spark.createDataFrame(rows, "txn_id long, k long, ts timestamp_ntz, v long")
    expected = [
        (
            *row,
            sum(
                v
                for _, k, ts, v in rows
                if k == row[1] and row[2] - HOUR <= ts <= row[2]
            ),
        )
        for row in rows
    ]
    assert_same_rows(with_trailing_sums(df, ["k"], HOUR, total=col("v")), expected)


def test_quantiles_are_exact(spark, tiny_groups):
    rng = Random(2)
    extremes = [
        money("9999999999999999.99"),
        money("-9999999999999999.98"),
        money(0.01),
    ]
    groups = {
        n: [money(rng.randrange(-50, 50)) / 100 for _ in range(n)] for n in range(1, 9)
    }
    groups |= {None: [money(rng.randrange(90)) for _ in range(402)], 0: extremes}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "k int, v decimal(18,2)")
    probabilities = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "top": Decimal(1)}

    def compute_quantile(values, probability):
        position = Fraction(probability) * (len(values) - 1)
        sorted_values = [Fraction(value) for value in sorted(values)] + [0]
        low = sorted_values[int(position)]
        high = sorted_values[int(position) + 1]
        return low + (high - low) * (position % 1)

    expected = [
        (k, *(compute_quantile(v, p) for p in probabilities.values()))
        for k, v in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["k"], col("v"), **probabilities), expected)


def test_merge_episodes_combines_point_events_and_existing_episodes(spark):
    intervals = [
        (1, at(hours=0), at(hours=9), 5),
        (1, at(hours=3), at(hours=3), 1),
        (1, at(hours=10), at(hours=10), 1),
        (1, at(hours=11) + TICK, at(hours=11) + TICK, 1),
        (2, at(hours=10), at(hours=10), 1),
    ]
    schema = "k long, started_at timestamp_ntz, ended_at timestamp_ntz, n long"
    episodes_df = merge_episodes(
        spark.createDataFrame(intervals, schema), "k", HOUR, n=F.sum
    )
    assert collect_sorted_rows(episodes_df) == [
        (1, at(hours=0), at(hours=10), 7),
        *intervals[3:],
    ]


@pytest.fixture(params=[0.5, 0.9, 0.999, 1])
def crowded_flows(request, spark, tiny_groups):
    """Return a matcher, flows at and near its boundaries, and all matching (outflow, inflow) ID pairs."""
    rng = Random(3)
    matcher = ForwardingMatcher.within(1, request.param)
    cents = [-1, 0, 1, 2, 9, 10, 63, 64, 65, 128, 129, 899, 900, 999, 1000, 10**18 - 1]
    cents += [2**58 - 1, 2**58, 2**59 - 1, 2**59, 2**59 + 1, 9 * 10**17 - 1, 9 * 10**17]
    flows = [
        (
            i,
            rng.randrange(3),
            at(minutes=20 * rng.randrange(20)) + TICK * rng.randrange(2),
            Decimal(rng.choice(cents)).scaleb(-2),
            rng.random() < 0.4,
        )
        for i in range(1200)
    ]
    matches = {
        (out_id, in_id)
        for out_id, account, ts, amount, is_inflow in flows
        for in_id, in_account, in_ts, in_amount, in_is_inflow in flows
        if in_is_inflow and not is_inflow and account == in_account
        if ts - HOUR <= in_ts < ts
        and matcher.min_ratio * in_amount <= amount <= in_amount
    }
    base_schema = "txn_id long, account_id long, ts timestamp_ntz, amount decimal(18,2)"
    return (
        matcher,
        spark.createDataFrame(flows, f"{base_schema}, is_inflow boolean"),
        matches,
    )


def test_forwarding_returns_each_matched_outflow_exactly_once(crowded_flows):
    matcher, flows_df, matches = crowded_flows
    pairs = collect_sorted_rows(
        matcher.forwarded(flows_df).select("txn_id", "inflow_txn_id")
    )
    assert [out_id for out_id, _ in pairs] == sorted({out_id for out_id, _ in matches})
    assert set(pairs) <= matches


@pytest.mark.parametrize("few_inflows", [0, 1000])
def test_propagates_minimum_mark_to_matching_outflows(
    crowded_flows, monkeypatch, few_inflows
):
    monkeypatch.setattr("countinghouse.plans.forwarding.FEW_INFLOWS", few_inflows)
    matcher, flows_df, matches = crowded_flows
    grid_df = matcher.in_grid(flows_df)
    inflows_df = grid_df.where("is_inflow").withColumn("mark", col("txn_id"))
    marked_df = matcher.pass_on_marks(
        inflows_df, grid_df.where("NOT is_inflow"), inflows_df.count()
    )
    expected_min_marks = dict(sorted(matches, reverse=True))
    assert dict(marked_df.groupBy("txn_id").min("mark").collect()) == expected_min_marks
