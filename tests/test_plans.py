"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from countinghouse.catalog import QUERIES
from countinghouse.session import GROUP_ROWS_SETTING
from countinghouse.sources import scratch


@pytest.fixture
def plan_of(spark, sample_dir, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "rule_precision",
        "loan_mix_by_segment",
        "average_daily_balance",
        "overdraft_spells",
        "duplicate_customers",
        "well_off_delinquents",
        "transfer_cycles",
    ],
)
def test_no_cross_joins_or_python_udfs(plan_of, tiny_groups, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", plan_of(name)
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("large_transactions")
    assert (
        "EqualTo(status,posted)" in plan and "GreaterThanOrEqual(amount,200.00)" in plan
    )
    assert "memo" not in plan


def test_top_n_queries_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_customers_by_balance")
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_customers_per_group"))


@pytest.mark.parametrize(
    "name, n_carrying_scans",
    [("high_velocity", 0), ("running_balance", 1), ("repeat_payments", 1)],
)
def test_full_ledger_is_shuffled_once_when_skewed_keys_are_split(
    plan_of, setting, name, n_carrying_scans
):
    setting(GROUP_ROWS_SETTING, "20")
    setting("spark.sql.shuffle.partitions", "400")
    plan = plan_of(name)
    main_plan, *broadcast_plans = plan.split("BroadcastExchange")
    assert "_own" in main_plan and "SinglePartition" not in plan
    assert (
        main_plan.count("Exchange")
        == len(re.findall("FileScan .*bank_transactions", main_plan))
        == 1
    )
    assert len(broadcast_plans) == n_carrying_scans
    assert all(re.search(r"Filter .*xxhash64", subplan) for subplan in broadcast_plans)


def test_time_and_amount_matching_shares_shuffle_with_deduplication(
    plan_of, tiny_groups
):
    plan = plan_of("pass_through")
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan


def test_ten_rules_and_attempt_count_share_four_ledger_scans(plan_of):
    assert len(re.findall("FileScan .*bank_transactions", plan_of("kpi_summary"))) == 4


@pytest.mark.parametrize(
    "name",
    ["account_centrality", "circular_flow_groups", "transfer_cycles", "iqr_outliers"],
)
def test_unreferenced_scratch_tables_are_cleaned_up(
    spark, awkward_dir, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    referenced_tables = {
        path.split("/")[-2] for path in QUERIES[name](spark, awkward_dir).inputFiles()
    }
    assert {folder.name for folder in tmp_path.iterdir()} <= referenced_tables
