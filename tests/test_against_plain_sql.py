"""Tests that each query returns the same result as its reference SQL."""

import pytest

from countinghouse.catalog import QUERIES
from countinghouse.sql import has_reference_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    def check(name):
        assert (
            assert_matches_sql(QUERIES[name](spark, sample_dir), sample_dir, name) > 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_split_groups(
    spark, awkward_dir, tiny_groups, side_by_side, name
):
    def check(name):
        assert (
            assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, name) > 0
        )

    side_by_side(check)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, side_by_side, name):
    def check(name):
        result_df = QUERIES[name](spark, empty_dir)
        if has_reference_sql(name):
            assert_matches_sql(result_df, empty_dir, name)
        else:
            assert result_df.collect() == []

    side_by_side(check)
