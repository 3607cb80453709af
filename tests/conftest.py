from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from countinghouse import Bank, build_session
from countinghouse.session import GROUP_ROWS_SETTING
from countinghouse.sources.scratch import SHARED_FOLDER_SETTING
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_groups(setting):
    """Lower the per-task row limit so that every group-splitting code path is exercised."""
    setting(GROUP_ROWS_SETTING, "3")


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture
def side_by_side(request, started_cases):
    """Run ``check(name)`` concurrently for all selected cases and report this case's result.

    On small tables, Spark scheduling overhead dominates job runtime, so this saves minutes.
    """

    def run(check):
        test_func = request.function
        if test_func not in started_cases:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(max_workers=5) as pool:
                started_cases[test_func] = {
                    name: pool.submit(check, name) for name in names
                }
        started_cases[test_func][request.node.callspec.params["name"]].result()

    return run


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bank_of(spark, tmp_path_factory):
    """Return a factory that builds a ``Bank`` from lists of rows. Omitted tables are empty."""
    return lambda **tables: Bank(
        spark, write_tables(tmp_path_factory.mktemp("bank"), **tables)
    )
