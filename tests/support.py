"""Helpers for building test tables and comparing query results."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from countinghouse.schema import ALL_TABLES
from countinghouse.sources.bank import table_path
from countinghouse.sources.filesystem import Location
from countinghouse.sql import load_reference_sql

START = datetime(2024, 1, 1)
TICK = timedelta(microseconds=1)

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def at(**offset):
    return START + timedelta(**offset)


def money(amount):
    return None if amount is None else Decimal(str(amount))


def txn(
    txn_id,
    ts,
    amount=10,
    kind="purchase",
    account=1,
    status="posted",
    to=None,
    **overrides,
):
    """Build a ledger row. ``booked_at`` defaults to the event time ``ts``."""
    return {
        "txn_id": txn_id,
        "account_id": account,
        "ts": ts,
        "txn_type": kind,
        "status": status,
        "amount": money(amount),
        "counterparty_id": to,
        "booked_at": ts,
        "memo": None,
        **overrides,
    }


def transfer(txn_id, sender, receiver, ts=START, amount=500):
    return txn(txn_id, ts, amount, "transfer", sender, to=receiver)


def write_rows(path, spec, rows):
    """Write dicts, or tuples in column order, as one Parquet file. Missing values are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_tables(data_dir, **tables):
    assert set(tables) <= {spec.name for spec in ALL_TABLES}
    for spec in ALL_TABLES:
        write_rows(table_path(data_dir, spec), spec, tables.get(spec.name, []))
    return str(data_dir)


def run_duckdb(data_dir, statement):
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    conn = duckdb.connect()
    for spec in ALL_TABLES:
        conn.sql(
            f"CREATE VIEW {spec.name} AS SELECT * FROM '{table_path(data_dir, spec)}'"
        )
    return conn.sql(statement)


def collect_sorted_rows(df):
    """Collect the rows as tuples, sorted by their non-float values."""
    return _sort_rows(df.collect())


def assert_same_rows(df, expected):
    """Assert that rows are equal, ignoring order. Only floats are compared with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} is not {expected_row}"


def assert_matches_sql(df, data_dir, query_name):
    """Assert that the schema and rows match the named reference SQL, and return the row count."""
    expected = run_duckdb(data_dir, load_reference_sql(query_name))
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (c, _SPARK_TYPES.get(t, t)) for c, t in zip(expected.columns, types)
    ]
    rows = expected.fetchall()
    assert_same_rows(df, rows)
    return len(rows)


@contextmanager
def stop_before_commit(to=""):
    """Simulate a failure of the enclosed job after it writes its files but before it commits.

    Only commits to a path that contains ``to`` are affected.
    """
    original_create_text = Location.create_text

    def failing_create_text(path, text):
        if to in str(path):
            raise RuntimeError("stopped by the test")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Location, "create_text", failing_create_text)
        yield


def _sort_rows(rows):
    def sort_key(row):
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, rows), key=sort_key)
