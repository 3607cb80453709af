"""Tests for incremental jobs on a ledger that grows between runs."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from countinghouse import Bank
from countinghouse.operators.database.daily_totals import update_daily_totals
from countinghouse.operators.fraud.incremental import FLAGS, update_fraud_flags
from countinghouse.schema import TRANSACTIONS
from countinghouse.sources.bank import table_path
from countinghouse.sql import load_reference_sql
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb,
    collect_sorted_rows,
    txn,
    write_rows,
    write_tables,
)

JOBS = {
    "totals": (
        lambda *args: update_daily_totals(*args).drop("n_added"),
        f"SELECT * EXCLUDE (n_added) FROM ({load_reference_sql('incremental_daily_totals')})",
    ),
    "flags": (
        lambda *args: update_fraud_flags(*args).read(FLAGS),
        load_reference_sql("fraud_patterns"),
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_match_full_recompute(spark, tmp_path, side_by_side, name):
    rows = make_edge_case_tables()[TRANSACTIONS.name]
    Random(2).shuffle(rows)
    batch_size = len(rows) // 3
    max_booked_at = max(row["booked_at"] for row in rows[:batch_size])
    future_txn = txn(10**12, at(days=3), 300, booked_at=datetime(2999, 1, 1))
    tied_txn = txn(10**12 + 1, at(days=4), 900, booked_at=max_booked_at)
    batches = [
        ([*rows[:batch_size], future_txn], None),
        ([*rows[batch_size - 20 : 2 * batch_size], tied_txn], datetime(2024, 6, 1)),
        ([*rows[2 * batch_size :], *rows[:20], future_txn], None),
    ]
    all_rows = [*rows, future_txn, tied_txn]
    full_dir = write_tables(tmp_path / "whole", bank_transactions=all_rows)

    def check_job(name):
        (update, reference_sql), input_dir = JOBS[name], tmp_path / f"inbox of {name}"
        bank = Bank(spark, str(input_dir))
        for batch_id, (batch, booked_before) in enumerate(batches):
            path = Path(
                table_path(input_dir, TRANSACTIONS), f"day [{batch_id}].parquet"
            )
            write_rows(path, TRANSACTIONS, batch)
            result_df = update(bank, tmp_path / name, booked_before)
        assert_same_rows(result_df, run_duckdb(full_dir, reference_sql).fetchall())

    side_by_side(check_job)


def test_only_new_and_changed_files_are_read(spark, tmp_path, monkeypatch):
    ledger_dir = Path(table_path(tmp_path, TRANSACTIONS))
    files_read = []
    original_rows_in = Bank.rows_in

    def spy_rows_in(bank, spec, paths):
        files_read.append(sorted(Path(path).stem for path in paths))
        return original_rows_in(bank, spec, paths)

    def ingest(**files):
        for name, ids in files.items():
            write_rows(
                ledger_dir / f"{name}.parquet",
                TRANSACTIONS,
                [txn(n, at()) for n in ids],
            )
        return (
            update_daily_totals(Bank(spark, str(tmp_path)), tmp_path / "totals")
            .first()
            .n_txns
        )

    monkeypatch.setattr(Bank, "rows_in", spy_rows_in)
    assert [ingest(a=[1], b=[2]), ingest(c=[3, 2]), ingest(), ingest(a=[1, 4])] == [
        2,
        3,
        3,
        4,
    ]
    assert files_read == [["a", "b"], ["c"], ["a"]]


def test_incremental_update_supports_dataframe_source(spark, bank_of, tmp_path):
    ledger_df = bank_of(bank_transactions=[txn(n, at()) for n in range(3)]).transactions
    for source_df in (ledger_df.where("txn_id = 1"), ledger_df):
        totals_df = update_daily_totals(
            Bank(spark, {TRANSACTIONS.name: source_df}), tmp_path
        )
    assert collect_sorted_rows(totals_df.select("n_txns", "net_amount", "n_added")) == [
        (3, -30, 2)
    ]
