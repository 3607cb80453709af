"""Tests for database loads and updates, including failure recovery and idempotency."""

import re
from datetime import date, datetime

import pytest

from countinghouse import Bank, Store
from countinghouse.catalog import QUERIES
from countinghouse.operators.database import posting
from countinghouse.operators.database.account_changes import merge_account_changes
from countinghouse.operators.database.daily_totals import update_daily_totals
from countinghouse.operators.database.loading import (
    database_exists,
    load_bank,
    open_database,
    read_quarantine,
)
from countinghouse.operators.reports.analysis import run_analysis
from countinghouse.plans.ledger import select_posted
from countinghouse.schema import DATABASE_TABLES, TRANSACTIONS
from countinghouse.sources.bank import MissingColumnError, table_path
from countinghouse.sources.days import DateRanges
from countinghouse.sources.formats import build_writer
from countinghouse.sources.store import Commit
from countinghouse.sources.tables import table_exists
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    money,
    collect_sorted_rows,
    stop_before_commit,
    txn,
)


def make_sources(spark, folder, **overrides):
    bank = Bank(spark, folder)
    return {spec.name: bank.table(spec) for spec in DATABASE_TABLES} | overrides


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_load_is_independent_of_source_format(
    spark, awkward_dir, tmp_path, file_format
):
    original = Bank(spark, awkward_dir)
    for spec in DATABASE_TABLES:
        reordered_df = original.table(spec).select(*reversed(spec.columns))
        build_writer(reordered_df, file_format).save(
            table_path(tmp_path, spec, file_format)
        )
    raw = Bank(spark, tmp_path)
    assert_matches_sql(load_bank(raw, tmp_path / "database"), awkward_dir, "load_bank")
    loaded = open_database(spark, tmp_path / "database")
    assert set(collect_sorted_rows(loaded.transactions)) < set(
        collect_sorted_rows(original.transactions)
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_load_fails_on_missing_column(spark, awkward_dir, tmp_path, file_format):
    path = str(tmp_path / "loans")
    build_writer(Bank(spark, awkward_dir).loans.drop("term_months"), file_format).save(
        path
    )
    raw = Bank(spark, make_sources(spark, awkward_dir, loans=path), file_format)
    with pytest.raises(MissingColumnError, match="loans lacks the columns term_months"):
        load_bank(raw, tmp_path / "database")
    assert not (tmp_path / "database").exists()


def test_invalid_rows_are_quarantined_with_reasons(spark, empty_dir, tmp_path):
    # Synthetic payments: one valid row followed by two invalid ones.
    lines = [
        "loan_id,paid_on,amount",
        "1,2024-01-05,9.50",
        "2,,-1",
        "3,2024-01-05,lots",
    ]
    (tmp_path / "payments.csv").write_text("\r\n".join(lines))
    sources = make_sources(
        spark, empty_dir, loan_payments=str(tmp_path / "payments.csv")
    )
    load_bank(Bank(spark, sources, "csv"), tmp_path / "database")
    loaded = open_database(spark, tmp_path / "database")
    assert collect_sorted_rows(loaded.loan_payments.select("loan_id", "amount")) == [
        (1, money(9.5))
    ]
    quarantine_df = read_quarantine(spark, tmp_path / "database", "loan_payments")
    assert collect_sorted_rows(
        quarantine_df.select("loan_id", "reason", "unreadable_record")
    ) == [
        (2, "null_required: paid_on; non_positive: amount", None),
        (3, "unreadable", lines[3]),
    ]


def test_load_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    with stop_before_commit():
        QUERIES["load_bank"](spark, awkward_dir, tmp_path)
    assert not database_exists(spark, tmp_path)
    QUERIES["load_bank"](spark, awkward_dir, tmp_path)
    assert_matches_sql(
        QUERIES["load_bank"](spark, awkward_dir, tmp_path), awkward_dir, "load_bank"
    )


def test_validated_ledger_skips_deduplication(spark, awkward_dir, tmp_path, capsys):
    load_bank(Bank(spark, awkward_dir), tmp_path)
    validated = open_database(spark, tmp_path)
    select_posted(validated.transactions, "amount").explain()
    assert "Exchange" not in capsys.readouterr().out
    duplicated = Bank(
        spark,
        {"bank_transactions": validated.transactions.union(validated.transactions)},
    )
    assert (
        select_posted(duplicated.transactions).count()
        == select_posted(validated.transactions).count()
    )


def test_interrupted_analysis_reuses_completed_outputs(spark, awkward_dir, tmp_path):
    with stop_before_commit(to="kpi_summary"):
        run_analysis(spark, awkward_dir, tmp_path)
    assert not table_exists(spark, tmp_path / "kpi_summary")

    def list_completed_files():
        return {path for path in tmp_path.rglob("*") if "kpi_summary" not in path.parts}

    files_before = list_completed_files()
    assert_matches_sql(
        run_analysis(spark, awkward_dir, tmp_path), awkward_dir, "full_analysis_run"
    )
    assert list_completed_files() == files_before


def test_correction_is_applied_to_account_balances_exactly_once(
    spark, bank_of, tmp_path
):
    lines = [
        "7,1,2024-07-01 10:00:00,purchase,posted,99,",
        "7,2,2024-07-01 10:00:00,purchase,posted,25,",
        "8,3,2024-07-01 11:00:00,deposit,posted,5,",
        "9,1",
    ]
    bank = bank_of(
        accounts=[(1, 1, money(100)), (2, 1, money(100))],
        bank_transactions=[txn(6, at(), 1), txn(7, at(), 30), txn(7, at(), 30)],
        txn_feed=[(i, "day.csv", "csv", line) for i, line in enumerate(lines)],
    )

    def read_ledger_and_balances():
        store = Store(spark, tmp_path)
        ledger_df = store.read(posting.LEDGER).select("txn_id", "account_id", "amount")
        balances_df = store.read(posting.BALANCES).select("account_id", "balance")
        return collect_sorted_rows(ledger_df), collect_sorted_rows(balances_df)

    with stop_before_commit(to="0000000002"):
        posting.post_transaction_feed(bank, tmp_path)
    assert read_ledger_and_balances() == ([(6, 1, 1), (7, 1, 30)], [(1, 100), (2, 100)])
    for _ in range(2):
        store = posting.post_transaction_feed(bank, tmp_path)
        assert read_ledger_and_balances() == (
            [(6, 1, 1), (7, 2, 25), (8, 3, 5)],
            [(1, 130), (2, 75)],
        )
        assert collect_sorted_rows(
            store.read("feed_quarantine").select("raw_line")
        ) == [("9,1",)]
    assert store.read(posting.LEDGER).dropna(subset=TRANSACTIONS.required).count() == 3


def test_account_changes_merge_from_overlapping_out_of_order_batches(
    awkward_dir, bank_of, tmp_path
):
    tables = make_edge_case_tables()
    newest_first = sorted(
        tables["account_changes"], key=lambda change: change[2], reverse=True
    )
    for batch in (
        newest_first[:70],
        newest_first[150:],
        newest_first[60:160],
        newest_first,
    ):
        bank = bank_of(accounts=tables["accounts"], account_changes=batch)
        merged_df = merge_account_changes(bank, tmp_path)
    assert_matches_sql(merged_df, awkward_dir, "merge_account_changes")


def test_daily_totals_are_correct_after_interruptions_and_reruns(
    spark, awkward_dir, tmp_path
):
    bank = Bank(spark, awkward_dir)
    update_daily_totals(bank, tmp_path, datetime(2024, 6, 1))
    with stop_before_commit():
        update_daily_totals(bank, tmp_path)
    for booked_before in (datetime(2024, 6, 3), datetime(2024, 6, 2), None, None):
        totals_df = update_daily_totals(bank, tmp_path, booked_before)
    assert_matches_sql(totals_df, awkward_dir, "incremental_daily_totals")


@pytest.mark.parametrize(
    "name", ["account_history", "customer_overview", "ingest_csv_feed"]
)
def test_rerun_into_same_folder_is_idempotent(spark, awkward_dir, tmp_path, name):
    QUERIES[name](spark, awkward_dir, tmp_path)
    assert_matches_sql(QUERIES[name](spark, awkward_dir, tmp_path), awkward_dir, name)


@pytest.mark.parametrize(
    "name", ["large_transactions", "incremental_daily_totals", "stream_hourly_activity"]
)
def test_jobs_fail_on_renamed_column(spark, awkward_dir, tmp_path, name):
    renamed_df = Bank(spark, awkward_dir).transactions.withColumnRenamed(
        "status", "state"
    )
    renamed_df.write.parquet(table_path(tmp_path, TRANSACTIONS))
    with pytest.raises(MissingColumnError, match="lacks the columns status"):
        QUERIES[name](spark, str(tmp_path))


def test_load_is_not_committed_when_rows_are_lost(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_replace = Commit.replace

    def lossy_replace(commit, table, rows):
        original_replace(
            commit,
            table,
            rows.where("txn_id % 9 > 0") if "txn_id" in rows.columns else rows,
        )

    monkeypatch.setattr(Commit, "replace", lossy_replace)
    with pytest.raises(RuntimeError, match="do not add up"):
        load_bank(Bank(spark, awkward_dir), tmp_path)
    assert not database_exists(spark, tmp_path)


def test_csv_without_string_columns_is_split_into_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "4096")
    csv_text = "loan_id,paid_on,amount" + "\n1,2024-01-05," * 2_000
    (tmp_path / "loan_payments.csv").write_text(csv_text)
    payments_df = Bank(spark, tmp_path).loan_payments
    assert payments_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert collect_sorted_rows(payments_df) == [(1, date(2024, 1, 5), None)] * 2_000


def test_open_database_filters_by_date_range(spark, bank_of, tmp_path):
    load_bank(
        bank_of(bank_transactions=[txn(n, at(days=20 * n)) for n in range(5)]), tmp_path
    )
    february = open_database(
        spark, tmp_path, DateRanges.between(date(2024, 2, 1), date(2024, 2, 29))
    )
    assert collect_sorted_rows(february.transactions.select("txn_id")) == [(2,)]


def test_analysis_rejects_output_folder_built_from_other_extracts(
    spark, awkward_dir, empty_dir, tmp_path
):
    run_analysis(spark, empty_dir, tmp_path)
    with pytest.raises(ValueError, match="other extracts"):
        run_analysis(spark, awkward_dir, tmp_path)


def test_posting_prunes_ledger_partitions_by_id_range(
    bank_of, tmp_path, tiny_groups, monkeypatch, capsys
):
    original_displacements = posting._displacements

    def spy_displacements(records, postings, ledger):
        ledger.explain("formatted")
        assert ledger.count() < 1_000
        return original_displacements(records, postings, ledger)

    monkeypatch.setattr(posting, "_displacements", spy_displacements)
    bank = bank_of(
        accounts=[(1, 1, money(100)), (2, 1, money(100))],
        bank_transactions=[txn(n, at()) for n in range(5_000)],
        txn_feed=[(1, "day.csv", "csv", "7,2,2024-07-01 10:00:00,purchase,posted,25,")],
    )
    store = posting.post_transaction_feed(bank, tmp_path)
    assert re.search(r"PartitionFilters: .*id_range#\d+L = 0", capsys.readouterr().out)
    assert collect_sorted_rows(store.read(posting.BALANCES).select("balance")) == [
        (75,),
        (110,),
    ]
    assert store.read(posting.LEDGER).count() == 5_000
