"""Tests that streaming jobs match batch results regardless of input order, batching or restarts."""

from contextlib import contextmanager
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from countinghouse import Bank, Store
from countinghouse.catalog import QUERIES
from countinghouse.schema import TRANSACTIONS
from countinghouse.sources.bank import table_path
from countinghouse.sources.formats import build_writer
from countinghouse.sources.store import Snapshot
from countinghouse.sql import load_reference_sql
from countinghouse.streaming import accounts, alerts, ledger
from countinghouse.streaming.runner import catch_up, read_file_stream, start
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    run_duckdb,
    collect_sorted_rows,
    txn,
    write_rows,
)

JOBS = {
    "stream_ledger_ingest": lambda bank: ledger.LedgerIngest(),
    "stream_hourly_activity": lambda bank: ledger.HourlyActivity(),
    "stream_large_transaction_alerts": alerts.LargeTransactionAlerts,
    "stream_high_velocity": lambda bank: alerts.VelocityAlerts(),
    "stream_decline_bursts": lambda bank: alerts.DeclineBursts(),
    "stream_spend_spikes": lambda bank: alerts.SpendSpikeAlerts(),
    "stream_account_balances": accounts.AccountBalances,
    "stream_top_customers": accounts.TopCustomers,
}


class StreamingJobHarness:
    """Run a streaming job against an input directory, one file per micro-batch."""

    def __init__(self, spark, job, base_dir):
        self.job = job
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.inbox.mkdir(parents=True)
        self.arrivals = read_file_stream(
            spark, job.source, self.inbox, max_files_per_batch=1
        )

    def deliver(self, rows):
        file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
        write_rows(self.inbox / file_name, self.job.source, rows)
        return self

    def catch_up(self):
        return catch_up(self.job, self.arrivals, self.output)


@contextmanager
def stop_after_update(job):
    """Fail the job after it writes a micro-batch's files but before it commits them."""
    original_update = job.update

    def failing_update(commit, batch):
        original_update(commit, batch)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(job, "update", failing_update)
        yield


def run_with_unordered_input_and_restarts(spark, job, base_dir):
    """Run the job on three shuffled, overlapping files with a batch replay and a pre-commit failure."""
    rows = make_edge_case_tables()[job.source.name]
    Random(1).shuffle(rows)
    chunk_size = len(rows) // 3
    harness = StreamingJobHarness(spark, job, base_dir)
    harness.deliver(rows[:chunk_size]).catch_up()
    for commit_file in (harness.output / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    with stop_after_update(job):
        harness.deliver(rows[chunk_size - 10 : 2 * chunk_size]).catch_up()
    return harness.deliver(rows[2 * chunk_size :] + rows[:10]).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    def check_job(name):
        job = JOBS[name](Bank(spark, awkward_dir))
        assert_matches_sql(
            run_with_unordered_input_and_restarts(spark, job, tmp_path / name),
            awkward_dir,
            name,
        )

    side_by_side(check_job)


def assert_one_valid_match_per_debit(result_df, data_dir):
    valid_matches = set(
        run_duckdb(data_dir, load_reference_sql("drained_deposits")).fetchall()
    )
    alert_rows = collect_sorted_rows(result_df)
    assert alert_rows and set(alert_rows) <= valid_matches
    assert [row[0] for row in alert_rows] == sorted({row[0] for row in valid_matches})


def test_pass_through_alerts_once_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path
):
    result_df = run_with_unordered_input_and_restarts(
        spark, alerts.PassThroughAlerts(), tmp_path
    )
    assert_one_valid_match_per_debit(result_df, awkward_dir)


def test_pass_through_alerts_on_sample_data(spark, sample_dir):
    assert_one_valid_match_per_debit(
        QUERIES["stream_pass_through"](spark, sample_dir), sample_dir
    )


def test_late_decline_merges_two_bursts_across_midnight(spark, tmp_path):
    def make_declines(*minutes):
        return [txn(m, at(hours=23, minutes=m), status="declined") for m in minutes]

    harness = StreamingJobHarness(spark, alerts.DeclineBursts(), tmp_path)
    assert (
        harness.deliver(make_declines(48, 49, 50, 70, 71, 72)).catch_up().count() == 2
    )
    merged_df = harness.deliver(make_declines(60)).catch_up()
    assert collect_sorted_rows(merged_df) == [
        (1, at(hours=23, minutes=48), at(hours=23, minutes=72), 7, 70)
    ]


def test_late_attempt_triggers_velocity_alert_on_next_day(spark, tmp_path):
    harness = StreamingJobHarness(spark, alerts.VelocityAlerts(), tmp_path)
    harness.deliver([txn(1, at(hours=24)), txn(2, at(hours=24, minutes=30))]).catch_up()
    alerts_df = harness.deliver([txn(3, at(hours=23, minutes=30))]).catch_up()
    assert collect_sorted_rows(alerts_df.select("txn_id", "n_attempts")) == [(2, 3)]


def test_late_debit_retracts_spike_alert_a_week_later(spark, tmp_path):
    harness = StreamingJobHarness(spark, alerts.SpendSpikeAlerts(), tmp_path)
    debits = [txn(day, at(days=day), 10) for day in (4, 5, 6)] + [
        txn(7, at(days=7), 31)
    ]
    assert harness.deliver(debits).catch_up().count() == 1
    assert harness.deliver([txn(0, at(), 50)]).catch_up().count() == 0


def test_detects_lost_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, ledger.HourlyActivity(), tmp_path)
    Store(spark, harness.output).note(batch_id=5)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        harness.deliver([txn(1, at())]).catch_up()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_streams_csv_and_json_sources(spark, awkward_dir, tmp_path, file_format):
    transactions_df = Bank(spark, awkward_dir).transactions
    build_writer(transactions_df, file_format).save(
        table_path(tmp_path, TRANSACTIONS, file_format)
    )
    result_df = QUERIES["stream_ledger_ingest"](spark, str(tmp_path))
    assert_matches_sql(result_df, awkward_dir, "stream_ledger_ingest")


def test_running_job_picks_up_new_files(spark, tmp_path):
    job = ledger.HourlyActivity()
    harness = StreamingJobHarness(spark, job, tmp_path)
    write_rows(tmp_path / "next.parquet", TRANSACTIONS, [txn(1, at())])
    query = start(job, harness.arrivals, harness.output, every="200 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "next.parquet").rename(harness.inbox / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(Store(spark, harness.output))) == [
        (at(), "purchase", 1, 0, 0, 10)
    ]


@pytest.mark.parametrize(
    "job", [alerts.VelocityAlerts, alerts.DeclineBursts, alerts.SpendSpikeAlerts]
)
def test_very_late_row_does_not_scan_intervening_months(
    spark, tmp_path, monkeypatch, job
):
    def make_daily_txns(day, first_id):
        ids_and_statuses = enumerate(("posted", "declined"), first_id)
        return [
            txn(txn_id, at(days=day), status=status)
            for txn_id, status in ids_and_statuses
        ]

    harness = StreamingJobHarness(spark, job(), tmp_path)
    harness.deliver(
        [row for day in range(180) for row in make_daily_txns(day, 2 * day)]
    ).catch_up()
    original_read, months_read = Snapshot.read, set()

    def spy_read(snapshot, *args):
        df = original_read(snapshot, *args)
        months_df = df.selectExpr(f"month({args[0].dated_by})").distinct()
        months_read.update(month for (month,) in months_df.collect())
        return df

    monkeypatch.setattr(Snapshot, "read", spy_read)
    harness.deliver(make_daily_txns(10, 1_000) + make_daily_txns(179, 2_000))
    start(harness.job, harness.arrivals, harness.output).awaitTermination()
    assert months_read == {1, 6}
