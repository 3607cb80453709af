"""Streaming jobs that ingest and aggregate incoming transactions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import BooleanType, LongType, StructType

from countinghouse.functions.clock import truncate_to_hour
from countinghouse.functions.constraints import fails_check, violation_reason
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.ledger import is_attempt, is_declined
from countinghouse.functions.money import safe_divide, total_or_zero
from countinghouse.schema import (
    DATE,
    ID,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TRANSACTIONS,
    TIMESTAMP_NTZ,
    columns,
)
from countinghouse.session import run_concurrently
from countinghouse.sources.days import DateRanges
from countinghouse.sources.increments import (
    BOOKED_ON,
    add_to_totals,
    append_unseen,
    booked_on,
)
from countinghouse.sources.store import Commit, Snapshot, StoredTable
from countinghouse.streaming.history import HistoryJob
from countinghouse.streaming.runner import StreamJob


class LedgerIngest(StreamJob):
    """Deduplicates transactions, appends valid ones to the ledger and quarantines the rest."""

    LATE_AFTER = timedelta(hours=24)
    LEDGER = StoredTable(
        "ledger",
        StructType([*TRANSACTIONS.schema, *columns(booked_on=DATE)]),
        dated_by=BOOKED_ON,
    )
    QUARANTINE = StoredTable(
        "ledger_quarantine",
        StructType([*LEDGER.schema, *columns(reason=TEXT)]),
        dated_by=BOOKED_ON,
    )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("*", booked_on())

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        is_invalid = fails_check(TRANSACTIONS)
        invalid_df = batch_df.where(is_invalid).withColumn(
            "reason", violation_reason(TRANSACTIONS)
        )
        append_valid = partial(
            append_unseen, commit, self.LEDGER, batch_df.where(~is_invalid)
        )
        run_concurrently(
            commit.spark,
            [append_valid, partial(append_unseen, commit, self.QUARANTINE, invalid_df)],
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return ingestion metrics per booking date."""
        is_stored = col("reason").isNull()
        is_late = col("booked_at") > col("ts") + self.LATE_AFTER
        return (
            union_by_name([snapshot.read(self.LEDGER), snapshot.read(self.QUARANTINE)])
            .groupBy(BOOKED_ON)
            .agg(
                count_if(is_stored).alias("n_stored"),
                count("reason").alias("n_quarantined"),
                count_if(is_stored & is_late).alias("n_late"),
                total_or_zero(when(is_stored, col("amount"))).alias("total_amount"),
            )
        )


class HourlyActivity(HistoryJob):
    """Aggregates attempts, declines and posted volume by clock hour and transaction type."""

    HISTORY = StoredTable(
        "attempts",
        columns(
            txn_id=ID,
            ts=TIMESTAMP_NTZ,
            txn_type=TEXT,
            declined=BooleanType(),
            amount=MONEY,
            booked_on=DATE,
        ),
        dated_by="ts",
    )
    HOURS = StoredTable(
        "hours",
        columns(
            hour_start=TIMESTAMP_NTZ,
            txn_type=TEXT,
            n_attempts=LongType(),
            n_declined=LongType(),
            posted_amount=MONEY_TOTAL,
        ),
        key=("hour_start", "txn_type"),
    )

    def select(self, stream_df: DataFrame) -> DataFrame:
        attempts_df = stream_df.where(is_attempt()).select("*", booked_on())
        return attempts_df.withColumn("declined", is_declined()).select(
            *self.HISTORY.schema.names
        )

    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        declined = col("declined")
        hourly_columns = {
            "hour_start": truncate_to_hour("ts"),
            "n_attempts": lit(1),
            "n_declined": declined.cast("int"),
            "posted_amount": when(~declined, col("amount")),
        }
        add_to_totals(commit, self.HOURS, new_df.withColumns(hourly_columns))

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.HOURS).select(
            "hour_start",
            "txn_type",
            "n_attempts",
            "n_declined",
            safe_divide("n_declined", "n_attempts").alias("decline_rate"),
            "posted_amount",
        )
