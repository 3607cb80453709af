"""Incremental updates to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import LongType, StructType

from countinghouse.functions.clock import truncate_to_day, timestamp_literal
from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.schema import DATE, TEXT, TRANSACTIONS, columns
from countinghouse.sources.bank import DEDUPLICATED_MARKER, Bank
from countinghouse.sources.days import DateRanges
from countinghouse.sources.store import Commit, Store, StoredTable

BOOKED_ON = "booked_on"

_BOOKING_SCHEMA = StructType(
    [field for field in TRANSACTIONS.schema if field.name != "memo"]
)
# All transactions ingested so far, deduplicated.
BOOKINGS = StoredTable(
    "bookings", StructType([*_BOOKING_SCHEMA, *columns(booked_on=DATE)]), dated_by="ts"
)
# Rows already read from source files but deferred because they were booked at or after the cutoff.
DEFERRED_BOOKINGS = StoredTable("held_back", _BOOKING_SCHEMA)
PROCESSED_FILES = StoredTable(
    "files_read", columns(path=TEXT, n_bytes=LongType(), modified=LongType())
)


class Increment(NamedTuple):
    """Newly ingested, deduplicated transactions and the ``days`` covering their event dates."""

    new: DataFrame
    days: DateRanges
    is_first: bool


def ingest_bookings(
    store: Store,
    bank: Bank,
    booked_before: datetime | None,
    update_fn: Callable[[Commit, Increment], None],
) -> None:
    """Ingest new transactions booked before ``booked_before`` and pass them to ``update_fn``.

    Only new or modified ledger files are read; a ledger given as a DataFrame is read in full.
    Rows may arrive out of order or more than once. Read progress is committed atomically with
    the tables, so a repeated or resumed call processes every row exactly once.
    """
    is_first = not store.holds(BOOKINGS.name)
    is_before_cutoff = (
        col("booked_at") < timestamp_literal(booked_before)
        if booked_before
        else lit(True)
    )
    with store.commit() as commit:
        incoming_df = union_by_name(
            [_read_new_files(commit, bank).drop("memo"), commit.read(DEFERRED_BOOKINGS)]
        )
        new_df, date_ranges = append_unseen(
            commit,
            BOOKINGS,
            incoming_df.where(is_before_cutoff).select("*", booked_on()),
        )
        commit.replace(DEFERRED_BOOKINGS, incoming_df.where(~is_before_cutoff))
        if date_ranges:
            new_df = new_df.withMetadata("txn_id", {DEDUPLICATED_MARKER: True})
            update_fn(commit, Increment(new_df, date_ranges, is_first))


def booked_on() -> Column:
    return truncate_to_day("booked_at").alias(BOOKED_ON)


def append_unseen(
    commit: Commit,
    table: StoredTable,
    rows: DataFrame,
    complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> tuple[DataFrame, DateRanges]:
    """Append transactions not yet in ``table``; return them and the date ranges of ``rows``.

    Duplicates match in every column, so the lookup only scans stored rows with the same event
    dates and booking dates. ``complete`` adds the table's remaining columns to the new rows.
    """
    event_dates, booking_dates = DateRanges.of(rows, table.dated_by, BOOKED_ON)
    existing_df = commit.read(table, event_dates).where(booking_dates.hold(BOOKED_ON))
    new_df = rows.distinct().join(
        semi_join(existing_df, rows, "txn_id"), "txn_id", "left_anti"
    )
    return commit.append(table, complete(new_df)), event_dates


def add_to_totals(
    commit: Commit,
    table: StoredTable,
    rows: DataFrame,
    date_ranges: DateRanges | None = None,
) -> DataFrame:
    """Merge ``rows``, dated within ``date_ranges``, into a table whose non-key columns are sums.

    Returns the updated totals for the affected keys.
    """
    sum_cols = [name for name in table.schema.names if name not in table.key]
    existing_df = semi_join(commit.read(table, date_ranges), rows, *table.key)
    grouped = union_by_name([rows.select(*table.schema.names), existing_df]).groupBy(
        *table.key
    )
    totals_df = grouped.agg(*(zeroifnull(F.sum(name)).alias(name) for name in sum_cols))
    return commit.upsert(table, totals_df)


def _read_new_files(commit: Commit, bank: Bank) -> DataFrame:
    files_df = bank.files(TRANSACTIONS)
    if files_df is None:
        return bank.transactions
    new_files_df = files_df.join(
        commit.read(PROCESSED_FILES), files_df.columns, "left_anti"
    )
    paths = [
        file.path for file in commit.append(PROCESSED_FILES, new_files_df).collect()
    ]
    return (
        bank.rows_in(TRANSACTIONS, paths)
        if paths
        else commit.read(DEFERRED_BOOKINGS).limit(0)
    )
