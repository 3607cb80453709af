"""Base class for streaming jobs that look up rows from earlier micro-batches."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from countinghouse.functions.clock import time_bucket
from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.sources.days import DateRanges
from countinghouse.sources.increments import BOOKED_ON, append_unseen
from countinghouse.sources.scratch import cached
from countinghouse.sources.store import Commit, StoredTable
from countinghouse.streaming.runner import StreamJob


class HistoryJob(StreamJob):
    """A job that stores its selected rows in ``HISTORY``, deduplicated by transaction."""

    HISTORY: StoredTable

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        new_df, date_ranges = append_unseen(commit, self.HISTORY, batch_df)
        if date_ranges:
            self.take_in(commit, new_df.drop(BOOKED_ON), date_ranges)

    @abstractmethod
    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        """Update the derived tables with new transactions, all within ``date_ranges``."""

    @contextmanager
    def neighbourhood(
        self,
        commit: Commit,
        new_df: DataFrame,
        date_ranges: DateRanges,
        span: timedelta,
    ) -> Iterator[DataFrame]:
        """Yield the new rows, flagged ``is_fresh``, and their accounts' history within ``span``."""
        bucket = time_bucket(col("ts"), span)
        nearby_buckets = explode(sequence(bucket - 1, bucket + 1)).alias("bucket")
        history_df = commit.before.read(
            self.HISTORY, date_ranges.widened(span, span)
        ).drop(BOOKED_ON)
        join_keys_df = new_df.select("account_id", nearby_buckets)
        nearby_df = semi_join(
            history_df.withColumn("bucket", bucket),
            join_keys_df,
            "account_id",
            "bucket",
        )
        with cached(nearby_df.drop("bucket")) as nearby_df:
            yield union_by_name([new_df.withColumn("is_fresh", lit(True)), nearby_df])
