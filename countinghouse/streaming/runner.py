"""Run streaming jobs with exactly-once micro-batch semantics."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countinghouse.schema import TRANSACTIONS, TableSpec
from countinghouse.sources.bank import Bank
from countinghouse.sources.filesystem import Location
from countinghouse.sources.formats import read_options
from countinghouse.sources.store import Commit, Snapshot, Store


class StreamJob(ABC):
    """Base class for jobs that process a stream of rows from the ``source`` table."""

    source: TableSpec = TRANSACTIONS

    def open(self, commit: Commit) -> None:
        """Initialize the job's tables. Runs once per output directory."""

    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs.

        Unlike in :meth:`update`, filters and projections here are pushed down to the scan.
        """
        return stream_df

    @abstractmethod
    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self, snapshot: Snapshot) -> DataFrame:
        """Return the job's current result."""


def read_file_stream(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    file_format: str = "parquet",
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Read the directory or single file at ``path`` as a stream with the schema of ``spec``.

    Raises an error if the existing files are missing a column.
    """
    path = str(path)
    Bank(spark, {spec.name: path}, file_format).table(spec)
    if Location(spark, path).is_file():
        # The file source requires a directory or glob, so build a glob matching only this file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    options = {
        **read_options(file_format, spec.schema),
        "maxFilesPerTrigger": max_files_per_batch,
    }
    return spark.readStream.load(path, file_format, spec.schema, **options)


def start(
    job: StreamJob, stream_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start or resume ``job``, storing its tables in ``output_dir``.

    With a trigger interval such as ``every="5 minutes"``, the query runs until stopped. Otherwise
    it stops after processing all available data. Spark replays any micro-batch not checkpointed as
    complete, so the batch ID is committed with the tables and already committed batches are skipped.
    """
    store = Store(stream_df.sparkSession, output_dir)
    if "batch_id" not in store.progress:
        with store.commit(batch_id=-1) as commit:
            job.open(commit)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress["batch_id"]
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {output_dir} is older than the tables beside it"
            )
        if batch_id > last_committed_id:
            with store.commit(batch_id=batch_id) as commit:
                job.update(commit, batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        job.select(stream_df).writeStream.foreachBatch(process_batch).trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output_dir}/_checkpoint")


def catch_up(job: StreamJob, stream_df: DataFrame, output_dir: str) -> DataFrame:
    """Process all available data and return the job's result."""
    start(job, stream_df, output_dir).awaitTermination()
    return job.result(Store(stream_df.sparkSession, output_dir))
