"""Intermediate tables materialized to the cluster's shared storage.

Materializing a table truncates its lineage, survives executor loss and gives Spark accurate size
statistics, so Spark can broadcast it when small and otherwise shuffle it with skew handling.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from countinghouse.sources.filesystem import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Location(spark, shared_folder(spark)).make_temporary_folder(purpose)


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the caller's output directory, falling back to a new scratch directory."""
    return str(chosen or scratch_folder(spark, "output"))


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    figures: dict[str, Any]
    folder: TemporaryFolder

    def discard(self) -> None:
        """Delete the table's files early. ``rows`` must not be read afterwards."""
        self.folder.remove()


def save(rows: DataFrame, *partition_cols: str, **metrics: Column) -> MaterializedTable:
    """Write ``rows`` to scratch space, computing the aggregate ``metrics`` in the same pass.

    Filters on ``partition_cols`` benefit from partition pruning.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark, "table")
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(observation, count("*").alias("n_rows"), *metric_exprs)
    observed_df.write.mode("append").parquet(
        str(scratch_dir), partitionBy=list(partition_cols)
    )
    metric_values = observation.get
    materialized_df = spark.read.schema(rows.schema).parquet(str(scratch_dir))
    return MaterializedTable(
        materialized_df, metric_values.pop("n_rows"), metric_values, scratch_dir
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame backed by the written files."""
    return save(rows).rows


def read_union(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read the union of materialized tables that share a schema as a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(str(t.folder) for t in tables)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Workspace:
    """Context manager that deletes its intermediate tables on exit.

    Results used after the block must not depend on these tables.
    """

    def __init__(self) -> None:
        self._tables: list[MaterializedTable] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        for table in self._tables:
            table.discard()

    def save(
        self, rows: DataFrame, *partition_cols: str, **metrics: Column
    ) -> MaterializedTable:
        table = save(rows, *partition_cols, **metrics)
        self._tables.append(table)
        return table

    def materialize(self, rows: DataFrame) -> DataFrame:
        return self.save(rows).rows
