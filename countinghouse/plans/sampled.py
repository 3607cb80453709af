"""A DataFrame paired with a small random sample used to estimate its key distribution."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from countinghouse.session import get_max_group_rows
from countinghouse.sources.scratch import MaterializedTable, materialize

# The task count is raised above spark.sql.shuffle.partitions if tasks would exceed this many rows.
MAX_TASK_ROWS = 20_000_000
SLICES_PER_TASK = 3
SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class SampledFrame:
    """The full data (``rows``) and a ``sample`` in which ``per_slice`` rows represent one slice.

    Row-wise transformations apply to both, so one sample serves every derived DataFrame. The
    sample is used only for partitioning, and is ``None`` if the data fits in a single task.
    """

    rows: DataFrame
    sample: DataFrame | None = None
    fraction: float = 1.0
    per_slice: int = SAMPLES_PER_SLICE

    @classmethod
    def of(
        cls, source: DataFrame | MaterializedTable | SampledFrame, overlap: int = 0
    ) -> SampledFrame:
        """Count ``source`` and sample it densely enough for slices to share ``overlap`` samples."""
        if isinstance(source, SampledFrame):
            return source
        source, n_rows = (
            (source.rows, source.n_rows)
            if isinstance(source, MaterializedTable)
            else (source, source.count())
        )
        spark = source.sparkSession
        if n_rows <= get_max_group_rows(spark):
            return cls(source)
        samples_per_slice = max(SAMPLES_PER_SLICE, 10 * overlap)
        n_slices = SLICES_PER_TASK * estimate_num_tasks(spark, n_rows)
        rows_per_slice = max(get_max_group_rows(spark), math.ceil(n_rows / n_slices))
        samples_per_slice = min(samples_per_slice, rows_per_slice)
        fraction = samples_per_slice / rows_per_slice
        return cls(source, source.sample(fraction, seed=0), fraction, samples_per_slice)

    def drawn(self) -> SampledFrame:
        """Return this frame with its sample materialized, so reuse does not rescan the source."""
        return (
            self
            if self.sample is None
            else replace(self, sample=materialize(self.sample))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SampledFrame:
        sample = None if self.sample is None else func(self.sample)
        return replace(self, rows=func(self.rows), sample=sample)

    def where(self, condition: Column) -> SampledFrame:
        return self.transform(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> SampledFrame:
        return self.transform(lambda df: df.select(*columns))


def estimate_num_tasks(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks to use for sorting ``n_rows`` rows."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        max(
            min(shuffle_partitions, n_rows / get_max_group_rows(spark)),
            n_rows / MAX_TASK_ROWS,
            1,
        )
    )
