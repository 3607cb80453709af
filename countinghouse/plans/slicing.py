"""Range partitioning of skewed keys into consecutive slices of roughly equal size.

Slice boundaries come from a sample, as in Spark's own range partitioning. The sample affects only
which task processes a row: no rows are dropped, and results do not depend on the boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from countinghouse.plans.sampled import (
    SLICES_PER_TASK,
    SampledFrame,
    estimate_num_tasks,
)

SLICE_COL = "_slice"
IS_OVERLAP_COL = "_borrowed"
TASK_COL = "_task"

_POSITION_COL = "_position"


class SliceBoundary(NamedTuple):
    """The start position of a slice and the overlap range it shares with the previous slice.

    A position is the key hash followed by the values of the ordering columns. The overlap bounds
    are a given number of sampled rows from the start, so at least that many actual rows lie in
    between.
    """

    shared_from: Row
    start: Row
    shared_until: Row


@dataclass
class SlicePartitioner:
    """Assigns rows, ordered within each key, to slices and tasks."""

    keys: Sequence[str]
    order: Sequence[str]
    n_tasks: int = 1
    cuts: list[SliceBoundary] = field(default_factory=list)
    has_heavy_copies: bool = False

    @classmethod
    def choose(
        cls,
        sampled: SampledFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lags: int,
        leads: int,
    ) -> SlicePartitioner:
        """Build a partitioner that splits every key large enough to cause skew.

        Each slice overlaps at least ``lags`` preceding rows and ``leads`` following rows.
        """
        partitioner = cls(keys, order_by)
        if sampled.sample is not None:
            sample = sampled.sample.select(*partitioner._position())
            n_sampled, max_duplicates, boundaries = _find_slice_boundaries(
                sample, sampled.per_slice, lags, leads
            )
            partitioner.n_tasks = estimate_num_tasks(
                sampled.rows.sparkSession, (n_sampled or 0) / sampled.fraction
            )
            partitioner.cuts = sorted(
                SliceBoundary(*boundary) for boundary in boundaries
            )
            partitioner.has_heavy_copies = (max_duplicates or 0) > SLICES_PER_TASK
        return partitioner

    @property
    def group(self) -> list[str]:
        """The grouping columns that identify a slice."""
        return [*self.keys, SLICE_COL, TASK_COL]

    def is_cut(self) -> Column:
        """Return whether a row's key is split into multiple slices."""
        return self._key().isin(sorted({boundary.start[0] for boundary in self.cuts}))

    def label(self, df: DataFrame) -> DataFrame:
        """Add slice and task IDs, replicating and flagging rows that an adjacent slice needs."""
        if self.cuts:
            labelled_df = self._label_between_cuts(df)
        else:
            labelled_df = df.withColumns(
                {SLICE_COL: lit(0), IS_OVERLAP_COL: lit(False)}
            )
        # Assign a key's slices to tasks round-robin, as hashing could put two on the same task.
        first_task = pmod(self._key(), self.n_tasks).cast("int")
        return labelled_df.withColumn(
            TASK_COL, (first_task + col(SLICE_COL)) % self.n_tasks
        )

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition by task ID to co-locate the rows of each slice."""
        return labelled_df.repartitionById(self.n_tasks, TASK_COL)

    def _label_between_cuts(self, df: DataFrame) -> DataFrame:
        position_type = df.select(*self._position()).schema.toNullable()
        position = struct(*self._position()).cast(position_type)
        positioned_df = df.withColumn(_POSITION_COL, when(self.is_cut(), position))

        def is_at_or_after(positions: Sequence[Row], index: Column) -> Column:
            positions_json = lit(
                json.dumps([row.asDict() for row in positions], default=str)
            )
            return col(_POSITION_COL) >= get(
                from_json(positions_json, ArrayType(position_type)), index
            )

        def to_indicator(condition: Column) -> Column:
            return when(condition, 1).otherwise(0)

        # Binary search, unrolled into one projection per bit of the slice ID. Spark generates code
        # for projections, whereas it would interpret a loop inside a single expression.
        overlap_starts, slice_starts, overlap_ends = zip(*self.cuts)
        primary_slice = lit(0)
        for bit in reversed(range(len(slice_starts).bit_length())):
            is_bit_set = is_at_or_after(
                slice_starts[2**bit - 1 :: 2 ** (bit + 1)], primary_slice
            )
            positioned_df = positioned_df.withColumn(
                "_own", primary_slice * 2 + to_indicator(is_bit_set)
            )
            primary_slice = col("_own")
        slice_ids = primary_slice
        if overlap_starts != overlap_ends:
            first_slice = primary_slice - to_indicator(
                ~is_at_or_after(overlap_ends, primary_slice - 1)
            )
            last_slice = primary_slice + to_indicator(
                is_at_or_after(overlap_starts, primary_slice)
            )
            slice_ids = explode(sequence(first_slice, last_slice, lit(1)))
        is_overlap = (col(SLICE_COL) != primary_slice).alias(IS_OVERLAP_COL)
        return positioned_df.withColumn(SLICE_COL, slice_ids).select(
            *df.columns, SLICE_COL, is_overlap
        )

    def _key(self) -> Column:
        return xxhash64(lit(0), *self.keys)

    def _position(self) -> list[Column | str]:
        return [self._key().alias("_key"), *self.order]


def _find_slice_boundaries(
    sample: DataFrame, samples_per_slice: int, lags: int, leads: int
) -> Row:
    """Return the sample size, the maximum row count at any position, and the slice boundaries.

    A key is split every ``samples_per_slice`` distinct positions, while keeping each slice long
    enough to supply its neighbours' overlap. The sample stays on the executors, so only split keys
    add to the data collected to the driver.
    """
    over_key = f"OVER (PARTITION BY _key ORDER BY {_POSITION_COL})"
    boundary_fields = f"lag({_POSITION_COL}, {lags}) {over_key}, {_POSITION_COL}, lead({_POSITION_COL}, {leads}) {over_key}"
    is_boundary = f"place > 0 AND place % {max(samples_per_slice, lags, leads)} = 0 AND cut.until IS NOT NULL"
    return (
        sample.repartition("_key")
        .groupBy("_key", struct(*sample.columns).alias(_POSITION_COL))
        .count()
        .selectExpr(
            "count",
            f"row_number() {over_key} - 1 AS place",
            f"({boundary_fields} AS until) AS cut",
        )
        .selectExpr(
            "sum(count)",
            "max(count)",
            f"collect_list(cut) FILTER (WHERE {is_boundary})",
        )
        .first()
    )
