"""Ordered window functions that stay parallel under heavy key skew.

``Window.partitionBy("account_id")`` sorts a whole account in one task, and a payment processor's
account can be a third of the ledger. A :class:`Timeline` splits each skewed key into consecutive
slices and evaluates the window per key and slice. The results match the unsplit window exactly:

* for ``lag`` and ``lead``, each slice includes overlap rows from the adjacent slices;
* for running sums, minima and maxima, each slice's result is combined with a carry-over aggregate
  from the other slices.

Other keys are not split, so their rows are shuffled once, as they would be for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from countinghouse.functions.frames import null_safe_join
from countinghouse.plans.sampled import SampledFrame
from countinghouse.plans.slicing import (
    IS_OVERLAP_COL,
    SLICE_COL,
    TASK_COL,
    SlicePartitioner,
)
from countinghouse.sources.scratch import MaterializedTable

_CARRY_COL = "_carried"


class WindowFrame(Enum):
    """The rows within a key that a running aggregate covers, relative to the current row."""

    THROUGH = "earlier rows and this one"
    BEFORE = "earlier rows"
    AFTER = "later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, with a function that combines two partial results."""

    value: Column | str
    frame: WindowFrame
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    def over_own_rows(self) -> Column:
        value = col(self.value) if isinstance(self.value, str) else self.value
        return self.aggregate(when(~col(IS_OVERLAP_COL), value))


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    """Define a running sum of the non-null values in the frame, or 0 if there are none."""
    return RunningAggregate(
        value, frame, F.sum, lambda a, b: coalesce(a + b, a, b, lit(0))
    )


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, frame, F.max, greatest)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(value, frame, F.min, least)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with :meth:`of` and get the result with :meth:`rows`."""

    _sliced: DataFrame
    _slicing: SlicePartitioner
    _is_arranged: bool = True
    _has_copies: bool = False

    @classmethod
    def of(
        cls,
        source: DataFrame | MaterializedTable | SampledFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        lags: int = 0,
        leads: int = 0,
        drop_copies: bool = False,
    ) -> Timeline:
        """Partition ``source`` by ``keys`` and sort it by ``order_by``, ascending.

        The ``order_by`` columns must be non-null numeric, boolean or temporal values that uniquely
        identify a row within its key; with ``drop_copies``, rows that tie on them are deduplicated.
        ``lags`` and ``leads`` are the maximum offsets that will be used over :attr:`window`.

        This eagerly counts and samples ``source``, so pass a scan rather than an expensive query.
        """
        sampled = SampledFrame.of(source, overlap=lags + leads)
        partitioner = SlicePartitioner.choose(sampled, keys, order_by, lags, leads)
        if drop_copies and partitioner.has_heavy_copies:
            # Duplicates cannot be split across slices, so drop them before repartitioning.
            return cls(
                partitioner.label(sampled.rows.distinct()),
                partitioner,
                _is_arranged=False,
            )
        return cls(
            partitioner.label(sampled.rows),
            partitioner,
            _is_arranged=False,
            _has_copies=drop_copies,
        )

    @property
    def window(self) -> WindowSpec:
        """The window spec for ``lag`` and ``lead`` over the original columns."""
        return Window.partitionBy(*self._slicing.group).orderBy(*self._slicing.order)

    def with_columns(self, **columns: Column) -> Timeline:
        """Add columns, which may use :attr:`window`."""
        return Timeline(self._arranged().withColumns(columns), self._slicing)

    def with_running(self, **aggregates: RunningAggregate) -> Timeline:
        """Add running aggregates."""
        if not aggregates:
            return self
        partial_cols = {}
        for name, agg in aggregates.items():
            window = _running_window(
                self._slicing.group, self._slicing.order, agg.frame
            )
            partial_cols[name] = agg.over_own_rows().over(window)
        first_frame = next(iter(aggregates.values())).frame
        df = self._arranged(first_frame).withColumns(partial_cols)
        if self._slicing.cuts:
            # Safe to broadcast: one row per slice of a split key, so only a few rows per task.
            carry_df = broadcast(self._carries(aggregates))
            df = null_safe_join(df, carry_df, self._slicing.group, "left")
            carry_cols = {name: col(_CARRY_COL)[name] for name in aggregates}
        else:
            carry_cols = dict.fromkeys(aggregates, lit(None))
        combined_cols = {
            name: aggregates[name].combine(col(name), carry_cols[name])
            for name in aggregates
        }
        return Timeline(df.withColumns(combined_cols).drop(_CARRY_COL), self._slicing)

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, dropping overlap rows and internal columns."""
        return (
            self._arranged()
            .where(~col(IS_OVERLAP_COL))
            .drop(SLICE_COL, IS_OVERLAP_COL, TASK_COL)
        )

    def _arranged(self, next_frame: WindowFrame = WindowFrame.THROUGH) -> DataFrame:
        """Repartition and deduplicate the rows if needed, reusing the next window's sort order."""
        df = (
            self._sliced
            if self._is_arranged
            else self._slicing.distribute(self._sliced)
        )
        if not self._has_copies:
            return df
        window = _ordered_window(self._slicing.group, self._slicing.order, next_frame)
        is_duplicate = lit(True)
        for name in self._slicing.order:
            is_duplicate &= col(name).eqNullSafe(lag(name).over(window))
        return df.withColumn("_copy", is_duplicate).where(~col("_copy")).drop("_copy")

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a split key, aggregate the preceding or following slices."""
        needs_deduplication = any(agg.aggregate is F.sum for agg in aggregates.values())
        df = self._arranged() if needs_deduplication else self._sliced
        slice_aggs, carry_cols = [], []
        for name, agg in aggregates.items():
            carry_frame = (
                WindowFrame.AFTER
                if agg.frame is WindowFrame.AFTER
                else WindowFrame.BEFORE
            )
            carry_window = _running_window(self._slicing.keys, [SLICE_COL], carry_frame)
            slice_aggs.append(agg.over_own_rows().alias(name))
            carry_cols.append(agg.aggregate(name).over(carry_window).alias(name))
        slice_totals = (
            df.where(self._slicing.is_cut())
            .groupBy(*self._slicing.group)
            .agg(*slice_aggs)
        )
        return slice_totals.select(
            *self._slicing.group, struct(*carry_cols).alias(_CARRY_COL)
        )


def _ordered_window(
    partition_by: Sequence[str], order_by: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    """Build a window, descending for ``AFTER`` as UNBOUNDED FOLLOWING takes quadratic time."""
    direction = desc if frame is WindowFrame.AFTER else asc
    return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))


def _running_window(
    partition_by: Sequence[str], order_by: Sequence[str], frame: WindowFrame
) -> WindowSpec:
    end = Window.currentRow if frame is WindowFrame.THROUGH else -1
    return _ordered_window(partition_by, order_by, frame).rowsBetween(
        Window.unboundedPreceding, end
    )
