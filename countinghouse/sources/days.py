"""Date ranges for pruning reads of date-partitioned tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

from countinghouse.functions.clock import truncate_to_day

# Caps the predicate size. Above this limit the closest ranges are merged, so extra days are read.
MAX_DATE_RANGES = 32


@dataclass(frozen=True)
class DateRanges:
    """Sorted, inclusive date ranges. Falsy when empty."""

    stretches: tuple[tuple[date, date], ...]

    @classmethod
    def between(cls, start: date, end: date) -> DateRanges:
        return cls(((start, end),))

    @classmethod
    def covering(cls, days: Iterable[date]) -> DateRanges:
        return cls._joined([(day, day) for day in sorted(days)])

    @classmethod
    def of(cls, df: DataFrame, *time_cols: str) -> list[DateRanges]:
        """Return the ranges covering the distinct dates in each of ``time_cols``."""
        dates_per_col = df.agg(
            *(collect_set(truncate_to_day(time_col)) for time_col in time_cols)
        ).first()
        return [cls.covering(days) for days in dates_per_col]

    def __bool__(self) -> bool:
        return bool(self.stretches)

    def __contains__(self, day: date) -> bool:
        return any(start <= day <= end for start, end in self.stretches)

    def onwards(self) -> DateRanges:
        """Return an open-ended range starting at the earliest date."""
        return DateRanges.between(self.stretches[0][0], date.max)

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> DateRanges:
        """Extend each range by ``before`` and ``after``, rounded up to whole days."""
        before, after = (
            timedelta(days=-(-span // timedelta(days=1))) for span in (before, after)
        )
        return DateRanges._joined(
            [
                (
                    start - min(before, start - date.min),
                    end + min(after, date.max - end),
                )
                for start, end in self.stretches
            ]
        )

    def month_starts(self) -> DateRanges:
        """Return ranges containing the first day of exactly the months these ranges overlap."""
        return DateRanges._joined(
            [
                (start.replace(day=1), end.replace(day=1))
                for start, end in self.stretches
            ]
        )

    def hold(self, day: str) -> Column:
        """Build a pushdown-friendly predicate matching the date column ``day`` to these ranges."""
        predicates = (
            f"{day} BETWEEN DATE'{start}' AND DATE'{end}'"
            for start, end in self.stretches
        )
        return expr(" OR ".join(predicates) or "false")

    @classmethod
    def _joined(cls, ranges: list[tuple[date, date]]) -> DateRanges:
        if not ranges:
            return cls(())
        gaps = [
            ((ranges[i][0] - ranges[i - 1][1]).days, i) for i in range(1, len(ranges))
        ]
        split_indices = sorted(
            i for gap_days, i in sorted(gaps)[1 - MAX_DATE_RANGES :] if gap_days > 1
        )
        slice_bounds = zip([0, *split_indices], [*split_indices, len(ranges)])
        return cls(
            tuple((ranges[start][0], ranges[end - 1][1]) for start, end in slice_bounds)
        )
