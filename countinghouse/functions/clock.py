"""Date and time arithmetic in the bank's local wall-clock time.

Timestamps are ``timestamp_ntz``. Built-ins such as ``date_trunc`` and ``timestamp_diff`` convert
through the session time zone, which shifts times in the daylight saving gap. These helpers do not.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    to_date,
    trunc,
    year,
)

from countinghouse.schema import TIMESTAMP_NTZ


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast(TIMESTAMP_NTZ)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its hour."""
    return truncate_to_day(timestamp).cast(TIMESTAMP_NTZ) + make_dt_interval(
        hours=hour(timestamp)
    )


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the date of ``timestamp``."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(truncate_to_day(timestamp), "month")


def to_month_index(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, for computing month differences and ranges."""
    day = truncate_to_day(timestamp)
    return year(day) * 12 + month(day) - 1


def from_month_index(month_index: Column) -> Column:
    """Return the first day of the month for an index from :func:`to_month_index`."""
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the ``width``-sized bucket (whole seconds) containing ``timestamp``."""
    seconds = (timestamp - timestamp_literal(datetime.min)).cast("bigint")
    return call_function("div", seconds, lit(int(width.total_seconds())))
