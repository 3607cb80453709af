"""The ten fraud detection rules.

An account's transactions are ordered by ``ts``, then ``txn_id``. Time bounds are inclusive, with
microsecond precision. Only posted rows are flagged, unless a rule explicitly applies to attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lag, lit, struct, when

from countinghouse.functions.ledger import (
    is_cash_between,
    is_credit,
    is_debit,
    is_posted,
)
from countinghouse.operators.fraud.base import (
    FLAG_COLUMNS,
    ORDER_COLUMNS,
    PairRule,
    RowRule,
    Rule,
    SequenceRule,
)
from countinghouse.parameters import Number, parse_decimal, parse_hours, validate_int
from countinghouse.plans.forwarding import ForwardingMatcher
from countinghouse.plans.sampled import SampledFrame
from countinghouse.plans.timeline import (
    WindowFrame,
    RunningAggregate,
    Timeline,
    running_max,
)
from countinghouse.plans.trailing import nth_latest_time


class HighVelocity(SequenceRule):
    """Flag an attempt when its account has at least ``min_count`` attempts within ``hours``."""

    name = "high_velocity"

    def __init__(self, hours: Number = 1, min_count: int = 3):
        self.look_back = parse_hours("hours", hours)
        self.min_count = validate_int("min_count", min_count)
        self.lags = self.leads = min_count - 1

    def window_columns(self, attempts: Timeline) -> dict[str, Column]:
        return {"burst_start": nth_latest_time(attempts, self.min_count)}

    def condition(self) -> Column:
        return col("burst_start") >= col("ts") - self.look_back


class DeclinesThenSuccess(SequenceRule):
    """Flag a posted debit immediately after ``declines`` declined attempts, all within ``hours``."""

    name = "declines_then_success"

    def __init__(self, declines: int = 2, hours: Number = 24):
        self.lags = validate_int("declines", declines)
        self.look_back = parse_hours("hours", hours)

    def window_columns(self, attempts: Timeline) -> dict[str, Column]:
        all_declined = lit(True)
        for offset in range(1, self.lags + 1):
            all_declined &= lag("declined", offset).over(attempts.window)
        earliest_ts = lag("ts", self.lags).over(attempts.window)
        return {"declined_since": when(all_declined, earliest_ts)}

    def condition(self) -> Column:
        is_recent = col("declined_since") >= col("ts") - self.look_back
        return col("posted") & col("debit") & is_recent


class DormantReactivation(SequenceRule):
    """Flag a transaction of at least ``min_amount`` after ``idle_hours`` with no posted activity."""

    name = "dormant_reactivation"

    def __init__(self, idle_hours: Number = 48, min_amount: Number = 100):
        self.look_back = parse_hours("idle_hours", idle_hours)
        self.min_amount = parse_decimal("min_amount", min_amount)

    def running_columns(self) -> dict[str, RunningAggregate]:
        return {
            "last_used": running_max(when(col("posted"), col("ts")), WindowFrame.BEFORE)
        }

    def condition(self) -> Column:
        was_idle = col("last_used") <= col("ts") - self.look_back
        return col("posted") & (col("amount") >= self.min_amount) & was_idle


class LargeTransactions(RowRule):
    """Flag a transaction of at least ``min_amount``."""

    name = "large_transactions"

    def __init__(self, min_amount: Number = 200):
        self.min_amount = parse_decimal("min_amount", min_amount)

    def condition(self) -> Column:
        return is_posted() & (col("amount") >= self.min_amount)


class OffHours(RowRule):
    """Flag a debit of at least ``min_amount`` in hours ``[start, end)``, which may span midnight."""

    name = "off_hours"

    def __init__(self, start: int = 0, end: int = 5, min_amount: Number = 100):
        self.start = validate_int("start", start, 0, 23)
        self.end = validate_int("end", end, 0, 24)
        self.min_amount = parse_decimal("min_amount", min_amount)
        if start == end:
            raise ValueError("start and end must be different hours")

    def condition(self) -> Column:
        after_start = hour("ts") >= self.start
        before_end = hour("ts") < self.end
        in_range = (
            (after_start & before_end)
            if self.start < self.end
            else (after_start | before_end)
        )
        return is_posted() & is_debit() & (col("amount") >= self.min_amount) & in_range


class Structuring(Rule):
    """Flag a cash amount in ``[low, limit)`` when the account has ``min_count`` within ``hours``."""

    name = "structuring"

    def __init__(
        self,
        low: Number = 80,
        limit: Number = 100,
        hours: Number = 24,
        min_count: int = 2,
    ):
        self.low = parse_decimal("low", low)
        self.limit = parse_decimal("limit", limit)
        self.look_back = parse_hours("hours", hours)
        self.min_count = validate_int("min_count", min_count)
        self.lags = self.leads = min_count - 1
        if self.low >= self.limit:
            raise ValueError("low must be below limit")

    def in_band(self) -> Column:
        return is_cash_between(self.low, self.limit)

    def flags(self, ledger: SampledFrame) -> DataFrame:
        cash_txns = ledger.where(self.in_band()).select(*FLAG_COLUMNS)
        timeline = Timeline.of(
            cash_txns,
            ["account_id"],
            ORDER_COLUMNS,
            lags=self.lags,
            leads=self.leads,
            drop_copies=True,
        )
        is_repeated = (
            nth_latest_time(timeline, self.min_count) >= col("ts") - self.look_back
        )
        return self._labelled(
            timeline.with_columns(repeated=is_repeated).rows().where("repeated")
        )


class RepeatPayments(PairRule):
    """Flag a debit within ``hours`` and ``tolerance`` of the last one to the same counterparty."""

    name = "repeat_payments"
    transfers_only = False

    def __init__(self, hours: Number = 72, tolerance: Number = 5):
        self.look_back = parse_hours("hours", hours)
        self.tolerance = parse_decimal("tolerance", tolerance)

    def running_columns(self) -> dict[str, RunningAggregate]:
        debit = when(~col("received"), struct(*ORDER_COLUMNS, "amount"))
        return {"last_paid": running_max(debit, WindowFrame.BEFORE)}

    def condition(self) -> Column:
        within_tolerance = (
            F.abs(col("amount") - col("last_paid.amount")) <= self.tolerance
        )
        return within_tolerance & (col("last_paid.ts") >= col("ts") - self.look_back)


class NewCounterparty(PairRule):
    """Flag an account's first transfer to a counterparty if it is at least ``min_amount``."""

    name = "new_counterparty"

    def __init__(self, min_amount: Number = 100):
        self.min_amount = parse_decimal("min_amount", min_amount)

    def running_columns(self) -> dict[str, RunningAggregate]:
        return {
            "has_sent": running_max(
                col("transfer") & ~col("received"), WindowFrame.BEFORE
            )
        }

    def condition(self) -> Column:
        is_first = col("transfer") & ~col("has_sent").eqNullSafe(True)
        return is_first & (col("amount") >= self.min_amount)


class PassThrough(Rule):
    """Flag a debit of ``min_ratio`` to 1 times a deposit received in the preceding ``hours``."""

    name = "pass_through"

    def __init__(self, hours: Number = 24, min_ratio: Number = 0.9):
        self.forwarding = ForwardingMatcher.within(hours, min_ratio)
        self.look_back = self.forwarding.span

    def flows(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select posted deposits as inflows and posted debits as outflows, plus ``extra_cols``."""
        flows_df = df.where(is_posted() & (is_credit() | is_debit()))
        return flows_df.select(
            *FLAG_COLUMNS, is_credit().alias("is_inflow"), *extra_cols
        )

    def flags(self, ledger: SampledFrame) -> DataFrame:
        return self._labelled(self.forwarding.forwarded(ledger.transform(self.flows)))


class RoundTripTransfers(PairRule):
    """Flag a transfer back to an account that sent one in the preceding ``hours``."""

    name = "round_trip_transfers"
    sees_received = True

    def __init__(self, hours: Number = 168):
        self.look_back = parse_hours("hours", hours)

    def running_columns(self) -> dict[str, RunningAggregate]:
        return {
            "last_received": running_max(
                when(col("received"), col("ts")), WindowFrame.BEFORE
            )
        }

    def condition(self) -> Column:
        return col("transfer") & (col("last_received") >= col("ts") - self.look_back)


RULES: dict[str, type[Rule]] = {
    rule.name: rule
    for rule in (
        LargeTransactions,
        HighVelocity,
        RepeatPayments,
        Structuring,
        PassThrough,
        DeclinesThenSuccess,
        DormantReactivation,
        OffHours,
        NewCounterparty,
        RoundTripTransfers,
    )
}
