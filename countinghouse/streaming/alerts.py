"""Streaming alert jobs. Each converges to the result of a batch run over all rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.types import BooleanType, DoubleType, LongType

from countinghouse.functions.clock import truncate_to_day
from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.functions.ledger import is_attempt, is_declined
from countinghouse.functions.money import total_or_zero
from countinghouse.operators.anomalies.detectors import DailySpendSpikes
from countinghouse.operators.fraud.base import FLAG_COLUMNS
from countinghouse.operators.fraud.rules import (
    HighVelocity,
    LargeTransactions,
    PassThrough,
)
from countinghouse.parameters import validate_int
from countinghouse.plans.episodes import merge_episodes
from countinghouse.plans.trailing import with_trailing_sums
from countinghouse.schema import (
    DATE,
    ID,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from countinghouse.sources.bank import Bank
from countinghouse.sources.days import DateRanges
from countinghouse.sources.increments import (
    BOOKED_ON,
    add_to_totals,
    append_unseen,
    booked_on,
)
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Commit, Snapshot, StoredTable
from countinghouse.streaming.history import HistoryJob
from countinghouse.streaming.runner import StreamJob

_TRANSACTION_FIELDS = {"txn_id": ID, "account_id": ID, "ts": TIMESTAMP_NTZ}
_BOOKING_FIELDS = {**_TRANSACTION_FIELDS, BOOKED_ON: DATE}


class LargeTransactionAlerts(StreamJob):
    """Alerts on each large transaction, enriched with customer and branch details if available."""

    ALERTS = StoredTable(
        "alerts",
        columns(
            **_BOOKING_FIELDS,
            amount=MONEY,
            customer_id=ID,
            customer_name=TEXT,
            branch_id=ID,
            branch_name=TEXT,
        ),
        dated_by="ts",
    )

    def __init__(self, bank: Bank, rule: LargeTransactions | None = None):
        self.bank = bank
        self.rule = rule or LargeTransactions()

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(self.rule.condition()).select(*FLAG_COLUMNS, booked_on())

    def update(self, commit: Commit, batch_df: DataFrame) -> None:
        append_unseen(commit, self.ALERTS, batch_df, self._addressed)

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.ALERTS).drop(BOOKED_ON)

    def _addressed(self, alerts_df: DataFrame) -> DataFrame:
        """Enrich alerts with account, customer and branch details.

        Accounts and customers are semi-joined first to avoid shuffling the full tables.
        """
        accounts_df = semi_join(self.bank.accounts, alerts_df, "account_id")
        customers_df = semi_join(self.bank.customers, accounts_df, "customer_id")
        return (
            alerts_df.join(accounts_df, "account_id", "left")
            .join(customers_df, "customer_id", "left")
            .join(self.bank.branches, "branch_id", "left")
        )


class VelocityAlerts(HistoryJob):
    """Alerts on high-velocity attempts and updates their counts when late data arrives."""

    HISTORY = StoredTable("attempts", columns(**_BOOKING_FIELDS), dated_by="ts")
    ALERTS = StoredTable(
        "alerts",
        columns(**_TRANSACTION_FIELDS, n_attempts=LongType()),
        key=("txn_id",),
        dated_by="ts",
    )

    def __init__(self, rule: HighVelocity | None = None):
        self.rule = rule or HighVelocity()

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_attempt()).select(*_TRANSACTION_FIELDS, booked_on())

    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        lookback = self.rule.look_back
        with self.neighbourhood(commit, new_df, date_ranges, lookback) as context_df:
            sum_exprs = {"n_attempts": lit(1), "n_fresh": col("is_fresh").cast("int")}
            counts_df = with_trailing_sums(
                context_df, ["account_id"], lookback, **sum_exprs
            )
            changed_df = counts_df.where(col("n_fresh") > 0)
            commit.upsert(
                self.ALERTS, changed_df.where(col("n_attempts") >= self.rule.min_count)
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.ALERTS)


class PassThroughAlerts(HistoryJob):
    """Alerts on debits that drain a recent deposit, regardless of arrival order."""

    HISTORY = StoredTable(
        "flows",
        columns(**_BOOKING_FIELDS, amount=MONEY, is_inflow=BooleanType()),
        dated_by="ts",
    )
    ALERTS = StoredTable(
        "alerts",
        columns(**_TRANSACTION_FIELDS, amount=MONEY, deposit_txn_id=ID),
        dated_by="ts",
    )

    def __init__(self, rule: PassThrough | None = None):
        self.rule = rule or PassThrough()

    def select(self, stream_df: DataFrame) -> DataFrame:
        return self.rule.flows(stream_df, booked_on())

    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        lookback = self.rule.look_back
        existing_alerts_df = commit.read(
            self.ALERTS, date_ranges.widened(lookback, lookback)
        )
        with self.neighbourhood(commit, new_df, date_ranges, lookback) as context_df:
            matches_df = self.rule.forwarding.forwarded(context_df.drop("is_fresh"))
            alerts_df = matches_df.join(existing_alerts_df, "txn_id", "left_anti")
            commit.append(
                self.ALERTS,
                alerts_df.withColumnRenamed("inflow_txn_id", "deposit_txn_id"),
            )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.ALERTS)


class DeclineBursts(HistoryJob):
    """Sessionizes declines at most ``gap_minutes`` apart into bursts.

    A late-arriving decline can merge two bursts. Bursts with fewer than ``min_declines`` are also
    stored, since later micro-batches may extend them.
    """

    HISTORY = StoredTable(
        "declines", columns(**_BOOKING_FIELDS, amount=MONEY), dated_by="ts"
    )
    BURSTS = StoredTable(
        "bursts",
        columns(
            account_id=ID,
            started_at=TIMESTAMP_NTZ,
            ended_at=TIMESTAMP_NTZ,
            n_declines=LongType(),
            total_amount=MONEY_TOTAL,
        ),
        key=("account_id", "ended_at"),
        dated_by="ended_at",
    )
    LONGEST_DAYS = "longest_burst_days"

    def __init__(self, gap_minutes: int = 10, min_declines: int = 3):
        self.gap = timedelta(minutes=validate_int("gap_minutes", gap_minutes))
        self.min_declines = validate_int("min_declines", min_declines)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_declined()).select(*FLAG_COLUMNS, booked_on())

    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        # The longest burst so far bounds how late a burst near a new decline can end.
        max_burst_days = commit.progress.get(self.LONGEST_DAYS, 0)
        end_ranges = date_ranges.widened(
            before=self.gap, after=self.gap + timedelta(days=max_burst_days)
        )
        singleton_bursts_df = new_df.select(
            "account_id",
            col("ts").alias("started_at"),
            col("ts").alias("ended_at"),
            lit(1).alias("n_declines"),
            col("amount").alias("total_amount"),
        )
        aggregations = {"n_declines": F.sum, "total_amount": total_or_zero}
        with Workspace() as workspace:
            existing_df = workspace.materialize(
                semi_join(commit.read(self.BURSTS, end_ranges), new_df, "account_id")
            )
            merged = workspace.save(
                merge_episodes(
                    union_by_name([existing_df, singleton_bursts_df]),
                    "account_id",
                    self.gap,
                    **aggregations,
                ),
                days=F.max(
                    datediff(truncate_to_day("ended_at"), truncate_to_day("started_at"))
                ),
            )
            commit.restate(self.BURSTS, existing_df, merged.rows)
        commit.progress[self.LONGEST_DAYS] = max(
            max_burst_days, merged.figures["days"] or 0
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.BURSTS).where(col("n_declines") >= self.min_declines)


class SpendSpikeAlerts(HistoryJob):
    """Alerts on daily spending spikes. Late data can add or retract alerts for later days."""

    HISTORY = StoredTable(
        "debits",
        columns(txn_id=ID, account_id=ID, on_date=DATE, amount=MONEY, booked_on=DATE),
        dated_by="on_date",
    )
    SPENDING = StoredTable(
        "daily_spending",
        columns(account_id=ID, on_date=DATE, day_total=MONEY_TOTAL),
        key=("account_id", "on_date"),
        dated_by="on_date",
    )
    ALERTS = StoredTable(
        "alerts",
        columns(
            account_id=ID, on_date=DATE, day_total=MONEY_TOTAL, baseline=DoubleType()
        ),
        key=("account_id", "on_date"),
        dated_by="on_date",
    )

    def __init__(self, detector: DailySpendSpikes | None = None):
        self.detector = detector or DailySpendSpikes()

    def select(self, stream_df: DataFrame) -> DataFrame:
        return self.detector.debits(stream_df, booked_on())

    def take_in(
        self, commit: Commit, new_df: DataFrame, date_ranges: DateRanges
    ) -> None:
        spend_df = new_df.withColumnRenamed("amount", "day_total")
        updated_totals_df = add_to_totals(commit, self.SPENDING, spend_df, date_ranges)
        lookback = timedelta(days=self.detector.days)
        affected_ranges = date_ranges.widened(after=lookback)
        daily_spend_df = commit.read(
            self.SPENDING, affected_ranges.widened(before=lookback)
        )
        spikes_df = self.detector.spikes(
            semi_join(daily_spend_df, updated_totals_df, "account_id")
        )
        existing_alerts_df = semi_join(
            commit.read(self.ALERTS, affected_ranges), updated_totals_df, "account_id"
        )
        commit.restate(
            self.ALERTS,
            existing_alerts_df,
            spikes_df.where(affected_ranges.hold("on_date")),
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.ALERTS)
