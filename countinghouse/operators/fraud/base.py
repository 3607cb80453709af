"""Base classes for fraud rules, and helpers that evaluate several rules in one ledger scan."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from countinghouse.functions.ledger import (
    is_attempt,
    is_debit,
    is_declined,
    is_posted,
    is_transfer,
)
from countinghouse.plans.sampled import SampledFrame
from countinghouse.plans.timeline import RunningAggregate, Timeline

FLAG_COLUMNS = ("txn_id", "account_id", "ts", "amount")
ORDER_COLUMNS = ("ts", "txn_id")


class Rule(ABC):
    """Base class for fraud detection rules. Parameters are validated on construction.

    ``look_back`` is the lookback window needed to evaluate the rule. Outside that window, a rule
    may depend only on an account's first posted row and its first transfer to each counterparty;
    incremental screening relies on this. A rule with ``sorts`` set receives the ledger with a
    sample, and declares in ``lags`` and ``leads`` how many preceding and following rows it reads.
    """

    name: str
    look_back = timedelta(0)
    sorts = True
    lags = 0
    leads = 0

    @abstractmethod
    def flags(self, ledger: SampledFrame) -> DataFrame:
        """Return one ``txn_id, account_id, ts, amount, pattern`` row per flagged transaction."""

    def _labelled(self, flagged_df: DataFrame) -> DataFrame:
        return flagged_df.select(*FLAG_COLUMNS, lit(self.name).alias("pattern"))


class RowRule(Rule):
    """A rule that evaluates each attempt independently."""

    sorts = False

    @abstractmethod
    def condition(self) -> Column:
        """Return the predicate that flags a ledger row."""

    def flags(self, ledger: SampledFrame) -> DataFrame:
        return self._labelled(ledger.rows.where(self.condition())).distinct()


class SequenceRule(Rule):
    """A rule evaluated over an account's ordered attempts. Sequence rules share one ledger sort.

    The status and type codes are replaced by the booleans ``posted``, ``declined`` and ``debit``.
    """

    def window_columns(self, attempts: Timeline) -> dict[str, Column]:
        """Return the window expressions over adjacent attempts required by :meth:`condition`."""
        return {}

    def running_columns(self) -> dict[str, RunningAggregate]:
        """Return the running aggregates required by :meth:`condition`."""
        return {}

    @abstractmethod
    def condition(self) -> Column:
        """Return the predicate that flags an attempt."""

    def flags(self, ledger: SampledFrame) -> DataFrame:
        return sequence_flags(ledger, [self])


class PairRule(Rule):
    """A rule evaluated per (account, counterparty) pair. Pair rules share one sort.

    The input is the account's posted debits to the counterparty, with ``transfer`` marking the
    transfers, plus the transfers ``received`` from it. Debits sort first on timestamp ties and are
    the only rows that can be flagged. This avoids a transfer-level self-join, which would be
    expensive for accounts that transact with each other frequently.
    """

    transfers_only = True
    sees_received = False

    @abstractmethod
    def running_columns(self) -> dict[str, RunningAggregate]:
        """Return the running aggregates required by :meth:`condition`."""

    @abstractmethod
    def condition(self) -> Column:
        """Return the predicate that flags a debit."""

    def flags(self, ledger: SampledFrame) -> DataFrame:
        return pair_flags(ledger, [self])


def pair_flags(ledger: SampledFrame, rules: Sequence[PairRule]) -> DataFrame:
    """Evaluate several pair rules with a single scan and sort."""
    is_received, sender, receiver = map(
        col, ("received", "account_id", "counterparty_id")
    )
    is_transfer_type = col("txn_type") == "transfer"
    type_filter = (
        is_transfer_type if all(rule.transfers_only for rule in rules) else is_debit()
    )
    is_mirrored = is_transfer() & any(rule.sees_received for rule in rules)
    directions = when(is_mirrored, lit([False, True])).otherwise(lit([False]))
    legs = (
        ledger.where(is_posted() & type_filter & receiver.isNotNull())
        .select("*", explode(directions).alias("received"))
        .select(
            when(is_received, receiver).otherwise(sender).alias("account_id"),
            when(is_received, sender).otherwise(receiver).alias("partner_id"),
            *("ts", "received", "txn_id", "amount", is_transfer_type.alias("transfer")),
        )
    )
    order_by = ["ts", "received", "txn_id"]
    timeline = Timeline.of(
        legs, ["account_id", "partner_id"], order_by, drop_copies=True
    )
    running_aggs = {
        name: agg for rule in rules for name, agg in rule.running_columns().items()
    }
    debits_df = timeline.with_running(**running_aggs).rows().where(~is_received)
    return _explode_flags(
        debits_df, [when(rule.condition(), rule.name) for rule in rules]
    )


def sequence_flags(
    ledger: SampledFrame,
    rules: Sequence[SequenceRule],
    row_rules: Sequence[RowRule] = (),
) -> DataFrame:
    """Evaluate several sequence rules, and any ``row_rules``, with a single scan and sort."""
    indicators = (
        is_posted().alias("posted"),
        is_declined().alias("declined"),
        is_debit().alias("debit"),
    )
    row_rule_cols = [rule.condition().alias(rule.name) for rule in row_rules]
    attempts = Timeline.of(
        ledger.where(is_attempt()).select(*FLAG_COLUMNS, *indicators, *row_rule_cols),
        ["account_id"],
        ORDER_COLUMNS,
        lags=max(rule.lags for rule in rules),
        leads=max(rule.leads for rule in rules),
        drop_copies=True,
    )
    window_cols, running_aggs = {}, {}
    for rule in rules:
        window_cols |= rule.window_columns(attempts)
        running_aggs |= rule.running_columns()
    patterns = [when(rule.condition(), rule.name) for rule in rules]
    patterns += [when(col(rule.name), rule.name) for rule in row_rules]
    return _explode_flags(
        attempts.with_running(**running_aggs).with_columns(**window_cols).rows(),
        patterns,
    )


def _explode_flags(df: DataFrame, patterns: Sequence[Column]) -> DataFrame:
    return (
        df.where(coalesce(*patterns).isNotNull())
        .select(*FLAG_COLUMNS, explode(array(*patterns)).alias("pattern"))
        .dropna(subset="pattern")
    )
