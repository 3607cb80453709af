"""Apply a selection of fraud rules to the transaction ledger."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from countinghouse.functions.frames import union_by_name
from countinghouse.operators.fraud.base import (
    PairRule,
    RowRule,
    Rule,
    SequenceRule,
    pair_flags,
    sequence_flags,
)
from countinghouse.operators.fraud.rules import RULES
from countinghouse.parameters import Selection, select
from countinghouse.plans.sampled import SampledFrame
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank

SCREENING_COLUMNS = (
    "txn_id",
    "account_id",
    "ts",
    "txn_type",
    "status",
    "amount",
    "counterparty_id",
)


def configure_rules(rules: Selection = None) -> list[Rule]:
    """Instantiate the selected rules. Unknown names and invalid parameters raise ``ValueError``."""
    return [
        RULES[name](**params) for name, params in select("rule", rules, RULES).items()
    ]


def fraud_patterns(bank: Bank, rules: Selection = None) -> DataFrame:
    """Return one row per flagged transaction and matching rule.

    ``rules`` lists rule names or maps them to parameters, as in
    ``{"high_velocity": {"min_count": 5}, "off_hours": {"start": 22}}``. Defaults to all ten rules.
    """
    return apply_rules(bank.transactions, configure_rules(rules))


def apply_rules(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the flags raised by ``rules``, batching rules by type to minimize ledger passes."""
    sequence_rules = [rule for rule in rules if isinstance(rule, SequenceRule)]
    fused_row_rules = (
        [rule for rule in rules if isinstance(rule, RowRule)] if sequence_rules else []
    )
    pair_rules = [rule for rule in rules if isinstance(rule, PairRule)]
    passes = [
        rule.flags
        for rule in rules
        if rule not in sequence_rules + fused_row_rules + pair_rules
    ]
    if pair_rules:
        passes.append(partial(pair_flags, rules=pair_rules))
    if sequence_rules:
        passes.append(
            partial(sequence_flags, rules=sequence_rules, row_rules=fused_row_rules)
        )

    ledger = SampledFrame(transactions.select(*SCREENING_COLUMNS))
    if any(rule.sorts for rule in rules):
        ledger = SampledFrame.of(
            ledger.rows, overlap=max(rule.lags + rule.leads for rule in rules)
        )
    if len(passes) > 1:
        ledger = ledger.drawn()
    return union_by_name(
        run_concurrently(
            transactions.sparkSession, [partial(run, ledger) for run in passes]
        )
    )
