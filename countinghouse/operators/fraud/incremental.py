"""Incrementally update the stored fraud flags without reprocessing the full ledger."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from countinghouse.functions.frames import null_safe_join, semi_join, union_by_name
from countinghouse.functions.ledger import is_attempt, is_posted, is_transfer
from countinghouse.operators.fraud.screening import (
    SCREENING_COLUMNS,
    configure_rules,
    apply_rules,
)
from countinghouse.parameters import Selection
from countinghouse.schema import ID, MONEY, TEXT, TIMESTAMP_NTZ, columns
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank
from countinghouse.sources.increments import BOOKINGS, Increment, ingest_bookings
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Commit, Store, StoredTable

FLAGS = StoredTable(
    "flags",
    columns(txn_id=ID, account_id=ID, ts=TIMESTAMP_NTZ, amount=MONEY, pattern=TEXT),
    key=("txn_id", "pattern"),
    dated_by="ts",
)
LATEST_CHANGES = StoredTable(
    "latest_changes",
    columns(txn_id=ID, pattern=TEXT, account_id=ID, ts=TIMESTAMP_NTZ, outcome=TEXT),
)
# The only state the rules need from before the lookback window: each account's first posted
# transfer to each payee, and its first other posted row.
FIRST_SEEN = StoredTable(
    "first_seen",
    columns(
        account_id=ID,
        payee_id=ID,
        ts=TIMESTAMP_NTZ,
        txn_id=ID,
        txn_type=TEXT,
        status=TEXT,
        amount=MONEY,
        counterparty_id=ID,
    ),
    key=("account_id", "payee_id"),
)


def update_fraud_flags(
    bank: Bank,
    store_dir: str,
    booked_before: datetime | None = None,
    rules: Selection = None,
) -> Store:
    """Screen the transactions delivered since the last run and merge the results into ``flags``.

    Late-arriving rows can add or retract flags on previously screened transactions.
    ``latest_changes`` lists the flags ``added`` or ``withdrawn`` by the most recent incremental
    update; the initial load does not populate it.
    """
    selected_rules = configure_rules(rules)
    rule_config = json.dumps(
        {rule.name: vars(rule) for rule in selected_rules}, default=str, sort_keys=True
    )
    store = Store(bank.spark, store_dir)
    if store.progress.get("rules", rule_config) != rule_config:
        raise ValueError(
            f"the flags in {store_dir} were raised by other rules or parameters"
        )

    def update_flags(commit: Commit, increment: Increment) -> None:
        if increment.is_first:
            commit.upsert(FLAGS, apply_rules(increment.new, selected_rules))
            return
        look_back = max(rule.look_back for rule in selected_rules)
        with Workspace() as workspace:
            affected_df = workspace.materialize(_get_affected_accounts(increment.new))
            history_df = workspace.materialize(
                _load_history(commit, increment, affected_df, look_back)
            )
            old_flags_df = _filter_affected_flags(
                commit.read(FLAGS, increment.days.onwards()), affected_df
            )
            new_flags_df = _filter_affected_flags(
                apply_rules(history_df, selected_rules), affected_df
            )
            _merge(
                commit, workspace.materialize(_diff_flags(old_flags_df, new_flags_df))
            )

    def process_increment(commit: Commit, increment: Increment) -> None:
        commit.progress["rules"] = rule_config
        steps = (update_flags, _upsert_first_seen)
        run_concurrently(
            bank.spark, [partial(step, commit, increment) for step in steps]
        )

    ingest_bookings(store, bank, booked_before, process_increment)
    return store


def _explode_by_affected_account(transactions_df: DataFrame) -> DataFrame:
    """Explode each attempt into one row per account (``concerns``) whose flags it can affect."""
    sender = col("account_id")
    receiver = col("counterparty_id")
    account_ids = when(is_transfer(), array(sender, receiver)).otherwise(array(sender))
    return transactions_df.where(is_attempt()).withColumn(
        "concerns", explode(account_ids)
    )


def _get_affected_accounts(new_df: DataFrame) -> DataFrame:
    """Return the accounts whose flags can change, with the earliest affected time as ``since``."""
    return (
        _explode_by_affected_account(new_df)
        .groupBy("concerns")
        .agg(F.min("ts").alias("since"))
    )


def _load_history(
    commit: Commit, increment: Increment, affected_df: DataFrame, look_back: timedelta
) -> DataFrame:
    """Load the ledger rows needed to recompute the affected flags. May contain duplicates."""
    bookings_df = commit.read(
        BOOKINGS, increment.days.widened(before=look_back).onwards()
    )
    recent_df = _explode_by_affected_account(bookings_df).join(affected_df, "concerns")
    recent_df = recent_df.where(col("ts") >= col("since") - look_back)
    is_affected = col("account_id") == col("concerns")
    first_seen_df = commit.read(FIRST_SEEN).join(affected_df, is_affected, "left_semi")
    return union_by_name([recent_df, first_seen_df]).select(*SCREENING_COLUMNS)


def _filter_affected_flags(flags: DataFrame, affected_df: DataFrame) -> DataFrame:
    is_affected = (col("account_id") == col("concerns")) & (col("ts") >= col("since"))
    return flags.join(affected_df, is_affected, "left_semi")


def _diff_flags(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the flags, with the change type in ``outcome``."""
    signed_df = union_by_name(
        [old_df.withColumn("vote", lit(-1)), new_df.withColumn("vote", lit(1))]
    )
    outcome = when(F.sum("vote") > 0, "added").when(F.sum("vote") < 0, "withdrawn")
    return (
        signed_df.groupBy(*FLAGS.schema.names)
        .agg(outcome.alias("outcome"))
        .dropna(subset="outcome")
    )


def _merge(commit: Commit, changes_df: DataFrame) -> None:
    is_added = col("outcome") == "added"
    commit.upsert(
        FLAGS, changes_df.where(is_added), deleted=changes_df.where(~is_added)
    )
    commit.replace(LATEST_CHANGES, changes_df)


def _upsert_first_seen(commit: Commit, increment: Increment) -> None:
    payee_id = when(col("txn_type") == "transfer", col("counterparty_id")).alias(
        "payee_id"
    )
    value_cols = [
        name for name in FIRST_SEEN.schema.names if name not in FIRST_SEEN.key
    ]
    posted_df = increment.new.where(is_posted()).select("*", payee_id)
    grouped_df = posted_df.groupBy(*FIRST_SEEN.key).agg(
        F.min(struct(*value_cols)).alias("first")
    )
    earliest_df = grouped_df.select(*FIRST_SEEN.key, "first.*")
    sort_key = struct("ts", "txn_id")
    stored_df = semi_join(commit.read(FIRST_SEEN), posted_df, *FIRST_SEEN.key)
    stored_sort_keys_df = stored_df.select(*FIRST_SEEN.key, sort_key.alias("known"))
    joined_df = null_safe_join(earliest_df, stored_sort_keys_df, FIRST_SEEN.key, "left")
    commit.upsert(
        FIRST_SEEN, joined_df.where(col("known").isNull() | (sort_key < col("known")))
    )
