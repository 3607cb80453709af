"""Change data capture (CDC) for the accounts table: current state and SCD Type 2 history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when
from pyspark.sql.types import BooleanType, StructType

from countinghouse.functions.clock import timestamp_literal
from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.plans.timeline import WindowFrame, Timeline, running_min, running_sum
from countinghouse.schema import ACCOUNTS, ID, TIMESTAMP_NTZ, columns
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import materialize
from countinghouse.sources.store import Commit, Store, StoredTable

CHANGE_TYPES = ("insert", "update", "delete")

# Deleted accounts are kept as tombstones, so a late-arriving older change cannot restore them.
ACCOUNT_STATES = StoredTable(
    "account_states",
    StructType(
        [
            *ACCOUNTS.schema,
            *columns(is_present=BooleanType(), changed_at=TIMESTAMP_NTZ, change_id=ID),
        ]
    ),
    key=("account_id",),
)


def merge_account_changes(bank: Bank, folder: str) -> DataFrame:
    """Merge the change log into the accounts stored in ``folder``; return non-deleted accounts.

    The first call initializes the table from the bank's accounts. The merge is idempotent: changes
    may be batched arbitrarily, arrive out of order or be replayed.
    """
    store = Store(bank.spark, folder)
    with store.commit() as commit:
        if not commit.holds(ACCOUNT_STATES.name):
            init_account_states(commit, bank.accounts)
        apply_changes(commit, bank.account_changes)
    current_df = store.read(ACCOUNT_STATES).where("is_present")
    return current_df.select(
        *ACCOUNTS.columns, col("change_id").alias("last_change_id")
    )


def init_account_states(commit: Commit, accounts_df: DataFrame) -> None:
    defaults = {
        "is_present": lit(True),
        "changed_at": lit(None),
        "change_id": lit(None),
    }
    commit.replace(ACCOUNT_STATES, accounts_df.withColumns(defaults))


def apply_changes(commit: Commit, changes_df: DataFrame) -> DataFrame:
    """Upsert each account's latest change if newer than the stored one; return the new states."""
    version = struct("changed_at", "change_id")
    states_df = semi_join(commit.read(ACCOUNT_STATES), changes_df, "account_id")
    stored_df = states_df.select("account_id", "opening_balance", version.alias("seen"))
    joined_df = _get_latest_changes(changes_df, "account_id").join(
        stored_df, "account_id", "left"
    )
    is_newer = col("seen.change_id").isNull() | (version > col("seen"))
    return commit.upsert(ACCOUNT_STATES, joined_df.where(is_newer))


def account_history(bank: Bank) -> DataFrame:
    """Return the SCD Type 2 history of each account's owner and balance.

    Each version is valid in ``[valid_from, valid_to)``, where a null bound is open-ended. No-op
    changes create no version, and a deletion leaves a gap.
    """
    initial_df = bank.accounts.withColumn("is_present", lit(True))
    changes_df = _get_latest_changes(bank.account_changes, "account_id", "changed_at")
    changed_at = col("changed_at")
    state = col("state")
    states_df = union_by_name([initial_df, changes_df]).select(
        "account_id",
        "changed_at",
        changed_at.isNotNull().alias("is_change"),
        coalesce(changed_at, timestamp_literal(datetime.min)).alias("since"),
        when(col("is_present"), struct("customer_id", "balance")).alias("state"),
    )
    timeline = Timeline.of(
        materialize(states_df), ["account_id"], ["since", "is_change"], lags=1
    )
    is_new_version = col("differs") & state.isNotNull()
    return (
        timeline.with_columns(
            differs=~state.eqNullSafe(lag(state).over(timeline.window))
        )
        .with_running(
            version_no=running_sum(is_new_version.cast("int")),
            valid_to=running_min(when(col("differs"), changed_at), WindowFrame.AFTER),
        )
        .rows()
        .where(is_new_version)
        .select(
            "account_id",
            "version_no",
            "state.*",
            changed_at.alias("valid_from"),
            "valid_to",
        )
    )


def _get_latest_changes(changes_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest insert, update or delete per key, by ``changed_at`` then ``change_id``."""
    value_cols = [
        n
        for n in ("changed_at", "change_id", "customer_id", "balance")
        if n not in keys
    ]
    is_present = (col("change_type") != "delete").alias("is_present")
    return (
        changes_df.where(col("change_type").isin(*CHANGE_TYPES))
        .groupBy(*keys)
        .agg(F.max(struct(*value_cols, is_present)).alias("last"))
        .select(*keys, "last.*")
    )
