"""Posting of feed transactions and corrections to the ledger and account balances."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    localtimestamp,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from countinghouse.functions.frames import semi_join, union_by_name
from countinghouse.functions.ledger import is_posted, signed_amount
from countinghouse.functions.money import total_or_zero
from countinghouse.operators.database.feeds import (
    FEED_FIELDS,
    FEED_RECORDS,
    FEED_QUARANTINE,
    is_accepted,
    parse_feed,
)
from countinghouse.plans.ledger import deduplicate_transactions
from countinghouse.schema import ID, MONEY_TOTAL, TRANSACTIONS, TIMESTAMP_NTZ, columns
from countinghouse.session import get_max_group_rows, run_concurrently
from countinghouse.sources.bank import Bank
from countinghouse.sources.scratch import Workspace
from countinghouse.sources.store import Commit, Store, StoredTable

# Transactions are partitioned by id range, so posting a batch reads only the affected partitions.
ID_RANGE = "id_range"
INITIAL_RANGES = 1_000
# Range numbers wrap around modulo this value, which bounds the partition count as ids grow.
MAX_RANGES = 4 * INITIAL_RANGES
_RANGE_WIDTH_KEY = "id_range_width"


def id_range_partitioned_table(name: str, fields: Iterable[StructField]) -> StoredTable:
    schema = StructType([*fields, *columns(id_range=LongType())])
    return StoredTable(name, schema, key=("txn_id",), partition_by=(ID_RANGE,))


LEDGER = id_range_partitioned_table("ledger", TRANSACTIONS.schema)
# The latest feed record for each transaction, and whether the ledger contained it before the feed.
POSTINGS = id_range_partitioned_table(
    "postings", [*FEED_RECORDS.schema, *columns(was_booked=BooleanType())]
)
BALANCES = StoredTable(
    "balances",
    columns(
        account_id=ID,
        balance=MONEY_TOTAL,
        n_inserted=LongType(),
        n_replaced=LongType(),
        last_ts=TIMESTAMP_NTZ,
    ),
    key=("account_id",),
)


def post_transaction_feed(bank: Bank, folder: str) -> Store:
    """Upsert the feed into the stored ``ledger`` and update the stored ``balances`` to match.

    The first call copies the bank's ledger and balances to ``folder``. Both tables are updated in
    one atomic commit, and replaying lines is idempotent.
    """
    store = Store(bank.spark, folder)
    if not store.holds(LEDGER.name):
        with store.commit() as commit:
            copy_ledger = partial(open_ledger, commit, LEDGER, bank.transactions)
            run_concurrently(
                bank.spark, [copy_ledger, partial(open_balances, commit, bank.accounts)]
            )
    with store.commit() as commit:
        posted_df = post_feed_lines(commit, bank.feed, LEDGER)
        updates_df = posted_df.withColumns(
            {"booked_at": localtimestamp(), "memo": lit(None)}
        )
        commit.upsert(LEDGER, updates_df)
    return store


def open_ledger(commit: Commit, ledger: StoredTable, transactions: DataFrame) -> None:
    """Initialize ``ledger`` with deduplicated transactions, partitioned by id range.

    The range width is based on the 5th to 95th percentile of ids, so outliers do not affect it.
    """
    id_percentiles = percentile_approx("txn_id", [0.05, 0.95], 100)
    n_rows, id_bounds = transactions.agg(count("*"), id_percentiles).first()
    low_id, high_id = id_bounds or (0, 0)
    max_group_rows = get_max_group_rows(commit.spark)
    n_ranges = min(INITIAL_RANGES, n_rows // max(max_group_rows, INITIAL_RANGES) + 1)
    commit.progress[_RANGE_WIDTH_KEY] = max(
        max_group_rows, (high_id - low_id) // n_ranges
    )
    df = transactions.withColumn(ID_RANGE, _id_range_partition(commit)).select(
        *ledger.schema.names
    )
    commit.replace(ledger, deduplicate_transactions(df).hint("rebalance", ID_RANGE))


def open_balances(commit: Commit, accounts: DataFrame) -> None:
    """Initialize ``balances`` from the accounts' closing balances."""
    defaults = {"n_inserted": lit(0), "n_replaced": lit(0), "last_ts": lit(None)}
    commit.replace(BALANCES, accounts.withColumns(defaults))


def post_feed_lines(
    commit: Commit, lines_df: DataFrame, ledger: StoredTable
) -> DataFrame:
    """Quarantine invalid lines, apply valid ones to ``balances``, and return the new postings.

    For each transaction the record with the highest ``line_id`` takes precedence, regardless of
    arrival order. The posting or ``ledger`` row that it supersedes is reversed.
    """
    with Workspace() as workspace:
        parsed = workspace.save(
            parse_feed(lines_df).withColumn(ID_RANGE, _id_range_partition(commit)),
            ranges=collect_set(ID_RANGE),
        )
        partition_filter = col(ID_RANGE).isin(sorted(parsed.figures["ranges"]))
        stored_dfs = (
            commit.read(table, partition_filter) for table in (POSTINGS, ledger)
        )
        changes_df = _displacements(parsed.rows.where(is_accepted()), *stored_dfs)
        upsert_rejected = partial(
            commit.upsert, FEED_QUARANTINE, parsed.rows.where(~is_accepted())
        )
        changes_df, _ = run_concurrently(
            commit.spark, [partial(workspace.materialize, changes_df), upsert_rejected]
        )
        posted_df = commit.upsert(POSTINGS, changes_df.select("new.*"))
        _update_balances(commit, changes_df, workspace)
    return posted_df


def _id_range_partition(commit: Commit) -> Column:
    return expr(f"pmod(txn_id DIV {commit.progress[_RANGE_WIDTH_KEY]}, {MAX_RANGES})")


def _displacements(
    records: DataFrame, postings: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per changed transaction with its ``new`` posting and ``old`` state, if any."""
    booked_df = ledger.select(*FEED_FIELDS, lit(True).alias("was_booked"))
    existing_df = semi_join(union_by_name([postings, booked_df]), records, "txn_id")
    incoming_df = records.select(
        *FEED_RECORDS.schema.names, ID_RANGE, lit(True).alias("is_new")
    )
    # Ledger rows have a null line_id, so any posting takes precedence over them.
    version = struct(*POSTINGS.schema.names)
    new = col("new")
    old = col("old")
    is_new = col("is_new")
    return (
        union_by_name([existing_df, incoming_df])
        .groupBy("txn_id")
        .agg(
            F.max(when(is_new, version)).alias("new"),
            F.max(when(is_new.isNull(), version)).alias("old"),
        )
        .where(old.line_id.isNull() | (new.line_id > old.line_id))
        .select(
            new.withField("was_booked", old.was_booked.eqNullSafe(True)).alias("new"),
            "old",
        )
    )


def _update_balances(
    commit: Commit, changes_df: DataFrame, workspace: Workspace
) -> None:
    applied_df = changes_df.select("new.*", lit(1).alias("sign"))
    reversed_df = changes_df.where(col("old").isNotNull()).select(
        "old.*", lit(-1).alias("sign")
    )
    sign = col("sign")

    def count_net_postings(condition: Column) -> Column:
        return F.sum(when(col("line_id").isNotNull() & condition, sign).otherwise(0))

    def get_latest_posting_ts(condition: Column) -> Column:
        return F.max(
            when(col("line_id").isNotNull() & is_posted() & condition, col("ts"))
        )

    entries_df = union_by_name([applied_df, reversed_df])
    deltas_df = entries_df.groupBy("account_id").agg(
        total_or_zero(when(is_posted(), signed_amount() * sign)).alias("moved"),
        count_net_postings(~col("was_booked")).alias("more_inserted"),
        count_net_postings(col("was_booked")).alias("more_replaced"),
        get_latest_posting_ts(sign > 0).alias("last_done"),
        get_latest_posting_ts(sign < 0).alias("last_undone"),
    )
    current_df = workspace.materialize(
        commit.read(BALANCES).join(deltas_df, "account_id")
    )
    # Recompute last_ts from the postings only where a correction reverses an account's latest one.
    is_latest_reversed = col("last_undone") >= col("last_ts")
    postings_df = semi_join(
        commit.read(POSTINGS), current_df.where(is_latest_reversed), "account_id"
    )
    latest_ts_df = (
        postings_df.where(is_posted())
        .groupBy("account_id")
        .agg(F.max("ts").alias("looked_up"))
    )
    last_ts = when(is_latest_reversed, col("looked_up")).otherwise(
        greatest("last_ts", "last_done")
    )
    updated_df = current_df.join(latest_ts_df, "account_id", "left").withColumns(
        {
            "last_ts": last_ts,
            "balance": col("balance") + col("moved"),
            "n_inserted": col("n_inserted") + col("more_inserted"),
            "n_replaced": col("n_replaced") + col("more_replaced"),
        }
    )
    commit.upsert(BALANCES, updated_df)
