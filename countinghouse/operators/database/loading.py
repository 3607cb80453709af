"""Validation and loading of raw extracts into the database."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull
from pyspark.sql.types import StructType

from countinghouse.functions.constraints import fails_check, violation_reason
from countinghouse.functions.frames import create_literal_df
from countinghouse.schema import DATABASE_TABLES, TEXT, TableSpec, columns
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank
from countinghouse.sources.days import DateRanges
from countinghouse.sources.formats import CORRUPT_RECORD_COL
from countinghouse.sources.store import Commit, Store, StoredTable

# Tables are partitioned by load status, so one pass writes both loaded and quarantined rows.
LOAD_STATUS = "fate"
LOADED, QUARANTINED = "loaded", "quarantined"


def to_stored_table(spec: TableSpec) -> StoredTable:
    audit_fields = columns(reason=TEXT, **{CORRUPT_RECORD_COL: TEXT, LOAD_STATUS: TEXT})
    schema = StructType([*spec.schema, *audit_fields])
    return StoredTable(
        spec.name, schema, dated_by=spec.dated_by, partition_by=(LOAD_STATUS,)
    )


def load_bank(raw: Bank, folder: str, **metadata: Any) -> DataFrame:
    """Load the valid rows of the six tables into ``folder`` and return load metrics per table.

    Transactions are deduplicated. Rows that violate a constraint or cannot be parsed are
    quarantined with the reason. Orphan rows are kept. Each source is parsed once. A missing column
    fails the load before anything is written. All tables are committed atomically, together with
    the caller's ``metadata``, provided the stored row counts reconcile with the source.
    """
    spark = raw.spark
    source_dfs = run_concurrently(
        spark, [partial(raw.inspected_table, spec) for spec in DATABASE_TABLES]
    )
    with Store(spark, folder).commit(**metadata) as commit:
        load_tasks = [
            partial(_load_table, commit, *table)
            for table in zip(DATABASE_TABLES, source_dfs)
        ]
        table_metrics = run_concurrently(spark, load_tasks)
    return create_literal_df(
        spark,
        **{
            name: [metrics[name] for metrics in table_metrics]
            for name in table_metrics[0]
        },
    )


def database_exists(spark: SparkSession, folder: str) -> bool:
    store = Store(spark, folder)
    return all(store.holds(spec.name) for spec in DATABASE_TABLES)


def open_database(
    spark: SparkSession,
    folder: str,
    days: DateRanges | None = None,
    **other_tables: str | DataFrame,
) -> Bank:
    """Open the bank that :func:`load_bank` wrote to ``folder``, plus extra tables such as the feed.

    If ``days`` is given, the ledger is pruned to those dates and other transactions are not read.
    """
    store, tables = Store(spark, folder), {}
    for spec in DATABASE_TABLES:
        df = store.read(spec.name, days if spec.dated_by else None)
        tables[spec.name] = df.where(col(LOAD_STATUS) == LOADED).select(*spec.columns)
    return Bank(spark, {**other_tables, **tables}, free_of_copies=True)


def read_quarantine(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return a table's quarantined rows, with the ``reason`` and any corrupt record's raw text."""
    return (
        Store(spark, folder)
        .read(table)
        .where(col(LOAD_STATUS) == QUARANTINED)
        .drop(LOAD_STATUS)
    )


def _load_table(
    commit: Commit, spec: TableSpec, raw: DataFrame
) -> dict[str, str | int]:
    df = raw.withColumn("count", lit(1))
    if spec.has_copies:
        df = raw.groupBy(*raw.columns).count()
    is_corrupt = col(CORRUPT_RECORD_COL).isNotNull()
    is_invalid = fails_check(spec)
    status_cols = {
        "reason": when(is_corrupt, "unreadable").when(
            is_invalid, violation_reason(spec)
        ),
        LOAD_STATUS: when(is_corrupt | is_invalid, QUARANTINED).otherwise(LOADED),
    }
    observation = Observation()
    table = to_stored_table(spec)
    n_rows, n_duplicates = (
        zeroifnull(F.sum(col("count") - offset)) for offset in (0, 1)
    )
    df = df.observe(observation, n_rows.alias("n_rows"), n_duplicates.alias("n_copies"))
    commit.replace(table, df.withColumns(status_cols))
    counts = (
        count_if(col(LOAD_STATUS) == status).alias(f"n_{status}")
        for status in (QUARANTINED, LOADED)
    )
    metrics = observation.get | commit.read(table).agg(*counts).first().asDict()
    if (
        metrics["n_rows"]
        != metrics["n_copies"] + metrics["n_quarantined"] + metrics["n_loaded"]
    ):
        raise RuntimeError(
            f"the rows stored for {spec.name} do not add up to those read: {metrics}"
        )
    return {"table_name": spec.name, **metrics}
