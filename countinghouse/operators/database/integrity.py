"""Integrity checks that validate database constraints on existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from countinghouse.functions.constraints import ROW_CHECKS, fails_check
from countinghouse.functions.frames import create_literal_df, union_by_name
from countinghouse.schema import DATABASE_TABLES, TableSpec
from countinghouse.sources.bank import Bank

CHECKS = ("duplicate_key", *ROW_CHECKS, "orphan")


def integrity_violations(bank: Bank) -> DataFrame:
    """Return ``table_name, check_name, n_violations`` for every table and check, including zeros.

    ``duplicate_key`` counts duplicated key values; the other checks count rows.
    """
    count_dfs = [
        create_literal_df(
            bank.spark, table_name=[spec.name for spec in DATABASE_TABLES]
        )
    ]
    for spec in DATABASE_TABLES:
        for count_df in _count_violations(bank, spec):
            count_dfs.append(count_df.withColumn("table_name", lit(spec.name)))
    return (
        union_by_name(count_dfs)
        .groupBy("table_name")
        .agg(*(zeroifnull(F.sum(check)).alias(check) for check in CHECKS))
        .unpivot("table_name", list(CHECKS), "check_name", "n_violations")
    )


def _count_violations(bank: Bank, spec: TableSpec) -> list[DataFrame]:
    """Return partial violation counts, in columns named after the checks."""
    df = bank.table(spec)
    check_counts = [
        count_if(fails_check(spec, check)).alias(check) for check in ROW_CHECKS
    ]
    if spec.parent:
        # Pre-aggregate by foreign key so the join sees one row per parent, regardless of skew.
        foreign_key = spec.parent.key
        parents_df = (
            bank.table(spec.parent)
            .select(foreign_key, lit(True).alias("is_known"))
            .distinct()
        )
        per_parent_df = df.groupBy(foreign_key).agg(
            count(foreign_key).alias("n_children"), *check_counts
        )
        orphan_count = when(col("is_known").isNull(), col("n_children")).alias("orphan")
        count_dfs = [
            per_parent_df.join(parents_df, foreign_key, "left").select(
                *ROW_CHECKS, orphan_count
            )
        ]
    else:
        count_dfs = [df.agg(*check_counts)]
    if spec.key:
        duplicate_keys_df = (
            df.groupBy(spec.key).agg(count(spec.key).alias("n")).where(col("n") > 1)
        )
        count_dfs.append(duplicate_keys_df.select(lit(1).alias("duplicate_key")))
    return count_dfs
