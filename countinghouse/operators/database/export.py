"""Ledger exports for downstream systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, zeroifnull

from countinghouse.functions.clock import truncate_to_month
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.money import total
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank
from countinghouse.sources.formats import FILE_FORMATS
from countinghouse.sources.tables import write_table


def export_ledger(
    bank: Bank,
    folder: str,
    file_formats: Sequence[str] = FILE_FORMATS,
    mode: str = "error",
    gzip_text: bool = False,
) -> dict[str, DataFrame]:
    """Write the full ledger to ``folder/<format>``, partitioned by month, and read each back.

    Uncompressed CSV and JSON are much larger than Parquet, so use ``gzip_text`` on large ledgers.
    """
    ledger_df = bank.transactions.withColumn("month", truncate_to_month("ts"))
    write = partial(
        write_table, ledger_df, partition_by=["month"], mode=mode, gzip_text=gzip_text
    )
    write_tasks = [partial(write, f"{folder}/{fmt}", fmt) for fmt in file_formats]
    return dict(zip(file_formats, run_concurrently(bank.spark, write_tasks)))


def compute_control_totals(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals per format and month to detect loss of rows, precision or text."""
    return (
        union_by_name(
            df.withColumn("file_format", lit(fmt)) for fmt, df in exports.items()
        )
        .groupBy("file_format", "month")
        .agg(
            count("*").alias("n_rows"),
            total("amount").alias("total_amount"),
            F.max("ts").alias("last_ts"),
            count_if(col("memo").isNull()).alias("n_null_memos"),
            zeroifnull(F.sum(length("memo"))).alias("memo_chars"),
        )
    )
