"""The whole analysis from one entry point."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from countinghouse.functions.frames import union_by_name
from countinghouse.operators.anomalies.detectors import financial_anomalies
from countinghouse.operators.customers.wealth import top_customers_by_balance
from countinghouse.operators.database.loading import (
    database_exists,
    load_bank,
    open_database,
)
from countinghouse.operators.fraud.screening import fraud_patterns
from countinghouse.operators.loans.distribution import loan_distribution
from countinghouse.operators.reports.summaries import kpi_summary
from countinghouse.schema import DATABASE_TABLES
from countinghouse.session import run_concurrently
from countinghouse.sources.bank import Bank, find_extract
from countinghouse.sources.filesystem import Location
from countinghouse.sources.store import Store
from countinghouse.sources.tables import publish, read_table, table_exists

# Each report, with the column whose sum serves as its control total.
CONTROL_COLUMNS = {
    "top_customers_by_balance": "total_balance",
    "loan_distribution": "total_principal",
    "fraud_patterns": "amount",
    "financial_anomalies": "observed",
    "kpi_summary": "total_balance",
}


def run_analysis(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Load ``data_dir`` into ``output/database`` and write each report to ``output/<report>``.

    Whatever an earlier run into the same folder has finished is kept, so a stopped run can simply
    be started again. A folder that was built from other extracts is refused. Returns each report's
    rows and control total.
    """
    database = f"{output}/database"
    paths = [
        Location(spark, find_extract(spark, data_dir, spec).path)
        for spec in DATABASE_TABLES
    ]
    extracts = {str(path): path.summary() for path in paths}
    if not database_exists(spark, database):
        load_bank(Bank(spark, data_dir), database, extracts=extracts)
    elif Store(spark, database).progress.get("extracts") != extracts:
        raise ValueError(f"{output} was built from other extracts; choose a new folder")
    bank = open_database(spark, database)

    def report(name: str, build: Callable[[Bank], DataFrame]) -> DataFrame:
        path = f"{output}/{name}"
        return (
            read_table(spark, path)
            if table_exists(spark, path)
            else publish(build(bank), path)
        )

    def flags_then_summary() -> None:
        flags = report("fraud_patterns", fraud_patterns)
        report("kpi_summary", partial(kpi_summary, flags=flags))

    def anomalies() -> None:
        path = f"{output}/financial_anomalies"
        if not table_exists(spark, path):
            financial_anomalies(bank, keep=partial(publish, path=path))

    independent = (top_customers_by_balance, loan_distribution)
    reports = [partial(report, build.__name__, build) for build in independent]
    run_concurrently(spark, [flags_then_summary, anomalies, *reports])
    return union_by_name(
        read_table(spark, f"{output}/{name}").agg(
            lit(name).alias("report"),
            count("*").alias("n_rows"),
            zeroifnull(F.sum(column)).cast("double").alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )
