"""Command-line interface: ``python -m countinghouse``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countinghouse.catalog import QUERIES
from countinghouse.operators.anomalies.detectors import financial_anomalies
from countinghouse.operators.database.adhoc import run_bank_sql
from countinghouse.operators.fraud.screening import fraud_patterns
from countinghouse.operators.reports.analysis import run_analysis
from countinghouse.session import build_session
from countinghouse.sources.bank import Bank
from countinghouse.sources.tables import publish


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:33}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("countinghouse").setLevel(logging.INFO)
    try:
        result = options.action(build_session(options.master), options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))
    if options.show:
        result.show(options.show, truncate=60)


def _handle_analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.output:
        raise ValueError("analyse needs --output")
    return run_analysis(spark, options.data, options.output)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.query]
    if "output" in inspect.signature(query).parameters:
        return query(spark, options.data, options.output)
    return _publish_if_requested(query(spark, options.data), options)


def _handle_screen(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _publish_if_requested(
        fraud_patterns(Bank(spark, options.data), options.rules), options
    )


def _handle_detect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _publish_if_requested(
        financial_anomalies(Bank(spark, options.data), options.detectors), options
    )


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _publish_if_requested(
        run_bank_sql(Bank(spark, options.data), options.statement, options.args),
        options,
    )


def _publish_if_requested(result: DataFrame, options: argparse.Namespace) -> DataFrame:
    return publish(result, options.output) if options.output else result


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with one extract per table"
    )
    common_parser.add_argument("--output", help="folder in which to store the result")
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="countinghouse", description="Retail banking analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a ready-made query"
    )
    run_parser.add_argument("query", choices=list(QUERIES), metavar="query")
    run_parser.set_defaults(action=_handle_run)

    analyse_parser = subparsers.add_parser(
        "analyse", parents=[common_parser], help="run the whole analysis"
    )
    analyse_parser.set_defaults(action=_handle_analyse)

    screen_parser = subparsers.add_parser(
        "screen", parents=[common_parser], help="run chosen fraud rules"
    )
    screen_parser.add_argument(
        "--rules", type=json.loads, help="JSON: names, or names with parameters"
    )
    screen_parser.set_defaults(action=_handle_screen)

    detect_parser = subparsers.add_parser(
        "detect", parents=[common_parser], help="run chosen detectors"
    )
    detect_parser.add_argument(
        "--detectors", type=json.loads, help="JSON, like --rules of screen"
    )
    detect_parser.set_defaults(action=_handle_detect)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="run SQL over the six tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--args", type=json.loads, help="JSON: values for the :name markers"
    )
    sql_parser.set_defaults(action=_handle_sql)
    return parser
