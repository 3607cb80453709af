"""Retail banking analytics on Spark: balances, loans, fraud patterns and financial anomalies."""

from countinghouse.session import build_session
from countinghouse.sources.bank import Bank
from countinghouse.sources.store import Store
from countinghouse.sources.tables import read_table, write_table

__all__ = ["Bank", "Store", "build_session", "read_table", "write_table"]
