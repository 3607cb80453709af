"""Registry of built-in queries by name. Each takes a session and a directory of extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from countinghouse.operators.anomalies import queries as anomalies
from countinghouse.operators.customers import queries as customers
from countinghouse.operators.database import queries as database
from countinghouse.operators.estimates import queries as estimates
from countinghouse.operators.fraud import queries as fraud
from countinghouse.operators.loans import queries as loans
from countinghouse.operators.models import queries as models
from countinghouse.operators.networks import queries as networks
from countinghouse.operators.reports import queries as reports
from countinghouse.streaming import queries as streaming

_QUERY_MODULES = (
    reports,
    database,
    customers,
    loans,
    fraud,
    anomalies,
    networks,
    estimates,
    models,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
