"""Ad hoc SQL queries over the bank's tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from countinghouse.schema import DATABASE_TABLES
from countinghouse.sources.bank import Bank

HIGH_BALANCE_BORROWERS_SQL = """
WITH holders AS (
    SELECT customer_id, branch_id, total_balance
    FROM (SELECT customer_id, sum(balance) AS total_balance FROM accounts GROUP BY customer_id)
    JOIN customers USING (customer_id)
    WHERE branch_id IS NOT NULL AND total_balance IS NOT NULL
),
branch_totals AS (
    SELECT branch_id, sum(total_balance) AS branch_total, count(*) AS n_holders
    FROM holders
    GROUP BY branch_id
)
SELECT customer_id, branch_id, total_balance,
       CAST(branch_total AS DOUBLE) / n_holders AS branch_mean, n_loans
FROM holders
JOIN (
    SELECT customer_id, count(*) AS n_loans FROM loans WHERE status = :loan_status GROUP BY ALL
) USING (customer_id)
JOIN branch_totals USING (branch_id)
WHERE total_balance * n_holders >= branch_total
"""


def run_bank_sql(
    bank: Bank, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Register the six tables as temporary views of the same name and run a Spark SQL query.

    ``args`` supplies the query's ``:name`` parameters, which are bound as values and never parsed
    as SQL.
    """
    for spec in DATABASE_TABLES:
        bank.table(spec).createOrReplaceTempView(spec.name)
    return bank.spark.sql(query, args=dict(args or {}))
