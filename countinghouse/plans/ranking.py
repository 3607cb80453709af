"""Top-N ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from countinghouse.parameters import validate_int


def rank_top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows, with their rank in a leading ``place`` column.

    Each task keeps its local top ``n``, so only those rows are merged and ranked.
    """
    rank = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return (
        df.orderBy(*order_by)
        .limit(validate_int("n", n))
        .select(rank.alias("place"), "*")
    )
