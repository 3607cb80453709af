"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task. This module counts the
values first, then computes cumulative counts with a :class:`Timeline`, which splits large groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.types import DecimalType

from countinghouse.plans.timeline import WindowFrame, Timeline, running_sum
from countinghouse.sources.scratch import materialize, save

# Scale 6 exactly represents a quartile of monetary amounts, and a quartile of deviations from it.
QUANTILE = DecimalType(32, 6)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, **probabilities: Decimal
) -> DataFrame:
    """Return one materialized row per group with the named quantiles of its non-null decimals.

    For ``n`` sorted values indexed from 0, a quantile lies at ``probability * (n - 1)``, with
    linear interpolation. Probabilities must have at most two decimal places.
    """
    counts = save(
        rows.where(value.isNotNull()).groupBy(*keys, value.alias("value")).count()
    )
    ranked = (
        Timeline.of(counts, keys, ["value"])
        .with_running(
            below=running_sum("count", WindowFrame.BEFORE),
            above=running_sum("count", WindowFrame.AFTER),
        )
        .rows()
    )
    first_index = col("below")
    last_index = first_index + col("count") - 1

    def interpolate_quantile(probability: Decimal) -> Column:
        # A value has weight 1 if its index range contains the quantile position; otherwise the
        # weight falls linearly with distance. Positions are scaled by 100 to stay integral.
        scaled_position = (last_index + col("above")) * int(probability * 100)
        distance = greatest(
            first_index * 100 - scaled_position,
            scaled_position - last_index * 100,
            lit(0),
        )
        weight = when(distance < 100, (100 - distance) * Decimal("0.01")).cast(
            "decimal(3,2)"
        )
        return F.sum(weight * col("value")).cast(QUANTILE)

    quantile_aggs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    quantiles = materialize(ranked.groupBy(*keys).agg(*quantile_aggs))
    counts.discard()
    return quantiles
