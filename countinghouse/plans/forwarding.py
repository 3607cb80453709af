"""Match an account's outflows to the recent inflows they forward.

An outflow *forwards* an inflow if it is strictly later, within a time span, and its amount is
between ``min_ratio`` and 1 times the inflow's. Joining on the account alone would cross join a busy
account's inflows and outflows for the day. Instead, both are binned into a grid of time buckets (one
span long) and amount bands (one ratio wide), so an inflow can only match outflows in four cells.

Within a cell, the time constraint is one-sided: an inflow either *arrives* in the cell and matches
later outflows, or *expires* in it and matches earlier ones. This reduces the range join to running
minima and maxima, without generating pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    log2,
    sequence,
    split,
    struct,
    when,
)

from countinghouse.functions.clock import time_bucket
from countinghouse.functions.frames import union_by_name
from countinghouse.functions.money import to_cents
from countinghouse.parameters import Number, parse_decimal, parse_hours
from countinghouse.plans.sampled import SampledFrame
from countinghouse.plans.timeline import WindowFrame, Timeline, running_max, running_min
from countinghouse.schema import MONEY
from countinghouse.sources.scratch import materialize

# With up to this many inflows per cell, a pairwise join is cheaper than sorting.
FEW_INFLOWS = 1_000

_BUCKET_KEY = ["account_id", "bucket", "band"]
# Outflows sort first on equal timestamps, so they match expiring inflows but not arriving ones.
_ORDER_COLUMNS = ["ts", "is_inflow", "txn_id"]


@dataclass(frozen=True)
class ForwardingMatcher:
    """Match outflows to inflows within a maximum delay and a minimum amount ratio.

    Flow DataFrames have the columns ``txn_id, account_id, ts, amount``.
    """

    span: timedelta
    min_ratio: Decimal

    @classmethod
    def within(cls, hours: Number, min_ratio: Number) -> ForwardingMatcher:
        ratio = parse_decimal("min_ratio", min_ratio, minimum=0.001)
        if ratio > 1 or ratio != round(ratio, 3):
            raise ValueError(
                f"min_ratio must be at most 1, in steps of 0.001, not {min_ratio!r}"
            )
        return cls(parse_hours("hours", hours), ratio)

    def in_grid(self, flows: DataFrame) -> DataFrame:
        """Drop flows that can never match and add the ``bucket`` and ``band`` of each grid cell."""
        amount = col("amount")
        can_match = amount.isNotNull() if self.min_ratio == 1 else amount >= 0
        cell_columns = {
            "bucket": time_bucket(col("ts"), self.span),
            "band": self._band(to_cents(amount)),
        }
        return flows.where(can_match).withColumns(cell_columns)

    def forwarded(self, flows: DataFrame | SampledFrame) -> DataFrame:
        """Return the outflows that forward an inflow, with one matching inflow as ``inflow_txn_id``.

        ``flows`` holds inflows and outflows, distinguished by ``is_inflow``; duplicates are dropped.
        An inflow only needs to be large enough for outflows in its own band, and small enough for
        those in the band below.
        """
        is_inflow = col("is_inflow")
        expires = col("expires")
        is_above = col("is_above")
        events = (
            SampledFrame.of(flows)
            .transform(self.in_grid)
            .transform(self._with_expiries)
        )
        events = events.select("*", _duplicate_row_if(is_inflow).alias("is_above"))
        # Spark sorts fastest when the leading sort key varies, and a hot account's ID does not.
        cell_id = (col("bucket") * 100_000 + col("band") - is_above.cast("int")).alias(
            "place"
        )
        cell_key = ["place", "account_id", "bucket"]
        timeline = Timeline.of(
            events.select("*", cell_id), cell_key, _ORDER_COLUMNS, drop_copies=True
        )

        inflow = struct("amount", "txn_id")
        extrema = {}
        for frame, is_eligible in (
            (WindowFrame.BEFORE, is_inflow & ~expires),
            (WindowFrame.AFTER, expires),
        ):
            extrema[f"largest_{frame.name}"] = running_max(
                when(is_eligible & ~is_above, inflow), frame
            )
            extrema[f"smallest_{frame.name}"] = running_min(
                when(is_eligible & is_above, inflow), frame
            )
        outflows = timeline.with_running(**extrema).rows().where(~is_inflow)
        matches = [
            when(self._is_share_of(col(c).amount), col(c).txn_id) for c in extrema
        ]
        inflow_txn_id = coalesce(*matches).alias("inflow_txn_id")
        return outflows.select(
            "txn_id", "account_id", "ts", "amount", inflow_txn_id
        ).dropna()

    def pass_on_marks(
        self, inflows: DataFrame, outflows: DataFrame, n_inflows: int
    ) -> DataFrame:
        """Propagate each inflow's ``mark`` label to the outflows that forward it.

        Unmatched outflows are dropped. An outflow may appear with several labels, always including
        the minimum. Both inputs must have been binned with :meth:`in_grid`.
        """
        bucket, band = col("bucket"), col("band")
        replicated = inflows.withColumn("bucket", explode(array(bucket, bucket + 1)))
        replicated = replicated.withColumn("band", explode(array(band, band - 1)))
        if n_inflows > FEW_INFLOWS:
            cell_counts = replicated.groupBy(*_BUCKET_KEY).count()
            if not cell_counts.where(col("count") > FEW_INFLOWS).isEmpty():
                return self._sweep_marks(
                    inflows,
                    materialize(outflows.join(cell_counts, _BUCKET_KEY, "semi")),
                )
        inflow = col("inflow")
        within_span = (col("ts") > inflow.ts) & (col("ts") <= inflow.ts + self.span)
        candidates = replicated.select(
            *_BUCKET_KEY, "mark", struct("ts", "amount").alias("inflow")
        )
        pairs = outflows.join(candidates, _BUCKET_KEY).where(
            within_span & self._is_share_of(inflow.amount)
        )
        return pairs.drop("inflow")

    def _sweep_marks(self, inflows: DataFrame, outflows: DataFrame) -> DataFrame:
        """Propagate the minimum ``mark`` using running minima instead of a pairwise join.

        Each inflow's range of matching amounts is decomposed into dyadic blocks of 1, 2, 4, ... cents.
        An outflow falls in one block of each size, and within a block a match depends only on time.
        """
        is_inflow = col("is_inflow")
        expires = col("expires")
        log2_size = col("size")
        max_cents = to_cents("amount")
        min_cents = ceil(to_cents("amount") * self.min_ratio).cast("bigint")
        max_width = max_cents * float(1 / self.min_ratio - 1) + 1
        log2_sizes = sequence(lit(0), ceil(log2(max_width)).cast("int"))

        def to_block_index(amount_in_cents: Column) -> Column:
            return call_function("shiftright", amount_in_cents, log2_size)

        first_block = to_block_index(min_cents - 1) + 1
        last_block = to_block_index(max_cents + 1) - 1
        inflow_blocks = when(
            first_block <= last_block, array_distinct(array(first_block, last_block))
        )
        blocks = (
            union_by_name([inflows.withColumn("is_inflow", lit(True)), outflows])
            .fillna({"is_inflow": False})
            .withColumn("size", explode(log2_sizes))
            .withColumn(
                "block",
                when(is_inflow, inflow_blocks).otherwise(
                    array(to_block_index(max_cents))
                ),
            )
            .withColumn("block", explode("block"))
        )
        cell_key = ["block", "size", "account_id", "bucket"]
        timeline = Timeline.of(
            self._with_expiries(blocks), cell_key, _ORDER_COLUMNS
        ).with_running(
            arrived=running_min(when(~expires, col("mark")), WindowFrame.BEFORE),
            unexpired=running_min(when(expires, col("mark")), WindowFrame.AFTER),
        )
        min_label = least("arrived", "unexpired")
        matched_outflows = timeline.rows().where(~is_inflow & min_label.isNotNull())
        return matched_outflows.select(*outflows.columns, min_label.alias("mark"))

    def _with_expiries(self, flows: DataFrame) -> DataFrame:
        """Add an expiry event for each inflow, one span and one bucket later, flagged by ``expires``."""
        expires = col("expires")
        return flows.withColumn(
            "expires", _duplicate_row_if(col("is_inflow"))
        ).withColumns(
            {
                "ts": when(expires, col("ts") + self.span).otherwise(col("ts")),
                "bucket": col("bucket") + expires.cast("int"),
            }
        )

    def _is_share_of(self, inflow_amount: Column) -> Column:
        return col("amount").between(inflow_amount * self.min_ratio, inflow_amount)

    def _band(self, amount_in_cents: Column) -> Column:
        """Return the amount band: the floor of the amount's logarithm to base ``1 / min_ratio``.

        A floating-point logarithm finds the nearest power, and an exact comparison decides which
        side of it the amount is on. Zero has no logarithm and gets its own band.
        """
        if self.min_ratio == 1:
            return amount_in_cents
        powers = split(lit(",".join(map(str, self._powers()))), ",").cast(
            "array<bigint>"
        )
        exponent = floor(log(amount_in_cents) / -math.log(self.min_ratio) + 0.5).cast(
            "int"
        )
        band = when(amount_in_cents >= get(powers, exponent), exponent).otherwise(
            exponent - 1
        )
        return coalesce(band, lit(-2))

    def _powers(self) -> list[int]:
        """Return the powers of ``1 / min_ratio``, rounded up, within the range of ``MONEY`` in cents."""
        ratio_numerator, ratio_denominator = self.min_ratio.as_integer_ratio()
        powers, numerator, denominator = [], 1, 1
        while (power := -(-numerator // denominator)) < 10**MONEY.precision:
            powers.append(power)
            numerator = numerator * ratio_denominator
            denominator = denominator * ratio_numerator
        return powers


def _duplicate_row_if(condition: Column) -> Column:
    """Explode into one row with false, plus a second row with true if ``condition`` holds."""
    return explode(when(condition, lit([False, True])).otherwise(lit([False])))
