"""Bloom filter pre-filtering, to avoid shuffling wide rows when few of them match in a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from countinghouse.llm.batches import temp_column_name

# Caps the broadcast at this many pairs of longs, regardless of the number of keys.
MAX_CELLS = 1 << 22
KEYS_PER_CELL = 4


class BloomFilter:
    """A Bloom filter over the ``key`` column of ``keys_df``, sized for about ``n_keys`` values.

    There are no false negatives. The size is capped, so excess keys only raise the false positive
    rate. Follow it with an exact join to remove the false positives.
    """

    def __init__(self, keys_df: DataFrame, key: str, n_keys: int):
        n_cells = min(MAX_CELLS, n_keys // KEYS_PER_CELL + 1)
        key_expr = f"CAST({key} AS BIGINT)"
        self._cell = expr(f"pmod(xxhash64({key_expr}), {n_cells})")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(xxhash64({key_expr}, {seed}) & 63))"
                for seed in range(4)
            )
        )
        self._cells = keys_df.groupBy(self._cell).agg(bit_or(self._bits))
        self._key = col(key)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._select(df, True)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``passing`` excludes, including those with a null key."""
        return self._select(df, False)

    def _select(self, df: DataFrame, should_pass: bool) -> DataFrame:
        cell_col = temp_column_name()
        bits_col = temp_column_name()
        cells_df = broadcast(self._cells.toDF(cell_col, bits_col))
        joined_df = df.join(cells_df, self._cell == col(cell_col), "left")
        return joined_df.where(self._passes(col(bits_col)) == should_pass).drop(
            cell_col, bits_col
        )

    def _passes(self, bits: Column) -> Column:
        return self._key.isNotNull() & bits.bitwiseAND(self._bits).eqNullSafe(
            self._bits
        )
