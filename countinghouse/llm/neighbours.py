"""Exact top-k inner product search, implemented as a block matrix join on int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile. The
quantised vectors estimate each inner product within a known error bound. Only pairs that could
still be in a query's top k are rescored with the original vectors, so quantisation costs no recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from countinghouse.llm.arrays import run_start_mask
from countinghouse.parameters import validate_int
from countinghouse.sources.scratch import MaterializedTable, save

BLOCK_COMPONENTS = 1 << 20
PAIR_BATCH_SIZE = 1 << 19

_MAX_QUANTISED_VALUE = 127
_ROW_BATCH_SIZE = 10_000
_RESULT_SCHEMA = pa.schema(
    {"query_id": "int64", "rank": "int32", "vec_id": "int64", "score": "float64"}
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is summed in
    double precision, ties are broken by the smaller id, and a query never matches its own id.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the lexicographically greatest vector.
    """
    validate_int("k", k)
    left = _save_valid_vectors(queries)
    right = _save_valid_vectors(candidates)
    n_left_blocks = _count_blocks(left)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_right_blocks = max(_count_blocks(right), -(-parallelism // n_left_blocks))
    tile_keys = ["dimension", "query_block", "candidate_block"]
    left = _assign_tiles(
        left.rows, "query_block", n_left_blocks, "candidate_block", n_right_blocks
    ).groupBy(*tile_keys)
    right = _assign_tiles(
        right.rows, "candidate_block", n_right_blocks, "query_block", n_left_blocks
    ).groupBy(*tile_keys)

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k)

    tile_results = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return (
        tile_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge(batches, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors as int8 ``codes`` with per-vector scales, norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(codes, scales, norms, errors)

    def products(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated pairwise inner products and their Cauchy-Schwarz error bounds."""
        # BLAS has no integer matrix multiply, but floats represent these integer sums exactly.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            else np.float64
        )
        code_products = (
            self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        )
        rounding_tolerance = 1e-9 * self.norms
        bound_factors = np.column_stack([self.norms, self.errors + rounding_tolerance])
        error_bounds = bound_factors @ np.stack(
            [other.errors, other.norms + other.errors]
        )
        return code_products * np.outer(self.scales, other.scales), error_bounds


def _save_valid_vectors(rows: DataFrame) -> MaterializedTable:
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid_vector = is_finite & exists(vector, lambda x: x != 0)
    valid_df = rows.where(col("vec_id").isNotNull() & is_valid_vector)
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("id"))
    deduplicated_df = by_id.agg(F.max(vector).alias("vector"))
    return save(deduplicated_df, n_components=F.sum(size("vector")))


def _count_blocks(vectors: MaterializedTable) -> int:
    return (vectors.figures["n_components"] or 0) // BLOCK_COMPONENTS + 1


def _assign_tiles(
    rows: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    return rows.select(
        "*",
        size("vector").alias("dimension"),
        pmod(xxhash64("id"), lit(n_blocks)).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _block_to_numpy(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), components.astype(np.float64).reshape(len(block), -1)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query within a single tile."""
    results = [_RESULT_SCHEMA.empty_table().drop_columns("rank")]
    if not (len(queries) and len(candidates)):
        return results[0]
    ids, vectors = _block_to_numpy(candidates)
    quantised = QuantisedVectors.of(vectors)
    components = np.ascontiguousarray(vectors.T)
    batch_size = PAIR_BATCH_SIZE // len(ids) + 1
    kth = -min(k, len(ids))
    for start in range(0, len(queries), batch_size):
        query_ids, query_vectors = _block_to_numpy(queries.slice(start, batch_size))
        estimates, error_bounds = QuantisedVectors.of(query_vectors).products(quantised)
        is_not_self = query_ids[:, None] != ids
        kth_lower_bound = np.partition(
            np.where(is_not_self, estimates - error_bounds, -np.inf), kth
        )[:, kth, None]
        row, column = np.nonzero(
            (estimates + error_bounds >= kth_lower_bound) & is_not_self
        )
        # Sum in a fixed order so that identical vectors tie exactly, regardless of tile or position.
        scores = sum(q[row] * c[column] for q, c in zip(query_vectors.T, components))
        order = np.lexsort((ids[column], -scores, row))
        positions = np.arange(len(row))
        top_k = order[
            positions - np.maximum.accumulate(positions * run_start_mask(row)) < k
        ]
        columns = [query_ids[row[top_k]], ids[column[top_k]], scores[top_k]]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results).combine_chunks()


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge and rank tile results with a size-``k`` heap per query. Input must be sorted by query."""
    columns = (
        [column.to_numpy().tolist() for column in batch.columns] for batch in batches
    )
    rows = (row for batch in columns for row in zip(*batch))
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, matches in groupby(rows, itemgetter(0))
        for rank, (_, vec_id, score) in enumerate(
            heapq.nsmallest(k, matches, key=lambda row: (-row[2], row[1])), start=1
        )
    )
    while chunk := list(islice(ranked, _ROW_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), schema=_RESULT_SCHEMA)
