"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from countinghouse.llm import neighbours
from countinghouse.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tests.llm.support import EMBEDDINGS_SCHEMA, table


def embeddings(spark, rows):
    return spark.createDataFrame(table(EMBEDDINGS_SCHEMA, rows)).repartition(3)


def brute_force_neighbours(vectors, k):
    vectors = vectors.astype(np.float64)
    for query_id in range(0, len(vectors), 20):
        scores = np.cumsum(vectors[query_id] * vectors, axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


@pytest.mark.parametrize("block_components", [1 << 20, 900])
def test_full_recall_with_duplicate_vectors_and_skewed_norms(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", block_components)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_200, 24)) * rng.lognormal(size=(1_200, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(0, 1e-5, vectors[1::9].shape)
    vectors[[20, 50]] *= [[1e-30], [1e30]]
    vectors = vectors.astype(np.float32)
    embeddings_df = embeddings(spark, enumerate(vectors))
    result_df = find_nearest_neighbours(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df
    )
    assert sorted(result_df.collect()) == list(brute_force_neighbours(vectors, 20))


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [-2, 5]), (3, [1, 1, 1]), (None, [9, 9])]
    rows = embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)]).withColumn(
        "score", lit("x")
    )
    assert sorted(find_nearest_neighbours(rows, rows).collect()) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]


@pytest.mark.parametrize("dimension", [1, 64, 2_000])
def test_quantisation_error_bounds_are_valid_and_tight(dimension):
    left, right = np.random.default_rng(1).normal(size=(2, 200, dimension))
    estimates, error_bounds = QuantisedVectors.of(left).products(
        QuantisedVectors.of(right)
    )
    assert (np.abs(estimates - left @ right.T) <= error_bounds).all()
    assert (
        error_bounds < 0.03 * np.outer(*np.linalg.norm([left, right], axis=2))
    ).all()
