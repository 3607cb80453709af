"""Shared training utilities: folds, labels, parameter averaging and calibration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from countinghouse.llm.batches import to_binary_array, flatten, binary_to_matrix

PARAMETER_CHUNK_SCHEMA = "slab long, weight double, parameters binary"
PARAMETER_CHUNK_SIZE = 1 << 14


def in_fold(fold: int, n_folds: int) -> Column:
    """Return the predicate ``crc32(string(doc_id)) % n_folds == fold``, false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def to_binary_labels(labels_df: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document, keeping only 0/1 labels and 1 on conflict."""
    label = col("label").cast("int")
    valid_df = labels_df.where(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))


def to_parameter_chunks(parameters: np.ndarray, weight: float) -> pa.RecordBatch:
    """Split flat parameters into ``PARAMETER_CHUNK_SCHEMA`` rows for ``average_parameters``."""
    offsets = np.append(
        np.arange(0, len(parameters), PARAMETER_CHUNK_SIZE), len(parameters)
    )
    chunks = to_binary_array(parameters.astype(np.float32), offsets).cast(pa.binary())
    weights = np.full(len(chunks), float(weight))
    return pa.record_batch(
        {"slab": np.arange(len(chunks)), "weight": weights, "parameters": chunks}
    )


def average_parameters(chunks_df: DataFrame) -> np.ndarray | None:
    """Return the weighted mean of the tasks' parameters, or ``None`` if there are none.

    Executors aggregate the chunks incrementally, so only one model is collected to the driver.
    """

    def average_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum = total_weight = 0.0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            weighted_sum = weighted_sum + weights @ binary_to_matrix(
                batch["parameters"], np.float32
            )
            total_weight += weights.sum()
        parameters = (weighted_sum / total_weight).astype(np.float32).tobytes()
        yield pa.record_batch({"slab": batch["slab"][:1], "parameters": [parameters]})

    means = (
        chunks_df.groupBy("slab")
        .applyInArrow(average_chunk, "slab long, parameters binary")
        .toArrow()
    )
    if not means.num_rows:
        return None
    return flatten(means.sort_by("slab")["parameters"], np.float32)[0].copy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))


def fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate ``sigmoid(slope * score + intercept)``.

    ``positives`` and ``negatives`` count the examples at each score. The targets are smoothed
    (Platt, 1999), which keeps the fit finite when the classes are perfectly separable.
    """
    counts = positives + negatives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack([scores, np.ones(len(scores))])

    def loss(coef: np.ndarray) -> float:
        return counts @ np.logaddexp(0, features @ coef) - targets @ (features @ coef)

    coef = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coef)
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * probs - targets))
        coef = min((coef - step / 2**n_halvings for n_halvings in range(10)), key=loss)
    return float(coef[0]), float(coef[1])
