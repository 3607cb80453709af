"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from countinghouse.llm.batches import iter_slices, text_or_empty, with_kernel_columns
from countinghouse.llm.learning import (
    PARAMETER_CHUNK_SCHEMA,
    average_parameters,
    to_binary_labels,
    to_parameter_chunks,
)
from countinghouse.llm.quality.subwords import SubwordBags
from countinghouse.parameters import validate_int
from countinghouse.sources.scratch import Workspace

SHARD_BYTES = 4 << 20
N_CLASSES = 2


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket and a softmax layer applied to the mean embedding."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    n_examples: int

    @classmethod
    def over(
        cls, parameters: np.ndarray, dimension: int, n_examples: int
    ) -> QualityModel:
        """Create a model whose arrays are views into the flat ``parameters`` array."""
        bias, output, vectors = np.split(
            parameters, [N_CLASSES, N_CLASSES * (dimension + 1)]
        )
        return cls(
            vectors.reshape(-1, dimension),
            output.reshape(dimension, -1),
            bias,
            n_examples,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    n_buckets: int = 1 << 18,
    dimension: int = 8,
    steps_per_shard: int = 8_000,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Train on document text only, given ``labels`` (``doc_id``, and ``label`` 1 for good quality).

    At most ``max_examples`` labelled documents are sampled by a hash of their id and partitioned
    into shards of about ``SHARD_BYTES``. Each shard runs stochastic gradient descent from the same
    initial parameters, and the results are averaged. Duplicate rows are dropped. With no examples,
    the model has ``n_examples`` 0 and scores every text 0.5.
    """
    validate_int("n_buckets", n_buckets, minimum=2)
    validate_int("dimension", dimension)
    sampled_labels = to_binary_labels(labels).orderBy(xxhash64("doc_id"), "doc_id")
    sampled_labels = broadcast(
        sampled_labels.limit(validate_int("max_examples", max_examples))
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = shard["text"].combine_chunks()
        bags = [
            bag
            for batch_slice in iter_slices(texts)
            for bag in SubwordBags(texts[batch_slice], n_buckets).shares()
        ]
        parameters = _init_parameters(n_buckets, dimension)
        model = QualityModel.over(parameters, dimension, len(bags))
        _run_sgd(model, bags, shard["label"].to_numpy(), steps_per_shard, learning_rate)
        return pa.table(to_parameter_chunks(parameters, len(bags)))

    with Workspace() as workspace:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        examples = workspace.save(
            texts.join(sampled_labels, "doc_id").distinct(),
            n_bytes=F.sum(octet_length("text")),
        )
        n_shards = (examples.figures["n_bytes"] or 0) // SHARD_BYTES + 1
        sharded_df = examples.rows.withColumn(
            "shard", pmod(F.hash("doc_id", "text"), lit(n_shards))
        )
        shards = sharded_df.repartitionById(n_shards, "shard").groupBy("shard")
        parameters = average_parameters(
            shards.applyInArrow(train_shard, PARAMETER_CHUNK_SCHEMA)
        )
    if parameters is None:
        parameters = _init_parameters(n_buckets, dimension)
    return QualityModel.over(parameters, dimension, examples.n_rows)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    A null text or one without words has a zero embedding, so its score depends only on the bias.
    """
    # The output layer is linear, so it can be applied to the bucket embeddings before averaging.
    logits = model.vectors @ model.output
    bias = model.bias.copy()

    def score_batch(texts: pa.Array) -> dict:
        return {
            "score": _softmax(SubwordBags(texts, len(logits)).means(logits) + bias)[
                :, 1
            ]
        }

    scored_df = with_kernel_columns(docs, score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _init_parameters(n_buckets: int, dimension: int) -> np.ndarray:
    parameters = np.zeros(
        N_CLASSES * (dimension + 1) + n_buckets * dimension, np.float32
    )
    output = QualityModel.over(parameters, dimension, 0).output
    output[:] = np.random.RandomState(0).normal(0, dimension**-0.5, output.shape)
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _run_sgd(
    model: QualityModel,
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update ``model`` in place by per-example SGD, with shuffled epochs and linear decay to zero."""
    rng = np.random.RandomState(0)
    epochs = [rng.permutation(len(bags)) for _ in range(n_steps // len(bags) + 1)]
    order = np.concatenate(epochs)
    vectors = model.vectors
    output = model.output
    bias = model.bias
    for example_idx, lr in zip(
        order, np.linspace(learning_rate, 0, len(order), dtype=np.float32)
    ):
        buckets, weights = bags[example_idx]
        embeddings = vectors.take(buckets, axis=0)
        mean = weights @ embeddings
        error = _softmax(mean @ output + bias)
        error[labels[example_idx]] -= 1
        if len(buckets):
            # Normalise so that the step in the mean embedding is independent of text length.
            vectors[buckets] = embeddings - np.outer(
                weights, lr * output @ error / (weights @ weights)
            )
        output -= np.outer(mean, lr * error / (1 + mean @ mean))
        bias -= lr * error
