"""Train the attention model on every token of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from countinghouse.llm.batches import iter_slices
from countinghouse.llm.learning import (
    PARAMETER_CHUNK_SCHEMA,
    average_parameters,
    to_parameter_chunks,
)
from countinghouse.llm.lm.attention import (
    WINDOW_BATCH_SIZE,
    AttentionConfig,
    AttentionModel,
)
from countinghouse.llm.lm.classes import TokenClasses, assign_slots
from countinghouse.llm.lm.subwords import SubwordTokenizer

# Relative number of texts and learning rate of each phase. Early phases are short, because local
# models that start far from a solution diverge from each other quickly and then average poorly.
TRAINING_PHASES = ((1, 0.02), (4, 0.01), (11, 0.003))

# Each task should train on at least this many tokens between parameter averaging rounds.
MIN_TASK_TOKENS = 1_000_000

UnpackFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def train_attention_model(
    encoded_df: DataFrame,
    tokenizer: SubwordTokenizer,
    config: AttentionConfig = AttentionConfig(),
) -> AttentionModel:
    """Train for one epoch with local SGD on the ``ids`` of ``encoded_df``, which should be materialized.

    Texts are hash-bucketed into ``TRAINING_PHASES``. In each phase, every task trains a copy of the
    model on its own partition, and the copies are averaged, weighted by token count. Empty input
    returns the initial model.
    """
    unpack = tokenizer.unpack
    n_slots = config.n_embeddings
    token_counts = _count(encoded_df, unpack, lambda ids: ids, tokenizer.n_ids)
    token_to_slot = assign_slots(token_counts, n_slots)

    def to_bigram_ids(ids: np.ndarray) -> np.ndarray:
        slots = token_to_slot.take(ids)
        return np.roll(slots, 1) * n_slots + slots

    bigram_counts = _count(encoded_df, unpack, to_bigram_ids, n_slots**2).reshape(
        n_slots, n_slots
    )
    classes = TokenClasses.from_counts(token_counts, bigram_counts, config.n_classes)
    model = AttentionModel(config, classes, config.initial_parameters())
    n_buckets = sum(phase_buckets for phase_buckets, _ in TRAINING_PHASES)
    bucket = pmod(xxhash64(*encoded_df.columns), lit(n_buckets))
    start = 0
    for phase_buckets, learning_rate in TRAINING_PHASES:
        n_tasks = (
            int(token_counts.sum()) * phase_buckets // n_buckets // MIN_TASK_TOKENS + 1
        )
        phase_df = (
            encoded_df.where(bucket.between(start, start + phase_buckets - 1))
            .select("ids")
            .coalesce(n_tasks)
        )
        parameters = average_parameters(
            _train_local_models(phase_df, unpack, model, learning_rate)
        )
        if parameters is not None:
            model = replace(model, parameters=parameters)
        start += phase_buckets
    return model


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), updating flat parameters in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        self._mean += 0.2 * (gradient - self._mean)
        self._square += max(0.02, 1 / self._n_steps) * (
            gradient * gradient - self._square
        )
        self._parameters -= self._rate * self._mean / (np.sqrt(self._square) + 1e-2)


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], unpack: UnpackFn
) -> Iterator[tuple]:
    return (
        unpack(batch["ids"][row_slice])
        for batch in batches
        for row_slice in iter_slices(batch["ids"])
    )


def _count(
    encoded_df: DataFrame, unpack: UnpackFn, key_fn: Callable, n_keys: int
) -> np.ndarray:
    """Count how often ``key_fn(ids)`` yields each key in ``range(n_keys)``, across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_keys, np.int64)
        for ids, _ in _iter_token_batches(batches, unpack):
            np.add.at(counts, key_fn(ids).astype(np.intp), 1)
        yield pa.record_batch(
            {"event": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "event long, count long"
    )
    keys, totals = partial_counts_df.groupBy("event").sum("count").toArrow().columns
    counts = np.zeros(n_keys, np.int64)
    counts[keys.to_numpy()] = totals.to_numpy()
    return counts


def _train_local_models(
    rows: DataFrame, unpack: UnpackFn, start: AttentionModel, learning_rate: float
) -> DataFrame:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = replace(start, parameters=start.parameters.copy())
        optimiser = Adam(model.parameters, learning_rate)
        rng = np.random.RandomState(0)
        n_tokens = 0
        for ids, offsets in _iter_token_batches(batches, unpack):
            inputs, targets = model.windows(ids, offsets)
            shuffled_indices = rng.permutation(len(inputs))
            for minibatch in np.array_split(
                shuffled_indices, len(inputs) // WINDOW_BATCH_SIZE + 1
            ):
                optimiser.step(
                    model.gradient(
                        inputs.take(minibatch, 0), targets.take(minibatch, 0)
                    )
                )
            n_tokens += len(ids)
        if n_tokens:
            yield to_parameter_chunks(model.parameters, n_tokens)

    return rows.mapInArrow(train_partition, PARAMETER_CHUNK_SCHEMA)
