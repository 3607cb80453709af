"""Tests for the attention model's numerics and for corpus scores against reference token counts."""

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.lm import attention, training, unigrams
from countinghouse.llm.lm.attention import LOG_UNIT, AttentionConfig, AttentionModel
from countinghouse.llm.lm.classes import TokenClasses
from countinghouse.llm.lm.scoring import score_corpus, score_encoded
from countinghouse.llm.lm.subwords import SubwordTokenizer
from countinghouse.llm.lm.training import train_attention_model
from countinghouse.llm.queries import MULTILINGUAL_RANKS
from countinghouse.llm.tokens.vocabulary import read_ranks, resolve_tokenizer_path
from countinghouse.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    ascii_lower,
    prose,
    words_of,
)

VOCAB_SIZE = 30


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    config = AttentionConfig(
        dimension=4, window=6, stride=4, n_embeddings=16, n_classes=5
    )
    counts = rng.integers(9, size=VOCAB_SIZE)
    pair_counts = rng.integers(4, size=(16, 16)) ** 3
    parameters = 4 * config.initial_parameters()
    return AttentionModel(
        config, TokenClasses.from_counts(counts, pair_counts, 5), parameters
    )


def predict_probabilities(model, *texts):
    return model.probabilities(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )


@pytest.mark.parametrize("n_before", [0, 1, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(model, n_before):
    texts = [[*range(n_before), token] for token in range(VOCAB_SIZE)]
    assert predict_probabilities(model, *texts).reshape(VOCAB_SIZE, -1)[
        :, -1
    ].sum() == pytest.approx(1, abs=1e-5)


def test_attention_is_causal_and_limited_to_context_window(model):
    text = np.arange(20)
    changed = np.where(text == 6, 29, text)
    differs = ~np.isclose(
        predict_probabilities(model, text),
        predict_probabilities(model, changed),
        rtol=1e-6,
        atol=0,
    )
    assert np.flatnonzero(differs).tolist() == list(range(6, 12))
    batched_probs = predict_probabilities(model, changed[:7], text, changed)[7:27]
    assert np.allclose(batched_probs, predict_probabilities(model, text), rtol=1e-5)


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(
        attention, "exponential", lambda values: np.exp(values / LOG_UNIT)
    )
    rng = np.random.default_rng(1)
    ids = rng.integers(VOCAB_SIZE, size=23)
    offsets = np.array([0, 9, 10, 23])
    parameters = model.parameters.astype(np.float64)
    gradient = replace(model, parameters=parameters).gradient(
        *model.windows(ids, offsets)
    )

    def compute_loss(delta):
        perturbed_model = replace(model, parameters=parameters + delta)
        return -np.log(perturbed_model.probabilities(ids, offsets)).sum()

    for name in model.shape.shapes:
        delta = np.zeros_like(parameters)
        delta_view = getattr(model.shape.named(delta), name)
        delta_view[:] = rng.normal(0, 0.003, delta_view.shape)
        assert (compute_loss(delta) - compute_loss(-delta)) / 2 == pytest.approx(
            gradient @ delta, 0.01, 1e-6
        ), name


def test_fast_exponential_approximates_exp():
    values = np.linspace(-15, 15, 999, dtype=np.float32)
    assert np.allclose(
        attention.exponential(values * LOG_UNIT), np.exp(values), rtol=0.07, atol=0
    )


def test_subword_ids_decode_to_lowercased_words(spark, ranks):
    tokenizer = SubwordTokenizer(ranks)
    id_to_token = {rank: token for token, rank in ranks.items()}
    for row in tokenizer.encode(documents(spark, EDGE_CASE_TEXTS)).collect():
        *ids, eos_id = np.frombuffer(row.ids, np.uint16)
        assert eos_id == tokenizer.n_ids - 1
        decoded = b"".join(map(id_to_token.get, ids)).decode()
        assert decoded == "".join(
            f" {word}" for word in words_of(ascii_lower(row.text))
        )


def test_attention_learns_context_beyond_previous_token(spark, ranks, monkeypatch):
    monkeypatch.setattr(training, "MIN_TASK_TOKENS", 400_000)
    colours = Random(0).choices(["red", "green", "blue", "white"], k=12_000)
    docs_df = documents(spark, [f"{colour} and " * 60 for colour in colours])
    tokenizer = SubwordTokenizer(ranks)
    model = train_attention_model(
        materialize(tokenizer.encode(docs_df).drop("text")), tokenizer
    )
    mixed = "".join(f"{colour} and " for colour in colours[:60])
    encoded_df = tokenizer.encode(documents(spark, ["red and " * 60, mixed]))
    repeated, mixed = (
        row.score for row in collect_sorted(score_encoded(encoded_df, tokenizer, model))
    )
    assert mixed < 60 * math.log10(1 / 4) < 3 * repeated


@pytest.mark.parametrize("common_bytes", [1 << 20, 1_500])
def test_unigram_baseline_matches_reference_counts(
    spark, ranks, monkeypatch, common_bytes
):
    monkeypatch.setattr(unigrams, "COMMON_BYTES", common_bytes)
    rows = list(
        enumerate(
            [*(prose(n) for n in range(40)), *EDGE_CASE_TEXTS, prose(99, 200_000)]
        )
    )
    rows = sorted(rows + rows[:4]) + [(None, prose(50))]
    ids, texts = zip(*rows)
    docs_df = documents(spark, texts, ids).withColumns(
        {"key": lit(1), "held_out": lit("x")}
    )
    actual = collect_sorted(
        score_corpus(docs_df, col("doc_id") % 3 == 0, SubwordTokenizer(ranks))
    )

    tokens = [[*words_of(ascii_lower(text)), None] for text in texts]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id in ids]
    counts = Counter(
        token
        for text, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in text
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for row, doc_id, is_held_out, text in zip(
        actual, ids, held_out, tokens, strict=True
    ):
        n_known = sum(token in counts for token in text)
        assert row[:5] == (doc_id, is_held_out, len(text), n_known, counts.total())
        expected = sum(math.log10((counts[token] + 0.5) / total) for token in text)
        assert row.base_score == pytest.approx(expected, rel=1e-10)
        assert -math.inf < row.score < 0
