"""Tests for maximal segments against a brute-force reference and toxicity on held-out texts."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.toxicity import lexicon
from countinghouse.llm.toxicity.scoring import score_toxicity, train_toxicity_model
from countinghouse.llm.toxicity.segments import find_maximal_segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    labels,
    prose,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grux", "zwölp", "fnarg", "wuzzyx", "wuzzyq", "wuzzyj"]


def insulting(seed):
    rng = Random(seed)
    words = prose(seed, rng.randint(20, 200)).split()
    for index in rng.sample(range(len(words)), 2 + len(words) // 40):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def brute_force_segments(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides."""
    spans = combinations(range(start, end + 1), 2)
    segments = [(sum(scores[a:b]), a - b, a, b) for a, b in spans]
    total, _, a, b = max(segments, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *brute_force_segments(scores, start, a),
        (a, b - 1, total),
        *brute_force_segments(scores, b, end),
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.integers(-5, 5), max_size=20), min_size=1, max_size=3))
def test_maximal_segments_match_brute_force(texts):
    scores = [score for text in texts for score in text]
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [
        segment
        for span in zip(offsets, offsets[1:])
        for segment in brute_force_segments(scores, *span)
    ]
    assert (
        list(zip(*find_maximal_segments(np.array(scores, float), offsets))) == expected
    )


def trained(spark):
    """Train a model on a corpus where a third of the texts are near-duplicates of one toxic text."""
    texts = [insulting(n) if n % 6 == 0 else prose(n, 20 + n % 200) for n in range(600)]
    texts += [
        replace_random_words(insulting(0), n % 3, n) for n in range(300)
    ] + EDGE_CASE_TEXTS
    label_rows = [(n, int(n % 6 == 0 or n >= 600)) for n in range(900)]
    label_rows += [(n, 0) for n in range(900, len(texts))] + [
        (1, None),
        (None, 1),
        (0, 1),
        (-5, 1),
    ]
    return train_toxicity_model(documents(spark, texts), labels(spark, label_rows))


@pytest.fixture(scope="module")
def model(spark):
    return trained(spark)


def test_classifies_held_out_texts(spark, model):
    texts = [insulting(n) if n % 2 else prose(n, n % 500) for n in range(1_000, 1_400)]
    actual = collect_sorted(score_toxicity(documents(spark, texts), model))
    assert [row.predicted for row in actual] == [0, 1] * 200


def test_locates_toxic_passages_in_long_text(spark, model):
    first = "GRUX, ba “ZWÖLP” fnarg"
    second = "wuzzyw wuzzyv grux"
    text = " ".join(["😀", prose(1, 100_000), first, prose(2, 100_000), second])
    row = score_toxicity(documents(spark, [text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.predicted == 1


def test_detects_rare_but_significant_insult(spark):
    """Detect an insult with a frequency below two per million words and stems in toxic texts."""
    rng = np.random.default_rng(0)
    vocabulary = np.arange(10_000).astype(str).astype(object)
    suffixes = ["grux fnarg"] * 17 + ["grux"] * 583 + [""] * 600
    texts = [
        " ".join([*rng.permutation(vocabulary)[:5_000], suffix]) for suffix in suffixes
    ]
    label_rows = [(n, int(bool(suffix))) for n, suffix in enumerate(suffixes)]
    model = train_toxicity_model(documents(spark, texts), labels(spark, label_rows))
    row = score_toxicity(documents(spark, ["12 fnarg 34"]), model).first()
    assert [(passage.start, passage.end) for passage in row.passages] == [(3, 8)]
    assert row.predicted == 1


@pytest.mark.parametrize("n_bytes", [0, 400])
def test_joined_lexicon_scores_match_broadcast_lexicon(
    spark, model, monkeypatch, n_bytes
):
    monkeypatch.setattr(lexicon, "COMMON_BYTES", n_bytes)
    join_model = trained(spark)
    assert join_model.lexicon.rare.n_rows > 0
    assert bool(len(join_model.lexicon.common.index.words.values)) == bool(n_bytes)
    texts = [
        *map(insulting, range(1_000, 1_020)),
        prose(1),
        "wuzzyw “ZWÖLP”",
        *EDGE_CASE_TEXTS,
    ] * 2
    docs_df = documents(spark, texts)
    actual, expected = (
        collect_sorted(score_toxicity(docs_df, m)) for m in (join_model, model)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row.asDict()) == list(expected_row.asDict())
        assert (row.text, row.predicted) == (expected_row.text, expected_row.predicted)
        assert row.score == pytest.approx(expected_row.score)
        assert np.ravel(row.passages) == pytest.approx(np.ravel(expected_row.passages))


def test_edge_case_texts_are_non_toxic(spark, model):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"passages": lit(1), "score": lit("x")}
    )
    actual = score_toxicity(docs_df, model).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 < row.score < 0.1 and row.passages == [] for row in actual)


@pytest.mark.parametrize("known", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, known):
    docs_df = documents(spark, [insulting(0), prose(1), None])
    model = train_toxicity_model(docs_df, labels(spark, known))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        0,
        0,
        0,
    ]
