"""Tests for quality rules against brute-force references and the classifier on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.quality import classifier
from countinghouse.llm.quality.classifier import score_quality, train_quality_model
from countinghouse.llm.quality.rules import apply_quality_rules
from countinghouse.llm.quality.subwords import SubwordBags
from countinghouse.llm.quality.suffix_array import (
    compute_repeat_lengths,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    junk,
    labels,
    prose,
    words_of,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3)))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=4))
def test_repeat_lengths_match_longest_repeated_ngrams_per_text(texts):
    def longest_repeat_length(text, start):
        ngrams = (text[start:end] for end in range(start + 1, len(text) + 1))
        return sum(
            sum(text[i:][: len(ngram)] == ngram for i in range(len(text))) > 1
            for ngram in ngrams
        )

    words = np.array([word for text in texts for word in text], np.int32)
    expected = [
        longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text))
    ]
    assert (
        compute_repeat_lengths(
            words, lengths_to_offsets(list(map(len, texts)))
        ).tolist()
        == expected
    )


def compute_reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_metrics_match_reference(spark):
    texts = (
        EDGE_CASE_TEXTS * 2
        + [junk(n) for n in range(6)]
        + [prose(1, 250_000), "a b " * 200_000]
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = collect_sorted(
        apply_quality_rules(documents(spark, texts)).select(
            "doc_id", *metric_cols, "kept"
        )
    )
    assert [row[1:-1] for row in actual] == [
        compute_reference_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in actual)


def test_repeat_coverage_and_longest_repeat_thresholds(spark):
    def make_unique_words(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    def make_text_with_repeat(n_repeated, n_between):
        return " ".join(
            [
                make_unique_words("é", n_repeated),
                make_unique_words("b", n_between),
                make_unique_words("é", n_repeated),
            ]
        )

    spam_text = " ".join(f"buy cheap watches {n}" for n in range(20))
    texts = [
        make_text_with_repeat(5, 40),
        make_text_with_repeat(5, 39),
        make_text_with_repeat(250, 9_000),
        make_text_with_repeat(251, 9_000),
        spam_text,
        prose(0),
    ]
    docs_df = documents(spark, texts).withColumns(
        {"kept": lit("mine"), "n_words": lit(None)}
    )
    actual = collect_sorted(apply_quality_rules(docs_df))
    assert [row.kept for row in actual] == [True, False, True, False, False, True]
    assert [row.base_failed for row in actual] == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    assert [texts[0][start:end] for start, end in actual[0].repeats] == [
        make_unique_words("é", 5)
    ] * 2


def test_mean_embeddings_match_between_training_and_scoring():
    bags = SubwordBags(pa.array([text or "" for text in EDGE_CASE_TEXTS]), 500)
    vectors = np.random.default_rng(0).normal(size=(500, 3))
    weighted_means = [weights @ vectors[buckets] for buckets, weights in bags.shares()]
    assert np.allclose(bags.means(vectors), weighted_means, atol=1e-5)


@pytest.mark.parametrize("shard_bytes", [1 << 22, 50_000])
def test_classifier_predicts_held_out_labels(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(classifier, "SHARD_BYTES", shard_bytes)
    true_labels = [int(n % 5 > 0) for n in range(500)]
    texts = [
        (prose if is_good else junk)(n, 20 + n % 90)
        for n, is_good in enumerate(true_labels)
    ]
    docs_df = documents(spark, texts)
    edge_case_labels = [(1, None), (None, 0), (2, 7), (9_999, 0), (3, 1)]
    labels_df = labels(spark, [*enumerate(true_labels[:300]), *edge_case_labels])
    model = train_quality_model(
        docs_df.union(docs_df), labels_df, steps_per_shard=3_000
    )
    assert model.n_examples == 300
    assert [row.predicted for row in collect_sorted(score_quality(docs_df, model))][
        300:
    ] == true_labels[300:]

    texts = [*EDGE_CASE_TEXTS, f"{prose(0, 2_000)} {junk(0, 200_000)}"]
    edge_case_rows = collect_sorted(
        score_quality(documents(spark, texts).withColumn("score", lit("x")), model)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in edge_case_rows
    )
    assert (
        edge_case_rows[0].score == edge_case_rows[1].score
        and edge_case_rows[-1].predicted == 0
    )


def test_training_sample_is_capped_and_untrained_model_scores_neutral(spark):
    docs_df = documents(spark, [prose(n) for n in range(9)])
    label_rows = [(n, 1) for n in range(9)]
    assert (
        train_quality_model(
            docs_df, labels(spark, label_rows), 4, steps_per_shard=9
        ).n_examples
        == 4
    )
    untrained_model = train_quality_model(docs_df, labels(spark, []))
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
