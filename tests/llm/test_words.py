"""Tests for the utilities shared by all text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, nullif

from countinghouse.llm import words as words_module
from countinghouse.llm.arrays import stretches
from countinghouse.llm.batches import with_kernel_columns
from countinghouse.llm.learning import sigmoid, fit_platt_scaling
from countinghouse.llm.sieve import BloomFilter
from countinghouse.llm.words import WordIndex, hash_each, split_words, sum_by_word
from tests.llm.support import documents, collect_sorted, ascii_lower, words_of


def to_binary_array(values):
    return pa.array(values, pa.large_binary())


@settings(deadline=None)
@given(st.lists(st.text("aB é😀\t\n\x0b\x1c\x00"), min_size=2))
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(texts)[1:], lower=True)
    actual = pa.LargeListArray.from_arrays(words.bounds, words.values).to_pylist()
    assert actual == [
        [word.encode() for word in words_of(ascii_lower(text))] for text in texts[1:]
    ]


def test_hashes_are_sensitive_to_length_padding_and_order():
    values = [b"\0" * n for n in range(20)] + [b"a" * 8 + b"b" * 8, b"b" * 8 + b"a" * 8]
    values += [str(n).encode() * 3 for n in range(200_000)]
    assert len(set(hash_each(to_binary_array(values)).tolist())) == len(values)


def test_word_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words_module, "hash_each", lambda values: hash_each(values) % np.uint64(3)
    )
    index = WordIndex()
    words = [str(n).encode() for n in range(40)]
    index.add(to_binary_array(words[:10]))
    index.add(to_binary_array(words[10:30]))
    assert index.find(to_binary_array(words)).tolist() == [*range(30), *[-1] * 10]


def test_partial_aggregation_preserves_totals_under_memory_limit(monkeypatch):
    monkeypatch.setattr(words_module, "_COUNT_BYTES", 100)
    tables = (pa.table({"word": ["all", str(n)], "count": [1, n]}) for n in range(50))
    partial_sums = pa.Table.from_batches(sum_by_word(tables))
    totals = partial_sums.group_by("word").aggregate([("count", "sum")])
    assert dict(zip(*totals.to_pydict().values())) == {
        "all": 50,
        **{str(n): n for n in range(50)},
    }


def test_oversized_item_gets_its_own_batch():
    batches = [
        (batch.start, batch.stop)
        for batch in stretches(np.array([2, 2, 9, 0, 4, 1]), 4)
    ]
    assert batches == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_kernel_columns_overwrite_same_named_columns_and_preserve_others(spark):
    docs_df = documents(spark, ["ab", None]).withColumns(
        {"SIZE": lit("old"), "a.b": lit(1)}
    )
    result_df = with_kernel_columns(
        docs_df, lambda texts: {"size": map(len, texts.to_pylist())}, "size long"
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "size"]
    assert collect_sorted(result_df) == [(0, "ab", 1, 2), (1, None, 1, 0)]


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    df = spark.range(5_000).select(nullif("id", lit(1)).cast("int").alias("id"))
    bloom_filter = BloomFilter(spark.range(0, 5_000, 10), "id", 500)
    matched, rejected = (
        {r.id for r in f(df).collect()}
        for f in (bloom_filter.passing, bloom_filter.stopped)
    )
    assert set(range(0, 5_000, 10)) <= matched and len(matched) < 600
    assert (
        None in rejected
        and len(matched) + len(rejected) == len(matched | rejected) == 5_000
    )


def test_platt_scaling_recovers_logistic_parameters():
    values = np.linspace(-3, 3, 13)
    probabilities = sigmoid(2 * values - 1)
    assert np.allclose(
        fit_platt_scaling(values, 1e5 * probabilities, 1e5 * (1 - probabilities)),
        (2, -1),
        atol=0.01,
    )
