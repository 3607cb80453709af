"""A unigram model over the full vocabulary, used as the baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, length, lit, log10, log2

from countinghouse.llm.arrays import lengths_to_offsets, segment_sums
from countinghouse.llm.batches import iter_slices, text_or_empty
from countinghouse.llm.words import WordIndex, WordBatch, split_words, sum_by_word
from countinghouse.sources.scratch import Workspace

# Size limit for the frequent-word lookup table sent to every task. Rarer words use a join.
COMMON_BYTES = 16 << 20
SMOOTHING = 0.5

_BYTES_PER_ENTRY = 28
_END_OF_TEXT = b""


class CommonWords:
    """Lookup table of frequent words and their log10 probability gain over an unknown word."""

    COLUMNS = "n_tokens long, n_common long, gain double, rare array<binary>"

    def __init__(self, counts: pa.Table):
        self._index = WordIndex()
        self._index.add(counts["word"])
        # The last entry is the fallback for words missing from the index.
        self._gains = np.log10(np.append(counts["count"].to_numpy(), 0) / SMOOTHING + 1)
        (self._end,) = self._index.find(pa.array([_END_OF_TEXT], pa.large_binary()))

    def look_up(self, words: WordBatch) -> dict:
        """Return ``COLUMNS`` for each text: token counts, total common-word gain and rare words."""
        word_ids, vocabulary = words.numbered()
        entry_indices = self._index.find(vocabulary)
        is_rare = (entry_indices < 0)[word_ids]
        n_words = np.diff(words.bounds)
        n_rare = segment_sums(is_rare, words.bounds)
        return {
            "n_tokens": n_words + 1,
            "n_common": n_words - n_rare + (self._end >= 0),
            "gain": segment_sums(self._gains[entry_indices][word_ids], words.bounds)
            + self._gains[self._end],
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), words.values.filter(is_rare)
            ),
        }


@dataclass(frozen=True)
class WordCounts:
    """Counts of all lower-cased words, with end-of-text represented by the empty string."""

    common: CommonWords
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def count_words(docs_df: DataFrame, workspace: Workspace) -> WordCounts:
    """Count the tokens of all rows, including duplicate rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                value_counts = split_words(
                    batch["text"][row_slice], lower=True
                ).values.value_counts()
                yield pa.table(
                    {
                        "word": value_counts.field(0).cast(pa.binary()),
                        "count": value_counts.field(1),
                    }
                )
            yield pa.table({"word": [_END_OF_TEXT], "count": [len(batch)]})

    partial_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        lambda batches: sum_by_word(count_batches(batches)), "word binary, count long"
    )
    total = F.sum("count")
    counts = workspace.save(
        partial_counts_df.groupBy("word").agg(total.alias("count")), n_tokens=total
    )
    is_common = _is_common(counts.rows)
    common_words = CommonWords(counts.rows.where(is_common).toArrow())
    rare_df = counts.rows.where(~is_common)
    return WordCounts(
        common_words, rare_df, counts.figures["n_tokens"] or 0, counts.n_rows
    )


def compute_base_scores(features_df: DataFrame, counts: WordCounts) -> DataFrame:
    """Return ``row, n_tokens, n_known, base_score`` for each text.

    ``features_df`` should be materialized and contain ``row`` and ``CommonWords.COLUMNS``.
    ``base_score`` is the log10 probability of the text's words and end-of-text token, with additive
    ``SMOOTHING`` applied to every count and to one extra entry for out-of-vocabulary words.
    """
    rare_stats_df = (
        features_df.select("row", explode("rare").alias("word"))
        .join(counts.rare, "word")
        .groupBy("row")
        .agg(count("*"), F.sum(log10(col("count") / SMOOTHING + 1)))
        .toDF("row", "n_rare", "rare_gain")
    )
    oov_log_prob = math.log10(
        SMOOTHING / (counts.n_tokens + SMOOTHING * (counts.n_distinct + 1))
    )
    joined_df = features_df.join(rare_stats_df, "row", "left").fillna(
        0, ["n_rare", "rare_gain"]
    )
    return joined_df.select(
        "row",
        "n_tokens",
        (col("n_common") + col("n_rare")).alias("n_known"),
        (col("n_tokens") * oov_log_prob + col("gain") + col("rare_gain")).alias(
            "base_score"
        ),
    )


def _is_common(counts_df: DataFrame) -> Column:
    """Return a filter for end-of-text and the top frequency buckets that fit in ``COMMON_BYTES``."""
    bucket = floor(4 * log2("count"))
    bucket_sizes_df = counts_df.groupBy(bucket).agg(
        F.sum(length("word") + _BYTES_PER_ENTRY)
    )
    remaining_bytes = COMMON_BYTES
    for bucket_id, n_bytes in sorted(bucket_sizes_df.collect(), reverse=True):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            return (bucket > bucket_id) | (length("word") == 0)
    return lit(True)
