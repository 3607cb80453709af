"""Rule-based quality filters on text length and repetition."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from countinghouse.llm.arrays import (
    distinct,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
)
from countinghouse.llm.batches import with_kernel_columns
from countinghouse.llm.quality.suffix_array import (
    repeat_coverage_mask,
    compute_repeat_lengths,
)
from countinghouse.llm.words import WordBatch, split_words
from countinghouse.parameters import parse_decimal, validate_int

# Characters counted as symbols; these are typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    repeated_chars long, longest_repeat long, repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_window_share`` of them
    in repeated n-grams of length ``window_words``. In addition, maximal repeats of at least
    ``min_repeat_words`` words may cover at most ``max_covered_share`` of the word characters, and
    no repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 10
    window_words: int = 5
    max_window_share: float = 0.2
    min_repeat_words: int = 3
    max_covered_share: float = 0.6
    max_repeat_words: int = 250


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text quality metrics and the ``base_failed`` and ``kept`` flags to ``docs``.

    Words are split on ASCII whitespace and compared exactly. The metrics are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` (words in repeated n-grams), ``repeated_chars``
    (code points of words in maximal repeats), ``longest_repeat`` (in words) and ``repeats`` (the
    union of the repeat spans). Occurrences may overlap, and the first occurrence is also counted.

    A null or empty text has all-zero metrics and fails the length rule. Each row is evaluated
    independently.
    """
    window = validate_int("window_words", rules.window_words)
    min_repeat = validate_int("min_repeat_words", rules.min_repeat_words)
    metrics_df = with_kernel_columns(
        docs,
        lambda texts: _compute_text_metrics(texts, window, min_repeat),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")
    max_words_in_windows = n_words * lit(
        parse_decimal("max_window_share", rules.max_window_share)
    )
    max_repeated_chars = col("word_chars") * lit(
        parse_decimal("max_covered_share", rules.max_covered_share)
    )
    base_failed = (n_words < rules.min_words) | (
        col("n_repeat_words") > max_words_in_windows
    )
    is_repetitive = (col("repeated_chars") > max_repeated_chars) | (
        col("longest_repeat") > rules.max_repeat_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def _compute_text_metrics(texts: pa.Array, window: int, min_repeat: int) -> dict:
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    starts, ends = words.in_code_points(words.starts, words.ends)
    n_chars = ends - starts
    repeat_lengths = compute_repeat_lengths(words.numbered()[0], words.bounds)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, repeat_lengths)
    in_repeat = repeat_coverage_mask(repeat_lengths, min_repeat)
    is_run_start = run_start_mask(2 * text_ids + in_repeat)
    first_words = np.flatnonzero(in_repeat & is_run_start)
    last_words = np.flatnonzero(in_repeat & np.roll(is_run_start, -1))
    is_symbol = np.frombuffer(
        words.data.translate(bytes(b in SYMBOLS for b in range(256))), bool
    )
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(n_chars, words.bounds),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(is_symbol), words.text_bounds)
        ),
        "n_dup_lines": _count_repeated_lines(texts, words),
        "n_repeat_words": segment_sums(
            repeat_coverage_mask(repeat_lengths, window), words.bounds
        ),
        "repeated_chars": segment_sums(n_chars * in_repeat, words.bounds),
        "longest_repeat": longest_repeat,
        "repeats": words.spans(first_words, last_words),
    }


def _count_repeated_lines(texts: pa.Array, words: WordBatch) -> np.ndarray:
    lines = split_words(texts, b"\n")
    n_texts = len(texts)
    first_word, next_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    keys = lines.numbered()[0].astype(np.int64) * n_texts + offsets_to_segment_ids(
        lines.bounds
    )
    keys = keys[first_word < next_word]
    n_lines = np.bincount(keys % n_texts, minlength=n_texts)
    return n_lines - np.bincount(distinct(keys) % n_texts, minlength=n_texts)
