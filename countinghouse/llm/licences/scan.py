"""Find licence notices and SPDX tags in a single Aho-Corasick pass over each text's words."""

from __future__ import annotations

import math
import re
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from countinghouse.llm.arrays import lengths_to_offsets
from countinghouse.llm.batches import to_python_list, with_kernel_columns
from countinghouse.llm.licences import known
from countinghouse.llm.licences.expressions import evaluate, to_postfix
from countinghouse.llm.licences.known import RestrictionLevel
from countinghouse.llm.words import NOT_ALPHANUMERIC, WordBatch, split_words

# Confidence that a single match of each type identifies the licence of its text.
TAG_CONFIDENCE = 0.99
PHRASE_CONFIDENCE = 0.8
BROKEN_TAG_CONFIDENCE = 0.5

_SCAN_SCHEMA = """
    n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, score double, terms string,
    notices array<struct<start: long, end: long, phrase: string>>
"""
_TAG_SEPARATOR_PATTERN = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")
_PHRASE_TO_FAMILY = {
    phrase: family for family, entry in known.FAMILIES.items() for phrase in entry[1]
}


class _PhraseMatch(NamedTuple):
    first: int
    last: int
    phrase: str


def scan_licences(docs_df: DataFrame) -> DataFrame:
    """Add licence detection columns to ``docs_df``.

    Words are runs of ASCII letters, digits and non-ASCII characters. A phrase matches wherever
    its words appear consecutively, ignoring ASCII case.

    - ``n_words``: the word count.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the match count, first and last
      starting word index, and families of the ``known.BASE_PHRASES`` matches.
    - ``labels``: all families matched by phrases or SPDX tags, sorted.
    - ``terms``: the highest ``RestrictionLevel`` among the matches, in lower case.
    - ``score``: the confidence that the text declares a licence.
    - ``notices``: ``start``, ``end`` (code points, exclusive) and ``phrase`` of each match.

    A text with no matches, including a null one, gets empty lists, a score of 0, and null
    ``terms``, ``first_word`` and ``last_word``.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*_PHRASE_TO_FAMILY, known.IDENTIFIER_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return with_kernel_columns(
        docs_df, lambda texts: _scan(texts, automaton), _SCAN_SCHEMA
    )


def _scan(texts: pa.Array, automaton: ahocorasick.Automaton) -> dict:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    words_by_text = pa.LargeListArray.from_arrays(words.bounds, words.values)
    joined_texts = to_python_list(
        pc.binary_join(words_by_text, pa.scalar(b" ", pa.large_binary()))
    )
    word_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    results, all_matches = [], []
    for text, (start_word, _), text_end in zip(
        joined_texts, pairwise(words.bounds), words.text_bounds[1:]
    ):
        matches = []
        for match_end, phrase in automaton.iter(f" {text.decode('latin-1')} "):
            last = (
                int(word_offsets.searchsorted(word_offsets[start_word] + match_end)) - 1
            )
            matches.append(_PhraseMatch(last - phrase.count(" "), last, phrase))
        matches.sort()
        results.append(
            _compute_base_metrics(matches, start_word)
            | _classify_matches(matches, words, text_end)
        )
        all_matches += matches
    first, last = (
        np.array([match[i] for match in all_matches], np.int64) for i in (0, 1)
    )
    phrases = pa.array([match.phrase for match in all_matches], pa.string())
    return {
        "n_words": np.diff(words.bounds),
        "notices": words.spans(first, last, phrase=phrases),
        **{name: [result[name] for result in results] for name in results[0]},
    }


def _compute_base_metrics(matches: list[_PhraseMatch], start_word: int) -> dict:
    base_matches = [match for match in matches if match.phrase in known.BASE_PHRASES]
    return {
        "n_base": len(base_matches),
        "first_word": base_matches[0].first - start_word if base_matches else None,
        "last_word": base_matches[-1].first - start_word if base_matches else None,
        "base_labels": sorted(
            {_PHRASE_TO_FAMILY[match.phrase] for match in base_matches}
        ),
    }


def _classify_matches(
    matches: list[_PhraseMatch], words: WordBatch, text_end: int
) -> dict:
    family_confidence: dict[str, float] = {}
    levels, max_last_word = [], -1
    for match in matches:
        if match.phrase == known.IDENTIFIER_TAG:
            level, families, confidence = _parse_spdx_tag(
                words.data, words.ends[match.last], text_end
            )
        else:
            family = _PHRASE_TO_FAMILY[match.phrase]
            level, families, confidence = (
                known.get_restriction_level(family),
                {family},
                PHRASE_CONFIDENCE,
            )
        for family in families:
            family_confidence[family] = max(
                confidence, family_confidence.get(family, 0)
            )
        # Nested matches do not affect the level, and any licence overrides "all rights reserved".
        if match.last > max_last_word and families != {known.RIGHTS_RESERVED}:
            levels.append(level)
        max_last_word = max(max_last_word, match.last)
    return {
        "labels": sorted(family_confidence),
        "score": 1.0
        - math.prod(
            1 - confidence for confidence in sorted(family_confidence.values())
        ),
        "terms": (
            max(levels, default=RestrictionLevel.RESTRICTED).name.lower()
            if matches
            else None
        ),
    }


def _parse_spdx_tag(
    data: bytes, start: int, end: int
) -> tuple[RestrictionLevel, set[str], float]:
    try:
        postfix = to_postfix(
            data, _TAG_SEPARATOR_PATTERN.match(data, start, end).end(), end
        )
        return *evaluate(postfix), TAG_CONFIDENCE
    except ValueError:
        return RestrictionLevel.UNKNOWN, {known.OTHER}, BROKEN_TAG_CONFIDENCE
