"""Tests for licence phrase matching against a naive search, and for SPDX expression evaluation."""

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from countinghouse.llm.licences.expressions import evaluate, to_postfix
from countinghouse.llm.licences.known import RestrictionLevel
from countinghouse.llm.licences.scan import scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    ascii_lower,
    prose,
)

BASE_LICENCE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def plain_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for phrase, label in BASE_LICENCE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    match_bounds = min(matches, default=None), max(matches, default=None)
    return len(words), len(matches), *match_bounds, sorted(set(matches.values()))


def test_base_phrase_detection_matches_naive_search(spark):
    rng = Random(0)
    fragments = [
        "MIT",
        "license",
        "License",
        "apache",
        "general public",
        "submit",
        "é",
        "licenses",
    ]
    separators = [" ", " ", "\n", "_", " * ", "-", "", "\u00a0"]
    tokens = [
        fragment + separator for fragment in fragments for separator in separators
    ]
    texts = ["".join(rng.choices(tokens, k=n)) for n in range(200)]
    texts += EDGE_CASE_TEXTS * 2 + [
        "mit",
        "license",
        f"{prose(0, 200_000)} MIT License",
    ]
    column_names = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    rows = collect_sorted(
        scan_licences(documents(spark, texts).withColumn("labels", lit(1)))
    )
    assert [tuple(row[name] for name in column_names) for row in rows] == list(
        map(plain_search, texts)
    )
    assert all(set(row.base_labels) <= set(row.labels) for row in rows)
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
    )


def test_extracts_labels_and_terms_from_notices_and_spdx_tags(spark):
    cases = {
        "é /* SPDX-License-Identifier: GPL-2.0+ OR MIT */": (
            ["gpl", "mit"],
            "permissive",
        ),
        "<!-- SPDX-License-Identifier: Apache-2.0--> and more": (
            ["apache"],
            "permissive",
        ),
        "SPDX-License-Identifier: (MIT AND\nZlib)": (["other"], "unknown"),
        "SPDX-License-Identifier:": (["other"], "unknown"),
        "MIT is a school, and this is a driving license.": ([], None),
        "The GNU Lesser General Public License applies.": (
            ["gpl", "lgpl"],
            "weak_copyleft",
        ),
        "All rights reserved.": (["all-rights-reserved"], "restricted"),
        "All rights reserved. See the BSD license.": (
            ["all-rights-reserved", "bsd"],
            "permissive",
        ),
        "Code: MIT License. Text: CC BY-NC 4.0.": (["cc-by-nc", "mit"], "restricted"),
    }
    rows = collect_sorted(scan_licences(documents(spark, list(cases)).coalesce(1)))
    assert [(row.labels, row.terms) for row in rows] == list(cases.values())
    assert [rows[0].text[n.start : n.end] for n in rows[0].notices] == [
        "SPDX-License-Identifier"
    ]


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("mit or gpl-3.0-only and cc-by-nc-4.0", RestrictionLevel.PERMISSIVE),
        ("(mit or gpl-3.0-only) and cc-by-nc-4.0", RestrictionLevel.RESTRICTED),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            RestrictionLevel.WEAK_COPYLEFT,
        ),
        ("licenseref-own or agpl-3.0", RestrictionLevel.COPYLEFT),
        ("licenseref-own and cc0-1.0", RestrictionLevel.UNKNOWN),
        pytest.param(
            "(" * 5_000 + "unlicense" + ")" * 5_001,
            RestrictionLevel.PUBLIC_DOMAIN,
            id="deep",
        ),
    ],
)
def test_spdx_operator_precedence(expression, terms):
    assert evaluate(to_postfix(expression.encode()))[0] == terms


@pytest.mark.parametrize(
    "expression",
    ["", "()", "or mit", "mit or", "(mit", "(mit or isc) with x", "mit with x with y"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(to_postfix(expression.encode()))
