"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from countinghouse.functions.frames import create_literal_df
from countinghouse.llm.pii.boosting import fit_trees
from countinghouse.llm.pii.detector import detect_pii, redact_pii, train_pii_model
from countinghouse.llm.pii.examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_synthetic_examples(spark))


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + index % 2), 10))
        for index, d in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_certain_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    parts = [
        "a@b.c",
        "@",
        "x_y",
        ".",
        "1.2.3.4",
        "255",
        "256",
        "000",
        "4111 1111 1111 1111",
        "-",
    ]
    parts += [
        "+1 (555) 010-0199",
        "+",
        " ",
        " ",
        "😀",
        "é",
        "\n",
        "9" * 12,
        "0" * 13,
        "%",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1_500)]
    texts += EDGE_CASE_TEXTS * 2
    docs_df = documents(spark, texts).withColumn("spans", lit(1))
    actual = collect_sorted(detect_pii(docs_df, model))
    certain_spans = [[span[:3] for span in row.spans if span.certain] for row in actual]
    assert certain_spans == list(map(plain_spans, texts))


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    non_pii_texts = [
        "Your order no. 5555 0100 0199 0001 has shipped.",
        "Invoice: 555-010-0199",
        "We met on 2024-05-17 at 12:30:45, in room 101.",
        "Licensed under version 2.0, ISBN 978-3-16-148410-1.",
        "digest 9f5555010001990001ab77",
    ]
    cases = {
        **{text: text for text in [*non_pii_texts, None, ""]},
        "Pay by card 5555 0100 0199 0001 today.": "Pay by card [CARD] today.",
        "😀 Call (555) 010-0199 or 555-010-0198.": "😀 Call [PHONE] or [PHONE].",
        "SSN 000-12-3456, IBAN DE00 1234 5678 9012 3456 78": "SSN [SSN], IBAN [IBAN]",
        "\ufeffjo [at] example [dot] org\ufeff": "\ufeff[EMAIL]\ufeff",
        "from 2001:db8::8a2e:370 and 192.0.2.1": "from [IP] and [IP]",
        "+1 (555) 010-0199 4111111111111111 x": "[PHONE] [CARD] x",
        "root@192.0.2.1.example.org!": "[EMAIL]!",
    }
    actual = collect_sorted(redact_pii(documents(spark, list(cases)), model))
    assert [row.text for row in actual] == list(cases.values())


def test_context_keyword_applies_across_two_words_of_any_length(spark, model):
    # These sentences and numbers are synthetic test data.
    prefixes = [
        "My social security number is ",
        "social security identification number: ",
        "Social Security number " + "." * 300 + " ",
        "SSN " + "x" * 300 + " is ",
        "ssn " * 100_000,
        "ssn是",
    ]
    non_pii_texts = [
        "social security was cut by 123456789",
        "assn" + " " * 21 + "123456789",
    ]
    distant_keyword_prefix = "Order получен, пожалуйста перезвоните нам сегодня "
    cases = {
        **{
            prefix + ssn: prefix + "[SSN]"
            for prefix in prefixes
            for ssn in ("123456789", "123 45 6789")
        },
        **{text: text for text in non_pii_texts},
        distant_keyword_prefix + "555-010-0199": distant_keyword_prefix + "[PHONE]",
    }
    actual = collect_sorted(redact_pii(documents(spark, list(cases)), model))
    for row, expected in zip(actual, cases.values(), strict=True):
        assert row.text == expected


def test_precision_and_recall_on_held_out_sentences(spark, model):
    held_out_df = generate_synthetic_examples(spark, 8_000).subtract(
        generate_synthetic_examples(spark, 6_000)
    )
    rows = detect_pii(held_out_df.withColumnRenamed("spans", "truth"), model).collect()
    true_spans = {(n, *span) for n, row in enumerate(rows) for span in row.truth}
    detected_spans = {
        (n, *span[:3]): span.certain for n, row in enumerate(rows) for span in row.spans
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }
    assert len(true_spans & detected_spans.keys()) > 0.95 * len(true_spans)
    assert len(true_spans & model_spans) > 0.95 * len(model_spans)


def test_handles_long_runs_and_many_matches_without_truncation(spark, model):
    runs = [
        "7" * 400_000,
        "a" * 400_000 + "@",
        "a@" + "b." * 200_000 + "c",
        "+1" + " " * 400_000,
    ]
    texts = [*runs, "é a@b.org " * 40_000]
    actual = collect_sorted(redact_pii(documents(spark, texts), model))
    assert [row.text for row in actual] == [
        *runs[:2],
        "[EMAIL]",
        runs[3],
        "é [EMAIL] " * 40_000,
    ]


def test_redaction_plan_has_no_python_udfs(spark, model, capsys):
    redact_pii(documents(spark, ["a"]), model).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(6, size=(400, 4))
    targets = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = fit_trees(
        features[:300], targets[:300] * 1, ~targets[:300] * 1, n_trees=20, depth=3
    )
    assert ((trees.margins(features) > 0) == targets).all()
    margins = (
        create_literal_df(spark, x=features.tolist())
        .select(trees.margin(col("x")))
        .collect()
    )
    assert np.allclose(np.ravel(margins), trees.margins(features))
