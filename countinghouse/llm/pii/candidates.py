"""Regex-based generation of candidate PII spans, and feature extraction for those candidates.

Patterns use possessive quantifiers and are anchored at the start of a character run, so they take
linear time and constant stack space on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    flatten,
    forall,
    instr,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from countinghouse.llm.pii.expressions import (
    extract_digits,
    let,
    passes_luhn,
    prefix_scan,
)

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")

# Keywords that typically precede each PII type, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "ipv6", "host", "address", "client"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "build",
    "sku",
    "ref",
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``clue`` names a prefilter that a text must pass before the pattern is applied. Matches that
    satisfy ``is_certain`` are accepted without model scoring.
    """

    kind: str
    clue: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        return when(length(digits).between(13, 19), passes_luhn(digits)).otherwise(
            False
        )

    return let(extract_digits(value), is_valid)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


_EMAIL_LOCAL_PART = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "digit", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Obfuscated email addresses, such as "name [at] host (dot) org".
    CandidateGenerator(
        "email",
        "spelt_at",
        rf"{_EMAIL_LOCAL_PART} ?[\[(]at[\])] ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip", "colon", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    # The next two also match numbers adjacent to other digits, where the first four over-match.
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{4}|[0-9]{2}(?:[ .][0-9]{2}){3})(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", "digit", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "digit", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return an array of the candidate spans from all generators. Candidates may overlap.

    Each has ``kind`` and ``generator`` (as indices), ``start`` and ``end`` (zero-based code point
    offsets, end exclusive), ``certain``, the matched ``value``, and the context ``before`` and
    ``after`` it, which extends to the same generator's adjacent matches.
    """
    prefilters = struct(
        text.contains("@").alias("at"),
        (text.contains("at]") | text.contains("at)")).alias("spelt_at"),
        text.contains(":").alias("colon"),
        text.rlike("[0-9]").alias("digit"),
    )

    def run_generators(flags: Column) -> Column:
        match_arrays = (
            when(flags[g.clue], _find_matches(text, i))
            for i, g in enumerate(CANDIDATE_GENERATORS)
        )
        return flatten(
            F.filter(array(*match_arrays), lambda matches: matches.isNotNull())
        )

    return let(prefilters, run_generators)


def features(candidate: Column) -> Column:
    """Return an array of small integer features describing a candidate's format and context."""
    value = candidate["value"]
    before = lower(candidate["before"])
    after = candidate["after"]
    context_pattern = array(
        *(
            lit(_build_context_pattern(CONTEXT_KEYWORDS[pii_type]))
            for pii_type in PII_TYPES
        )
    )[candidate["kind"]]
    feature_cols = (
        candidate["kind"],
        candidate["generator"],
        length(value),
        length(extract_digits(value)),
        regexp_count(value, lit("[0-9A-Za-z]+")),
        length(regexp_extract(value, "[0-9A-Za-z]+", 0)),
        instr(lit("0123456789(+"), substring(value, 1, 1)),
        *(value.contains(separator) for separator in (" ", ".", "-", "::")),
        _is_card(value),
        before.rlike(r"[\w#$/]\z|\w[.-]\z"),
        after.rlike(r"\A[./-]?\w"),
        regexp_like(before, context_pattern),
        before.rlike(_build_context_pattern(NON_PII_KEYWORDS)),
    )
    return array(*(least(feature.cast("int"), lit(63)) for feature in feature_cols))


def _build_context_pattern(keywords: tuple[str, ...]) -> str:
    """Build a regex matching a keyword followed by at most two words at the end of the string.

    Those words may be of any length and in any script. Non-ASCII letters may directly follow the
    keyword, since some scripts are written without spaces.
    """
    return rf"(?U)\b(?:{'|'.join(keywords)})(?![a-z0-9_])\w*+(?:\W++\w++){{0,2}}\W*+\z"


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches as candidate structs, or null if there are none.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """
    generator = CANDIDATE_GENERATORS[generator_index]

    def build_candidates(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct(
                lit(PII_TYPES.index(generator.kind)).alias("kind"),
                lit(generator_index).alias("generator"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[i]).alias("certain"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(generator.pattern), 0),
        lambda values: when(
            size(values) > 0,
            let(
                split(text, generator.pattern),
                lambda gaps: build_candidates(values, gaps),
            ),
        ),
    )
