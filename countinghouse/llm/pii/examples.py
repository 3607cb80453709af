"""Synthetic annotated sentences, for training when no annotated corpus is available."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    length,
    lit,
    pmod,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from countinghouse.llm.pii.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

# Each wildcard in a format is replaced with a random character from its character set.
_WILDCARDS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}

# Formats that are PII unless the context indicates otherwise.
PII_FORMATS = {
    "email": [
        "~~~~~ [at] ~~~~ [dot] ~~~",
        "~~~.~~~~(at)~~~~~~.~~",
        "~~##[at]~~~~(dot)~~~",
    ],
    "ip": [
        "2001:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
        "2%%%:%%%::%%%%:%%",
        "fe80::%%%%:%%%:%%:%%%%",
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0### #######",
        "0# ## ## ## ##",
    ],
    "ssn": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^## ^^^^ #### #### ##",
        "^^####################",
    ],
}

# Formats that are PII only when preceded by a context keyword.
CONTEXT_DEPENDENT_FORMATS = {
    "ssn": ["#########", "### ## ####"],
    "phone": ["### ### ####", "### #######"],
}

# Formats that are never PII: amounts, dates, times, versions, codes and digests.
NON_PII_FORMATS = [
    *("#" * n_digits for n_digits in (2, 3, 4, 6, 8, 11, 13, 14, 22)),
    *(
        "### ### ###",
        "## ###.##",
        "## ## ## ## ##",
        "19##-20##",
        "19## 19## 20## 20## 20##",
    ),
    *("20##-0#-1#", "20##-0#-1# 1#:3#:4#", "1#.0#.20##", "1#:2#:3#", "#:0#:1#"),
    *("#.##.9##.####", "978-#-###-#####-#", "^^##^^^^####", "%" * 32, "%" * 40),
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6_000
) -> DataFrame:
    """Generate ``text, spans`` rows, each with one random value that is annotated if it is PII."""
    templates = _build_templates()
    template = split(lit("\n".join(templates)), "\n")[
        _random_index("case", len(templates))
    ]
    pii_type, prefix, value, suffix = (
        split(template, "\t")[field] for field in range(4)
    )
    opening = _random_choice(
        "opening", ["", "~~~~ ", "^~~ ~~~~~, ", "~~~~.\n", "~~ ~~~ (", "~~~ ## "]
    )
    endings = [
        "",
        ".",
        " ~~~~ ~~",
        ", ~~~",
        "\n^~~~",
        "!",
        ") ~~",
        ". ^~",
        " ##.#",
        " " + "#" * 11,
    ]
    ending = _random_choice("ending", endings)
    parts_df = spark.range(n_examples).select(
        pii_type.alias("kind"),
        _fill_wildcards(concat(opening, prefix), "lead").alias("lead"),
        _fill_wildcards(value, "value").alias("value"),
        _fill_wildcards(concat(suffix, ending), "tail").alias("tail"),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda span: span["kind"] != "")
    return parts_df.select(
        concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )


def _build_templates() -> list[str]:
    """Build the templates, which are sampled uniformly.

    Each has four tab-separated fields: PII type (empty for non-PII), prefix, format and suffix.
    """

    def build_prefixes(keywords: Sequence[str]) -> list[str]:
        return [
            keywords[i % len(keywords)] + (": ", " ", " no. ", " number is ")[i % 4]
            for i in range(9)
        ]

    empty_prefixes = [""] * 9
    templates = [
        ("", prefix, fmt, "")
        for fmt in NON_PII_FORMATS
        for prefix in empty_prefixes + build_prefixes(NON_PII_KEYWORDS)
    ]
    for pii_type, formats in PII_FORMATS.items():
        for fmt in formats:
            templates += [
                (pii_type, prefix, fmt, "")
                for prefix in 2 * empty_prefixes
                + build_prefixes(CONTEXT_KEYWORDS[pii_type])
            ]
            if pii_type in ("card", "phone", "ssn") and fmt[0] not in "+(":
                templates += [
                    ("", prefix, fmt, "")
                    for prefix in [
                        *build_prefixes(NON_PII_KEYWORDS),
                        "^^-",
                        "~~/",
                        "0.",
                    ]
                ]
                templates += [("", prefix, fmt, "~%%") for prefix in ("", "%~", "~")]
    for pii_type, formats in CONTEXT_DEPENDENT_FORMATS.items():
        for fmt in formats:
            templates += [
                (pii_type, prefix, fmt, "")
                for prefix in build_prefixes(CONTEXT_KEYWORDS[pii_type])
            ]
            templates += [
                ("", prefix, fmt, "")
                for prefix in empty_prefixes + build_prefixes(NON_PII_KEYWORDS)
            ]
    return ["\t".join(template) for template in templates]


def _random_index(salt: str, n_choices: int | Column, *extra_keys: Column) -> Column:
    return pmod(xxhash64("id", lit(salt), *extra_keys), lit(n_choices)).cast("int")


def _random_choice(salt: str, choices: list[str]) -> Column:
    return lit(choices)[_random_index(salt, len(choices))]


def _fill_wildcards(fmt: Column, salt: str) -> Column:
    charsets = create_map(
        *(lit(part) for entry in _WILDCARDS.items() for part in entry)
    )

    def fill_symbol(symbol: Column, position: Column) -> Column:
        choices = try_element_at(charsets, symbol)
        random_char = substring(
            choices, _random_index(salt, length(choices), position) + 1, 1
        )
        return coalesce(random_char, symbol)

    return array_join(transform(split(fmt, ""), fill_symbol), "")
