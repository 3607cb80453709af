"""Licence families recognised by the scanner."""

from __future__ import annotations

from enum import IntEnum


class RestrictionLevel(IntEnum):
    """How much a licence restricts reuse, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# Maps each family to its restriction level and common notice phrases (lower-cased, without
# punctuation). Each key is also the prefix of that family's SPDX identifiers.
FAMILIES = {
    "cc0": (RestrictionLevel.PUBLIC_DOMAIN, ["cc0 1 0", "creative commons zero"]),
    "unlicense": (
        RestrictionLevel.PUBLIC_DOMAIN,
        ["the unlicense", "free and unencumbered software"],
    ),
    "mit": (
        RestrictionLevel.PERMISSIVE,
        ["mit license", "mit licence", "permission is hereby granted free of charge"],
    ),
    "apache": (
        RestrictionLevel.PERMISSIVE,
        ["apache license", "apache licence", "apache org licenses"],
    ),
    "bsd": (
        RestrictionLevel.PERMISSIVE,
        [
            "bsd license",
            "bsd licence",
            "redistribution and use in source and binary forms",
        ],
    ),
    "isc": (RestrictionLevel.PERMISSIVE, ["isc license", "isc licence"]),
    "zlib": (RestrictionLevel.PERMISSIVE, ["zlib license", "zlib licence"]),
    "bsl": (RestrictionLevel.PERMISSIVE, ["boost software license"]),
    "cc-by": (
        RestrictionLevel.PERMISSIVE,
        ["cc by 3 0", "cc by 4 0", "creative commons attribution 4 0"],
    ),
    "mpl": (RestrictionLevel.WEAK_COPYLEFT, ["mozilla public license"]),
    "epl": (RestrictionLevel.WEAK_COPYLEFT, ["eclipse public license"]),
    "lgpl": (
        RestrictionLevel.WEAK_COPYLEFT,
        ["lesser general public license", "library general public license", "gnu lgpl"],
    ),
    "gpl": (
        RestrictionLevel.COPYLEFT,
        ["general public license", "general public licence", "gnu gpl"],
    ),
    "agpl": (RestrictionLevel.COPYLEFT, ["affero general public license", "gnu agpl"]),
    "gfdl": (RestrictionLevel.COPYLEFT, ["gnu free documentation license"]),
    "cc-by-sa": (
        RestrictionLevel.COPYLEFT,
        ["cc by sa", "creative commons attribution sharealike"],
    ),
    "cc-by-nc": (
        RestrictionLevel.RESTRICTED,
        ["cc by nc", "creative commons attribution noncommercial"],
    ),
    "cc-by-nd": (
        RestrictionLevel.RESTRICTED,
        ["cc by nd", "creative commons attribution noderivatives"],
    ),
    "all-rights-reserved": (RestrictionLevel.RESTRICTED, ["all rights reserved"]),
}

# Names of the three most common licences, whose match positions are reported separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# The tag that precedes an SPDX licence expression.
IDENTIFIER_TAG = "spdx license identifier"

RIGHTS_RESERVED = "all-rights-reserved"
OTHER = "other"


def get_licence_family(identifier: str) -> str:
    """Return the family of a lower-cased SPDX identifier like ``gpl-2.0+``, or ``OTHER`` if unknown."""
    name = identifier.rstrip("+") + "-"
    return max(
        (f for f in FAMILIES if name.startswith(f"{f}-")), key=len, default=OTHER
    )


def get_restriction_level(family: str) -> RestrictionLevel:
    return FAMILIES[family][0] if family in FAMILIES else RestrictionLevel.UNKNOWN
