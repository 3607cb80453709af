"""Array expressions that run in near-linear time, even on texts with very many matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get,
    lit,
    log2,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an integer array, using stride doubling (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(x, get(acc, i - stride))).otherwise(
                x
            ),
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(values) + 1)))
        return aggregate(
            transform(exponents, lambda e: F.pow(2, e).cast("int")), values, scan_step
        )

    return let(values, scan)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a non-empty digit string ends in a valid Luhn check digit."""

    def checksum_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return weighted % 10 + (weighted > 9).cast("int")

    terms = transform(split(reverse(digits), ""), checksum_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
