"""Column expressions for row-level constraints of a :class:`~countinghouse.schema.TableSpec`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from countinghouse.schema import TableSpec

ROW_CHECKS = ("null_required", "unknown_value", "non_positive")


class ConstraintViolation(NamedTuple):
    check: str
    column: str
    occurs: Column


def build_row_violations(spec: TableSpec) -> list[ConstraintViolation]:
    """Build a violation condition for each row-level constraint of the table."""
    return [
        *(
            ConstraintViolation("null_required", name, col(name).isNull())
            for name in spec.required
        ),
        *(
            ConstraintViolation("unknown_value", name, ~col(name).isin(*allowed))
            for name, allowed in spec.codes.items()
        ),
        *(
            ConstraintViolation("non_positive", name, col(name) <= 0)
            for name in spec.positive
        ),
    ]


def fails_check(spec: TableSpec, check: str | None = None) -> Column:
    """Return whether the row fails ``check``, or any check if omitted. Never null."""
    failed = lit(False)
    for violation in build_row_violations(spec):
        if check in (None, violation.check):
            failed = failed | violation.occurs
    return coalesce(failed, lit(False))


def violation_reason(spec: TableSpec) -> Column:
    """Return a message listing all of the row's violations, such as ``null_required: amount``."""
    reasons = [
        when(violation.occurs, f"{violation.check}: {violation.column}")
        for violation in build_row_violations(spec)
    ]
    return concat_ws("; ", *reasons)
