"""Job parameter validation. All functions raise ``ValueError`` on invalid input."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import timedelta
from decimal import Decimal
from typing import Any

Number = int | float | Decimal
Selection = Mapping[str, Mapping[str, Any] | None] | Iterable[str] | None


def parse_decimal(name: str, value: Number, minimum: Number = 0) -> Decimal:
    """Validate ``value`` and convert it to a ``Decimal`` via its string form, so 0.9 stays exact."""
    if isinstance(value, bool) or not isinstance(value, Number):
        raise ValueError(f"{name} must be a number, not {value!r}")
    number = Decimal(str(value))
    if not number.is_finite() or number < Decimal(str(minimum)):
        raise ValueError(f"{name} must be finite and at least {minimum}, not {value!r}")
    return number


def validate_int(
    name: str, value: int, minimum: int = 1, maximum: int | None = None
) -> int:
    """Validate that ``value`` is an integer within the inclusive bounds and return it."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be a whole number of at least {minimum}, not {value!r}"
        )
    if maximum is not None and value > maximum:
        raise ValueError(f"{name} must be at most {maximum}, not {value!r}")
    return value


def parse_hours(name: str, hours: Number) -> timedelta:
    """Convert a positive number of hours to a ``timedelta``, rounded to the nearest second."""
    seconds = round(parse_decimal(name, hours) * 3600)
    if seconds < 1:
        raise ValueError(
            f"{name} must come to at least one second, not {hours!r} hours"
        )
    return timedelta(seconds=seconds)


def validate_choice(name: str, value: str, allowed: Collection[str]) -> str:
    """Validate that ``value`` is in ``allowed`` and return it."""
    if value not in allowed:
        raise ValueError(f"unknown {name} {value!r}; choose from {', '.join(allowed)}")
    return value


def select(
    kind: str, selection: Selection, available: Mapping[str, Callable]
) -> dict[str, dict[str, Any]]:
    """Resolve a selection of named steps to ``{name: keyword arguments}``.

    ``selection`` is a list of names, a mapping from names to parameters, or ``None`` for every
    step with its defaults.
    """
    if selection is None:
        selection = list(available)
    if isinstance(selection, str):
        selection = [selection]
    if not isinstance(selection, Mapping):
        selection = dict.fromkeys(selection)
    if not selection:
        raise ValueError(f"choose at least one {kind}")
    resolved = {}
    for name, params in selection.items():
        step = available[validate_choice(kind, name, available)]
        try:
            inspect.signature(step).bind_partial(**(params or {}))
        except TypeError as error:
            raise ValueError(f"invalid parameters for {kind} {name}: {error}") from None
        resolved[name] = dict(params or {})
    return resolved
