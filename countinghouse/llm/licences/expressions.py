"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Zlib``."""

from __future__ import annotations

import re

from countinghouse.llm.licences.known import (
    RestrictionLevel,
    get_licence_family,
    get_restriction_level,
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def to_postfix(text: bytes, start: int = 0, end: int | None = None) -> list[str]:
    """Convert the lower-cased expression at ``start`` to postfix with the shunting-yard algorithm.

    Parsing stops at the end of the line or at input that cannot continue the expression, such as
    a closing comment delimiter. Raises ``ValueError`` if the expression is incomplete there.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expect_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, start, len(text) if end is None else end):
        token, start = match[1].decode(), match.end()
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    if expect_operand or depth:
        raise ValueError("incomplete licence expression")
    return output + operator_stack[::-1]


def evaluate(postfix: list[str]) -> tuple[RestrictionLevel, set[str]]:
    """Return the lowest restriction level that satisfies an expression, and its licence families.

    OR takes the less restrictive operand, AND the more restrictive one, and an exception (WITH)
    lowers copyleft to weak copyleft. Raises ``ValueError`` unless WITH joins two plain identifiers.
    """
    stack: list[RestrictionLevel] = []
    families: list[str] = []
    for index, token in enumerate(postfix):
        if token not in _PRECEDENCE:
            families.append(get_licence_family(token))
            stack.append(get_restriction_level(families[-1]))
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(min(left, right) if token == "or" else max(left, right))
        elif _PRECEDENCE.keys().isdisjoint(postfix[index - 2 : index]):
            families.pop()
            stack.append(
                RestrictionLevel.WEAK_COPYLEFT
                if left == RestrictionLevel.COPYLEFT
                else left
            )
        else:
            raise ValueError("WITH joins one licence and one exception")
    return stack[0], set(families)
