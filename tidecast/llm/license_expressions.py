"""Evaluate SPDX licence expressions such as ``(MIT OR GPL-2.0+) AND Apache-2.0 WITH LLVM-exception``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score of each licence family, from 0 (unrestricted) to 1 (no reuse).
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.2,
    "isc": 0.2,
    "bsd": 0.2,
    "zlib": 0.2,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}
# Exceptions that allow linking to GPL code, which makes the licence weak copyleft.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the lowest restriction score that satisfies it."""

    families: frozenset[str]
    restriction: float


def get_license_family(identifier: str) -> str:
    """Return the licence family of a lowercase identifier by longest prefix match."""
    matches = (
        name
        for name in RESTRICTION
        if f"{identifier.rstrip('+')}-".startswith(f"{name}-")
    )
    return max(matches, key=len, default=UNKNOWN)


def evaluate(text: str, start: int = 0) -> LicenseTerms:
    """Evaluate the lowercase expression at ``start``, returning an unknown licence if it is malformed.

    ``or`` takes the less restrictive operand, ``and`` the stricter one, and ``with`` applies an exception.
    """
    stack: list[str | LicenseTerms] = []
    try:
        for token in to_postfix(text, start):
            if token in _PRECEDENCE:
                right, left = stack.pop(), stack.pop()
                stack.append(_combine(token, left, right))
            else:
                stack.append(token)
    except ValueError:
        return _to_license_terms(UNKNOWN)
    return _to_license_terms(stack.pop())


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm; raise ValueError if malformed."""
    output: list[str] = []
    operator_stack: list[str] = []
    for token in _tokenize(text, start):
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return output + operator_stack[::-1]


def _tokenize(text: str, position: int) -> Iterator[str]:
    """Yield tokens until the expression ends, ignoring any trailing text on the same line."""
    depth, needs_operand = 0, True
    while match := _TOKEN.match(text, position):
        token, position = match[1], match.end()
        follows_operand = token in _PRECEDENCE or token == ")"
        if follows_operand == needs_operand or (token == ")" and depth == 0):
            break
        depth += (token == "(") - (token == ")")
        needs_operand = token in _PRECEDENCE or token == "("
        yield token
    if needs_operand or depth:
        raise ValueError("incomplete licence expression")


def _to_license_terms(operand: str | LicenseTerms) -> LicenseTerms:
    if not isinstance(operand, str):
        return operand
    family = get_license_family(operand)
    return LicenseTerms(frozenset([family]), RESTRICTION[family])


def _combine(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("an exception applies to a single licence")
        if get_license_family(left) == "gpl" and right.startswith(LINKING_EXCEPTIONS):
            return _to_license_terms(left)._replace(restriction=RESTRICTION["lgpl"])
        return _to_license_terms(left)
    left = _to_license_terms(left)
    right = _to_license_terms(right)
    agg_func = min if operator == "or" else max
    return LicenseTerms(
        left.families | right.families, agg_func(left.restriction, right.restriction)
    )
