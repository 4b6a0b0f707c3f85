"""Parse SPDX licence expressions with the shunting-yard algorithm and evaluate them to a licence category."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Ordered from least to most restrictive.
LICENCE_CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

# Maps each licence family label (the prefix of its SPDX identifiers) to its category.
LICENCE_FAMILIES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "public-domain": "public-domain",
    "0bsd": "permissive",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "isc": "permissive",
    "mit": "permissive",
    "zlib": "permissive",
    "cddl": "weak-copyleft",
    "epl": "weak-copyleft",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "agpl": "copyleft",
    "cc-by-sa": "copyleft",
    "eupl": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "busl": "restricted",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "other": "unknown",
    "proprietary": "proprietary",
}

# Prefixes of the SPDX exceptions that allow other code to link to a copyleft work.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenceExpression:
    """An expression's postfix tokens, its licence families, and the least restrictive category that satisfies it."""

    postfix: tuple[str, ...]
    labels: frozenset[str]
    terms: str


def evaluate(line: str) -> LicenceExpression | None:
    """Evaluate the case-insensitive expression at the start of `line`, or return None if it is malformed.

    OR takes the less restrictive category, AND takes the more restrictive one, and WITH a linking exception
    downgrades copyleft to weak copyleft. Trailing text, such as prose or a comment terminator, is ignored.
    """
    postfix = _to_postfix(line.lower())
    if postfix is None:
        return None
    stack: list[str] = []
    labels = set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if next_token == "with":
            if stack[-1] == "copyleft" and token.startswith(LINKING_EXCEPTIONS):
                stack[-1] = "weak-copyleft"
        elif token in ("and", "or"):
            combine = max if token == "and" else min
            stack.append(
                combine(stack.pop(), stack.pop(), key=LICENCE_CATEGORIES.index)
            )
        elif token != "with":
            labels.add(label := get_licence_family(token))
            stack.append(LICENCE_FAMILIES[label])
    return LicenceExpression(tuple(postfix), frozenset(labels), stack[0])


def get_licence_family(identifier: str) -> str:
    """Return the longest family label that is a prefix of the lower-case SPDX identifier, or `other`."""
    normalized = f"{identifier.rstrip('+')}-"
    return max(
        (label for label in LICENCE_FAMILIES if normalized.startswith(f"{label}-")),
        key=len,
        default="other",
    )


def _to_postfix(line: str) -> list[str] | None:
    output: list[str] = []
    operator_stack: list[str] = []
    position, depth, prev_token = 0, 0, "("
    while match := TOKEN_PATTERN.match(line, position):
        token, position = match[1], match.end()
        if prev_token == "(" or prev_token in PRECEDENCE:
            if (
                token == ")"
                or token in PRECEDENCE
                or (prev_token, token) == ("with", "(")
            ):
                return None
            depth += token == "("
            (operator_stack if token == "(" else output).append(token)
        elif token in PRECEDENCE:
            if token == "with" and (
                prev_token == ")" or operator_stack[-1:] == ["with"]
            ):
                return None
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == ")" and depth:
            depth -= 1
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        else:
            break
        prev_token = token
    if depth or prev_token == "(" or prev_token in PRECEDENCE:
        return None
    return output + operator_stack[::-1]
