"""Parse SPDX license expressions with the shunting-yard algorithm and score their permissiveness."""

import re
from collections.abc import Mapping

UNKNOWN = "unknown"
RESERVED = "reserved"

# Permissiveness score of each license family, from 0 (no reuse allowed) to 1.
PERMISSIVENESS = {
    "public-domain": 1.0,
    "mit": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "zlib": 1.0,
    "boost": 1.0,
    "apache": 1.0,
    "cc-by": 0.9,
    "mpl": 0.7,
    "epl": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.6,
    UNKNOWN: 0.5,
    "gfdl": 0.4,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    RESERVED: 0.0,
}

# Maps SPDX identifier prefixes to license families. The longest matching prefix is used.
_FAMILIES = {family: family for family in PERMISSIVENESS} | {
    "0bsd": "bsd",
    "bsl": "boost",
    "cc0": "public-domain",
    "unlicense": "public-domain",
}

# SPDX exceptions that allow linking. Each makes a license at least as permissive as the LGPL.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def get_license_family(identifier: str) -> str:
    """Return the license family of a lowercase SPDX identifier."""
    prefixes = [
        prefix
        for prefix in _FAMILIES
        if f"{identifier.rstrip('+')}-".startswith(f"{prefix}-")
    ]
    return _FAMILIES[max(prefixes, key=len)] if prefixes else UNKNOWN


def parse(text: str) -> list[str]:
    """Parse the expression at the start of a lowercase text into postfix tokens; see :func:`parse_at`."""
    return parse_at(text, 0)[0]


def parse_at(text: str, offset: int) -> tuple[list[str], int]:
    """Parse the expression at ``offset`` in a lowercase text and return its postfix tokens and end offset.

    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end of the line or at the first
    input that cannot continue the expression, such as a comment terminator. Raises ValueError if the expression
    is incomplete or malformed.
    """
    output, operator_stack, depth = [], [], 0
    expects_operand, after_license = True, False
    while match := _TOKEN.match(text, offset):
        token = match[1]
        if expects_operand:
            is_exception = operator_stack[-1:] == ["with"]
            if token in _PRECEDENCE or token == ")" or (token == "(" and is_exception):
                raise ValueError(f"Expected an identifier, not {token!r}")
            if token == "(":
                operator_stack.append(token)
                depth += 1
            else:
                output.append(token)
                expects_operand = False
                after_license = not is_exception
        elif token in _PRECEDENCE:
            if token == "with" and not after_license:
                raise ValueError("WITH must follow a single licence")
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth, after_license = depth - 1, False
        else:
            break
        offset = match.end()
    if expects_operand or depth:
        raise ValueError("The expression is incomplete")
    return output + operator_stack[::-1], offset


def evaluate(
    postfix: list[str], permissiveness: Mapping[str, float] = PERMISSIVENESS
) -> tuple[float, set[str]]:
    """Return the permissiveness score and license families of a parsed expression.

    OR allows either license, so it takes the higher score. AND requires both, so it takes the lower score.
    """
    score_stack, families = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None]):
        if token in ("and", "or"):
            score_stack.append(
                (min if token == "and" else max)(score_stack.pop(), score_stack.pop())
            )
        elif next_token == "with":
            if token.startswith(_LINKING_EXCEPTIONS):
                score_stack.append(max(score_stack.pop(), permissiveness["lgpl"]))
        elif token != "with":
            families.add(get_license_family(token))
            score_stack.append(permissiveness[get_license_family(token)])
    return score_stack.pop(), families
