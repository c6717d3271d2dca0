"""Regex patterns for fixed-format PII, and validators that reject false positives."""

import re
from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII entity's kind and its offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return the ASCII digits in ``text``."""
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Return whether ``text`` has 12 to 19 digits that pass the Luhn check."""
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def is_ipv4(text: str) -> bool:
    """Return whether ``text`` is a dotted-decimal IPv4 address. Leading zeros are allowed."""
    match = re.fullmatch(r"\.".join([r"0*([0-9]{1,3})"] * 4), text)
    return match is not None and all(int(octet) <= 255 for octet in match.groups())


# The pattern and validator for each PII kind. If a match fails from the start of a character run, it also fails from
# any later position in that run, so (*SKIP) keeps the search linear without changing the results.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), is_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches. Matches that fail validation are dropped, not retried."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, validator) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if validator(match[0])
    ]
