"""Strict patterns for email addresses, IP addresses, card numbers and international phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped and not retried.
The patterns avoid backtracking into character runs, so matching takes linear time on any input.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# Spans are sorted in this order. The first four kinds have a strict pattern.
KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
STRICT_KINDS = KINDS[:4]

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Return all strict matches, ordered by kind and then start. Matches of different kinds may overlap."""
    rules = (
        ("ip", _IP, is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    numeric_spans = [
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return [*_find_email_spans(text), *numeric_spans]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a value."""
    return _NON_DIGITS.sub("", value)


def passes_luhn(number: str) -> bool:
    """Return whether a digit string ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def is_ip(value: str) -> bool:
    """Return whether every dot-separated octet is at most 255, ignoring leading zeros."""
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    return 16 <= len(number := extract_digits(value)) <= 19 and passes_luhn(number)


def _is_phone(value: str) -> bool:
    return 8 <= len(extract_digits(value)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for its local part without overlapping the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()
