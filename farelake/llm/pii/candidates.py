"""Candidate generation and feature extraction for PII detection.

The generators favour recall. Their matches may overlap and include false positives such as dates, prices and
checksums, which the classifier is responsible for filtering out.
"""

import ipaddress
import re
from collections.abc import Iterator

from farelake.llm.pii.patterns import KINDS, Span, is_ip, passes_luhn

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_ASSIGNMENT = r"(?:password|passwort|passwd|pwd|secret|token|key)[\"']? ?[=:]"

# Every strict match and candidate contains a case-insensitive match of this pattern, and none spans a line break.
PREFILTER_PATTERN = (
    rf"[0-9@]|[\[({{]at[\])}}]| at [a-z0-9-]+{_DOT}[a-z0-9-]|{_ASSIGNMENT}"
)

_GENERATORS = [
    (kind, re.compile(pattern, re.IGNORECASE | re.ASCII))
    for kind, pattern in [
        (
            "email",
            rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}+{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{1,63}}+){{1,8}}))",
        ),
        (
            "ip",
            r"(?<![\w:])(?=[a-f:]{0,39}[0-9])([0-9a-f]{0,4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4})\b",
        ),
        (
            "iban",
            r"\b((?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?))\b",
        ),
        ("secret", rf"{_ASSIGNMENT} ?[\"']?([^\s\"',;]{{3,}}[^\s\"',;.])"),
        ("secret", r"(?<![\w-])(?=[a-z_-]*+[0-9])(?=[0-9_-]*+[a-z])([\w-]{20,})"),
    ]
]
_NUMBER_RUN = re.compile(r"[+(]?[0-9]++(?:(?:\)[ .-]?| ?\(|[ ./-])[0-9]++)*+")
_NUMBER_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
_NATIONAL_ID = re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}")
_WORD = re.compile(r"[^\W\d_]+")
_MAX_GROUPS = 6
_CONTEXT_CHARS = 32

# Context keywords that precede each PII kind, in English, German, French and Spanish.
CUES = {
    "email": ("email", "mail", "write", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("password", "passwort", "passwd", "pwd", "secret", "token", "key"),
}
# Context keywords that precede or follow a non-PII number.
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ref",
    "total",
    "page",
    "commit",
    "checksum",
)
UNITS = ("eur", "usd", "km", "kg", "bytes", "people", "views")
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "xoxb-", "AIza")


def find_candidate_spans(line: str) -> Iterator[Span]:
    """Yield every candidate PII span in a line."""
    for kind, pattern in _GENERATORS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(line))
    for run in _NUMBER_RUN.finditer(line):
        yield from _find_number_spans(
            line, list(_NUMBER_GROUP.finditer(line, *run.span()))
        )


def describe(line: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: format features followed by context features."""
    value = line[span.start : span.end]
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    group_sizes = [len(group) for group in groups] or [0]
    left_context = line[max(0, span.start - _CONTEXT_CHARS) : span.start]
    right_context = line[span.end : span.end + _CONTEXT_CHARS]
    words_before = _WORD.findall(left_context.lower())[-3:]
    words_after = _WORD.findall(right_context.lower())[:1]
    return [
        *(span.kind == kind for kind in KINDS),
        _is_valid(span.kind, value, digits),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)) / len(value),
        int(digits[:1] or -1),
        len(groups),
        group_sizes[0],
        group_sizes[-1],
        max(group_sizes),
        min(group_sizes),
        group_sizes[-3:] == [3, 3, 4],
        any(len(group) == 4 and "1900" <= group <= "2099" for group in groups),
        *(value.count(separator) for separator in " -./:+"),
        sum(map(value.count, "([{")),
        value.count("(") != value.count(")"),
        value.startswith(KEY_PREFIXES),
        "dot" in value.lower(),
        "@" in value,
        _adjacency_level(left_context[::-1]),
        _adjacency_level(right_context),
        any(word in CUES[span.kind] for word in words_before),
        any(word in NON_PII_CUES for word in words_before),
        any(word in UNITS for word in words_after),
        left_context.rstrip(" \"'").endswith(("=", ":")),
    ]


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN given without spaces. A valid IBAN has remainder 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_number_spans(line: str, groups: list[re.Match]) -> Iterator[Span]:
    """Yield candidates from each window of consecutive digit groups, since adjacent numbers match as one run."""
    for start_idx, first in enumerate(groups):
        n_digits = 0
        for last in groups[start_idx : start_idx + _MAX_GROUPS]:
            n_digits += len(last[1])
            if n_digits > 19:
                break
            value = line[first.start() : last.end()]
            kind_matches = {
                "ip": _DOTTED_QUAD.fullmatch(value),
                "card": n_digits >= 13 and value[0].isdigit(),
                "phone": 7 <= n_digits <= 15,
                "national_id": _NATIONAL_ID.fullmatch(value),
            }
            yield from (
                Span(kind, first.start(), last.end())
                for kind, matched in kind_matches.items()
                if matched
            )


def _is_valid(kind: str, value: str, digits: str) -> bool:
    """Return whether the value passes validation for its kind, or False if the kind has no validator."""
    match kind:
        case "card":
            return passes_luhn(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip" if ":" not in value:
            return is_ip(value)
        case "ip":
            try:
                return not ipaddress.IPv6Address(value).is_loopback
            except ipaddress.AddressValueError:
                return False
        case "national_id":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return False


def _adjacency_level(context: str) -> int:
    """Score how closely a span is joined to ``context``, whose characters are ordered outward from the span.

    The levels are standalone (0), a space away from a number (1), joined by punctuation (2) and directly joined (3).
    """
    first_char = context[:1]
    second_char = context[1:2]
    if first_char.isalnum() or first_char == "+":
        return 3
    if first_char.strip():
        return 2 if second_char.isalnum() and first_char not in "=:" else 0
    return int(second_char.isdigit() or second_char == ")")
