"""Generate labelled training lines for use when no annotated data is available.

All values are synthetic: random PII in common formats, and hard negatives that resemble it.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from farelake.llm.pii.candidates import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    UNITS,
    iban_remainder,
)
from farelake.llm.pii.patterns import KINDS, Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Each placeholder in a format is replaced with a random character from its alphabet.
_PLACEHOLDERS = {
    "#": digits,
    "§": "23456789",
    "%": "0123456789abcdef",
    "^": ascii_uppercase + digits,
}

_PHONE_FORMATS = (
    "(§##) §##-####",
    "§##-§##-####",
    "§##.§##.####",
    "+1 (§##) §##-####",
    "+1 §## §## ####",
    "+1-§##-§##-####",
    "+4# §# #### ####",
    "+49 §## #######",
    "+33 § ## ## ## ##",
    "+34 §## ### ###",
    "+§##########",
    "0§ ## ## ## ##",
    "0§# #### ####",
    "0§## #######",
    "0§#/########",
)
_CARD_FORMATS = (
    "4##############",
    "5##############",
    "4### #### #### ###",
    "5###-####-####-###",
    "6011 #### #### ###",
    "37## ###### ####",
    "34############",
    "4###########",
)
_IPV6_FORMATS = (
    "2001:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
    "2a0%:%%%%::%%%:%%%%",
    "fe80::%%%%:%%%%:%%%%:%%%%",
    "2001:%%%::%",
)
_IBAN_FORMATS = (
    "DE" + "#" * 18,
    "FR" + "#" * 23,
    "ES" + "#" * 20,
    "GBBANK" + "#" * 14,
    "NLBANK" + "#" * 10,
)
# Formats that only count as PII when preceded by a context keyword.
_CUE_DEPENDENT_FORMATS = {
    "phone": ("§##§######", "§## §## ####", "§##-####", "§## ### ###"),
    "national_id": ("4##§#§###", "5## §# §###"),
    "secret": (
        "%" * 18,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "^" * 24,
        "%^%^%^#!",
        "^%%^%%^%%^##",
    ),
}
_HARD_NEGATIVE_FORMATS = (
    "20##-0§-1#",
    "1#.0§.19##",
    "0§/1#/20##",
    "20##-0§-1# 1#:3#:4#",
    "1#:2#:5#",
    "19##-20##",
    "(19##) ###-###",
    "§ ### ###",
    "§## ### ###",
    "§.###.###",
    "§#.###.###.###",
    "§######.##",
    "#.########",
    "§#.######",
    "§######",
    "§########",
    "16########",
    "17###########",
    "§###############",
    "978-#-###-#####-#",
    "978##########",
    "§#### §#### §####",
    "§ §# §# § §## §#",
    "19## 19## 20## 20##",
    "§####-####",
    "§.#.####.###",
    "§.#",
    "§#",
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
    "AB##########",
    "XY##############",
    "annual-report-20##-final-draft",
    "IMG_20######_######_small",
    "password: required",
    "token = None",
    "key: value",
    "password: ********",
    "available at example.org",
    "look at this.Then",
    "std::abc1",
)


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield lines of random words containing one or two generated values, along with their PII spans."""
    rng = Random(seed)
    for _ in range(count):
        line, spans = _random_filler(rng), []
        for _ in range(rng.choice([1, 1, 2])):
            kind = (
                rng.choice([*KINDS, "phone", "card"]) if rng.random() < 0.55 else None
            )
            prefix, value, suffix = (
                _random_pii(rng, kind) if kind else _random_non_pii(rng)
            )
            line += prefix
            if kind:
                spans.append(Span(kind, len(line), len(line) + len(value)))
            line += (
                value
                + suffix
                + rng.choice([" ", " ", " ", ", ", ". "])
                + _random_filler(rng)
            )
        yield line.rstrip(), spans


def _random_pii(rng: Random, kind: str) -> tuple[str, str, str]:
    """Return ``(prefix, value, suffix)`` for a random PII value of the given kind."""
    if rng.random() < 0.5:
        return "", _VALUE_GENERATORS[kind](rng), ""
    value = (
        _fill_format(rng, _CUE_DEPENDENT_FORMATS[kind])
        if kind in _CUE_DEPENDENT_FORMATS and rng.random() < 0.6
        else _VALUE_GENERATORS[kind](rng)
    )
    cue = rng.choice([str.lower, str.title, str.upper])(rng.choice(CUES[kind]))
    if kind == "secret":
        quote = rng.choice(["", "", '"', "'"])
        return (
            cue + rng.choice(["=", " = ", ": "]) + quote,
            rng.choice([value] * 3 + [_random_word(rng) + value[-3:]]),
            quote,
        )
    return cue + rng.choice([" ", ": ", " is ", " number "]), value, ""


def _random_non_pii(rng: Random) -> tuple[str, str, str]:
    prefix = (
        rng.choice(NON_PII_CUES) + rng.choice([" ", ": ", " number "])
        if rng.random() < 0.3
        else ""
    )
    value = _fill_format(
        rng,
        (
            ["§##-§##-####", "4##-§#-§###"]
            if prefix and rng.random() < 0.1
            else _HARD_NEGATIVE_FORMATS
        ),
    )
    return prefix, value, f" {rng.choice(UNITS)}" if rng.random() < 0.15 else ""


def _fill_format(rng: Random, formats: tuple[str, ...] | list[str]) -> str:
    return "".join(
        rng.choice(_PLACEHOLDERS.get(character, character))
        for character in rng.choice(formats)
    )


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: Random) -> str:
    return "".join(f"{_random_word(rng)} " for _ in range(rng.choice([0, 0, 1, 3, 4])))


def _random_email(rng: Random) -> str:
    at, dot = rng.choice(
        [
            ("@", "."),
            (" @ ", "."),
            ("(at)", "."),
            (" [at] ", " [dot] "),
            (" at ", " dot "),
        ]
    )
    local_part = _random_word(rng) + rng.choice(
        ["", f".{_random_word(rng)}", str(rng.randrange(100))]
    )
    return (
        local_part
        + at
        + dot.join(
            [
                *(_random_word(rng) for _ in range(rng.randint(1, 2))),
                rng.choice(["com", "org", "de"]),
            ]
        )
    )


def _random_ip(rng: Random) -> str:
    return (
        _fill_format(rng, _IPV6_FORMATS)
        if rng.random() < 0.5
        else ".".join(str(rng.randrange(1, 256)) for _ in range(4))
    )


def _random_card(rng: Random) -> str:
    payload = _fill_format(rng, _CARD_FORMATS)
    return next(
        payload + digit
        for digit in digits
        if passes_luhn(extract_digits(payload) + digit)
    )


def _random_iban(rng: Random) -> str:
    payload = _fill_format(rng, _IBAN_FORMATS)
    iban = f"{payload[:2]}{98 - iban_remainder(f'{payload[:2]}00{payload[2:]}'):02d}{payload[2:]}"
    return rng.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


def _random_access_key(rng: Random) -> str:
    alphabet = rng.choice([ascii_uppercase, ascii_letters]) + digits
    return (
        rng.choice(KEY_PREFIXES)
        + "".join(rng.choices(alphabet, k=rng.choice([15, 19, 35])))
        + rng.choice(digits)
    )


_VALUE_GENERATORS: dict[str, Callable[[Random], str]] = {
    "email": _random_email,
    "ip": _random_ip,
    "card": _random_card,
    "phone": lambda rng: _fill_format(rng, _PHONE_FORMATS),
    "national_id": lambda rng: _fill_format(
        rng, ["0§#-§#-§###", "2##-§#-§###", "5##-0§-§###", "7##-§#-###§"]
    ),
    "iban": _random_iban,
    "secret": _random_access_key,
}
