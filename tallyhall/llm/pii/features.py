"""Feature extraction for PII candidates, based on their format and the surrounding characters and words."""

import string

import numpy as np
import regex

from tallyhall.llm.pii.candidates import (
    VALIDATORS,
    KINDS,
    Span,
    extract_digits,
    luhn_remainder,
)

CONTEXT_CHARACTERS = 30

# Keywords that typically precede each kind of PII or non-PII identifier.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "address", "host", "client", "login"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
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
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "passwd", "bearer", "auth"),
    "code": (
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "isbn",
        "item",
        "ticket",
        "id",
        "timestamp",
        "total",
    ),
    "release": ("version", "release", "build", "section", "firmware"),
    "digest": ("commit", "sha", "md", "checksum", "hash", "uuid"),
}

_WORD = regex.compile(r"\p{L}+")
_NUMBER_CONTINUATION = regex.compile(r"[.:/,-][0-9]")
_ADJACENT_NUMBER = regex.compile(r"\W{1,2}[0-9]")
_DATE_OR_YEARS = regex.compile(
    r"[0-9]{2}[./-][0-9]{2}[./-][0-9]{2,4}|(?:(?:19|20)[0-9]{2}[ -]?)+"
)
_EMAIL_OBFUSCATION = regex.compile(r"dot|[\[(]at[\])]")
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
    *" .-:/_+(",
)

FEATURE_COUNT = len(KINDS) + len(_CHARACTER_CLASSES) + len(CONTEXT_KEYWORDS) + 15


def extract_features(line: str, spans: list[Span]) -> np.ndarray:
    """Return one feature row per candidate span in a line. ``spans`` must be sorted by start."""
    rows, max_end = [], 0
    for kind, start, end in spans:
        before = line[max(0, start - CONTEXT_CHARACTERS) : start]
        after = line[end : end + 3]
        rows.append(
            [
                *_format_features(kind, line[start:end]),
                *_context_features(kind, before, after),
                end <= max_end,
            ]
        )
        max_end = max(max_end, end)
    return np.array(rows, np.float32).reshape(-1, FEATURE_COUNT)


def _format_features(kind: str, value: str) -> list[float]:
    digits = extract_digits(value)
    return [
        *(kind == other for other in KINDS),
        *(sum(map(value.count, chars)) / len(value) for chars in _CHARACTER_CLASSES),
        len(value),
        len(digits),
        len(set(value)),
        VALIDATORS[kind](value),
        luhn_remainder(digits) == 0,
        bool(_EMAIL_OBFUSCATION.search(value.lower())),
        bool(_DATE_OR_YEARS.fullmatch(value)),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words = set(_WORD.findall(before.lower())[-3:])
    return [
        *(
            not words.isdisjoint(keywords)
            for keywords in (*CONTEXT_KEYWORDS.values(), CONTEXT_KEYWORDS[kind])
        ),
        *(
            bool(pattern.match(side))
            for pattern in (_NUMBER_CONTINUATION, _ADJACENT_NUMBER)
            for side in (before[::-1], after)
        ),
        before.endswith(('"', "'")),
        before.rstrip("\"' ").endswith(("=", ":")),
    ]
