"""Find definite and candidate PII spans in a single line. Every pattern runs in time linear in the line length."""

from collections.abc import Callable
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| at | AT | ?@ ?)"
_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)"

# No pattern can match a line that fails this prefilter. Only email and IPv6 addresses can match without a digit.
PREFILTER_PATTERN = rf"[0-9@]|{_AT}[A-Za-z-]+{_DOT}[A-Za-z-]|:[A-Fa-f]{{1,4}}:"


class Span(NamedTuple):
    """A range of text in code points, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a value."""
    return regex.sub("[^0-9]", "", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(value: str) -> int:
    """Return the checksum modulo 97, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: "@" in value,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 8 <= len(extract_digits(value)) <= 15,
    "ssn": lambda value: "000" < value[:3] < "900" and value[:3] != "666",
    "iban": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: not value.isdigit(),
}

# If a match fails at the start of a character run, it also fails inside it, so (*SKIP) skips the rest of the run.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_CANDIDATE_PATTERNS = [
    (kind, regex.compile(rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,5}}",
        ),
        ("ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
        ("ip", r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"),
        (
            "card",
            r"[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        ),
        (
            "phone",
            r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
        ),
        ("phone", r"(?:\+[0-9]{1,3} ?[0-9]|0)[0-9]{0,4}(?:[ ./-][0-9]{2,8}){1,4}"),
        ("ssn", r"[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
        ("secret", r"(?<![_+/-])(?=[A-Za-z_+/-]{0,199}[0-9])[A-Za-z0-9_+/-]{20,200}+"),
        ("secret", r"""(?<=[=:] ?["']?)(?=[^\s"']{0,63}[0-9])[^\s"']{6,64}+"""),
    )
]


def find_base_spans(line: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(line)
        if VALIDATORS[kind](match[0])
    ]


def find_candidate_spans(line: str) -> list[Span]:
    """Return all matches of the loose PII patterns, sorted by start and then longest first. Spans may overlap."""
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line, overlapped=True)
    }
    return sorted(spans, key=lambda span: (span.start, -span.end, span.kind))
