"""Synthetic annotated lines for training a detector when no labelled data is available. All values are random."""

import string
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhall.llm.pii.candidates import (
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from tallyhall.llm.pii.features import CONTEXT_KEYWORDS
from tallyhall.llm.tasks import map_partitions
from tallyhall.plans.scratch import stage

SPAN_ARRAY_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# Format placeholders: # is a digit, N a nonzero digit, O a decimal octet, H a hexadecimal digit, X a letter or digit,
# U an uppercase letter and W a word.
_PII_FORMATS = {
    "email": (
        *(
            "W.W@W.W",
            "W##@W.W.W",
            "W [at] W [dot] W",
            "W(at)W(dot)W",
            "W.W at W dot W",
            "W## @ W.W",
        ),
        *("W(at)W.W", "W.W [at] W.W"),
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "2001:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH",
        "fe80::HHHH:HHHH:HHHH",
    ),
    "card": (
        "################",
        "N### #### #### ####",
        "N###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "(N##) ###-####",
        "N##-###-####",
        "N##.###.####",
        "+N# N## ### ####",
        "0N## ######",
    ),
    "ssn": ("1##-##-####", "4##-##-####", "5## ## ####"),
    "iban": ("UU00 #### #### #### #### ##", "UU00UUUU##############"),
    "secret": ("W_" + "X" * 32, "X" * 24, "X" * 40, "UUUU#UUUUU#UU#UUUUUU"),
}

# Formats that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "phone": ("N#########", "0N ## ## ## ##"),
    "secret": ("H" * 32, "H" * 40, "H" * 64, "W##!", "XXXX#XXXXX"),
}

# Hard negatives, keyed by context keyword category. Those under None need no keyword.
_NON_PII_FORMATS = {
    "code": (
        "################",
        "####-####-####-####",
        "N##-###-####",
        "N##-##-####",
        "N#########",
        "UUU-#####",
    ),
    "release": ("N.#.#.#", "N.##.#.O", "N.#.##-W"),
    "digest": ("H" * 32, "H" * 40, "H" * 64, "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH"),
    None: (
        *(
            "0N.0N.20##",
            "0N/1#/19##",
            "20##-0N-1#",
            "1#:##:##",
            "19## 19## 20## 20##",
            "0.####",
            "0N-##",
            "N#########",
        ),
        *(
            "1############",
            "978##########",
            "N.################",
            "N##.9##.N##.###",
            "1.3.6.1.#.#.O",
            "W/W/W/20##/W",
        ),
        *(
            "W_W_W_W_v#",
            "W-W-W-W-20##",
            "H" * 40,
            "UU############",
            "W at W.W #",
            "N##,###.##",
            "N###px",
            "W#.W",
        ),
        *("W at W.W", "W at W.W.W"),
    ),
}
_FILLERS = ("", "W ", "W W ", "W W, ", "W. W ", "W N# ")
_MENTION_TEMPLATES = (
    "{cue} {value}",
    "{cue}: {value}",
    "{cue} is {value}",
    '{cue} = "{value}"',
    "{cue}={value}",
)
_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[1:],
    "H": string.hexdigits[:16],
    "X": string.ascii_letters + string.digits,
    "U": string.ascii_uppercase,
    "O": [str(byte) for byte in range(256)],
}


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 12_000
) -> DataFrame:
    """Generate rows of ``text`` and its PII ``spans``. Half of the values are hard negatives.

    The result is materialized, since generating and consuming it in one task would need two Python workers.
    """
    seeds = spark.range(0, num_lines, 1, 1 + num_lines // 4000)
    return stage(
        map_partitions(seeds, _generate_lines, f"text string, spans {SPAN_ARRAY_TYPE}")
    )


def _generate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        yield [
            list(column)
            for column in zip(
                *(_generate_line(Random(seed)) for seed in batch["id"].to_pylist())
            )
        ]


def _generate_line(rng: Random) -> tuple[str, list[Span]]:
    """Generate a line with one value, or occasionally two in a row, surrounded by random words."""
    text = _fill_format(rng.choice(_FILLERS), rng)
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        phrase, value, kind = _generate_mention(rng)
        start = len(text) + phrase.index(value)
        spans += [Span(kind, start, start + len(value))] if kind else []
        text += phrase + rng.choice([" ", " ", ". ", ", "])
    return (text + _fill_format(rng.choice(_FILLERS), rng)).rstrip(), spans


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Return a random phrase, the value it contains, and its PII kind (None for non-PII)."""
    formats = rng.choices(
        [_PII_FORMATS, _CONTEXT_DEPENDENT_FORMATS, _NON_PII_FORMATS], [4, 1, 5]
    )[0]
    kind = rng.choices(list(formats), [len(choices) for choices in formats.values()])[0]
    value = _fill_format(rng.choice(formats[kind]), rng)
    if formats is _PII_FORMATS and rng.random() < 0.7:
        value = _with_check_digits(kind, value)
    if kind and (formats is not _PII_FORMATS or rng.random() < 0.5):
        keyword = rng.choice(CONTEXT_KEYWORDS[kind])
        template = rng.choice(_MENTION_TEMPLATES)
    else:
        keyword = _fill_format("W", rng)
        template = rng.choice(("{value}",) * 10 + _MENTION_TEMPLATES)
    return (
        template.format(cue=keyword, value=value),
        value,
        None if formats is _NON_PII_FORMATS else kind,
    )


def _fill_format(fmt: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, fmt))


def _with_check_digits(kind: str, value: str) -> str:
    """Set valid check digits on a card number or IBAN. Other kinds are returned unchanged.

    Only some examples are corrected, since a mistyped number is still PII.
    """
    if kind == "card":
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    return (
        f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if kind == "iban"
        else value
    )
