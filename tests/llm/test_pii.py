"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhall.llm import corpus, queries
from tallyhall.llm.arrays import sigmoid
from tallyhall.llm.pii.boosting import BoostedTrees, fit_platt_scaling
from tallyhall.llm.pii.candidates import (
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from tallyhall.llm.pii.detection import redact
from tallyhall.llm.pii.examples import generate_synthetic_examples
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    write_corpus,
)

FRAGMENTS = [
    *"@.+- ()\n1a0é😀",
    "25",
    "256",
    "007",
    "4111 1111 1111 1111",
    "1.2.3.4",
    "x.org",
    "+49 30 ",
    "555",
]
WORDS = ["jane", "org", "é", "-", "beef", "CAFE", "a", "DE", "x" * 24]
OBFUSCATED_SEPARATORS = [
    form.format(word)
    for form in (" {} ", "({})", " [{}] ")
    for word in ("at", "AT", "dot", "DOT")
]
JOINED_WORDS = [
    word + separator
    for word in WORDS
    for separator in (*" .:=", "::", *OBFUSCATED_SEPARATORS)
]


@pytest.fixture(scope="module")
def detector(spark):
    return corpus.build_pii_detector(spark)


def plain_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
        )
        return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = [
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@settings(max_examples=600, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_base_spans_match_reference_regexes_and_are_always_included(detector, texts):
    base_spans, all_spans = detector.find(pa.array(texts))
    assert base_spans == list(map(plain_base_spans, texts))
    assert all(set(base) <= set(spans) for base, spans in zip(base_spans, all_spans))


@settings(max_examples=2000, deadline=None)
@given(line=st.lists(st.sampled_from(JOINED_WORDS), max_size=6).map("".join))
@example(line="jane(at)example.com")
@example(line="jane AT example.org")
@example(line="dead:beef::cafe")
def test_prefilter_has_no_false_negatives(line):
    assert pc.match_substring_regex(
        line, PREFILTER_PATTERN
    ).as_py() or not find_candidate_spans(line) + find_base_spans(line)


def test_redacts_email_with_bracketed_at_and_literal_dot(spark, detector):
    expected_redactions = {
        "jane(at)example.com": "[EMAIL]",
        "jane [at] example.org": "[EMAIL]",
        "Write to jane.doe[AT]mail.example.org today": "Write to [EMAIL] today",
        "Ask jane (at) example.com about it": "Ask [EMAIL] about it",
    }
    non_pii_texts = [
        "The manual is hosted at example.org",
        "We met at noon.Then we left",
    ]
    actual = collect_sorted_rows(
        redact(
            make_documents_df(spark, enumerate([*expected_redactions, *non_pii_texts])),
            detector,
        )
    )
    assert [text for _, text in actual] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_redacts_candidate_spans_based_on_context(spark, detector):
    expected_redactions = {
        "😀 mail jo@example.com\nfrom 10.0.0.1": "😀 mail [EMAIL]\nfrom [IP]",
        "Write to jane [at] example [dot] org today": "Write to [EMAIL] today",
        "Please call (415) 555-0134.": "Please call [PHONE].",
        "She paid with 4111 1111 1111 1112 yesterday": "She paid with [CARD] yesterday",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "My SSN is 123-45-6789": "My SSN is [SSN]",
        "IBAN: DE89 3704 0044 0532 0130 00": "IBAN: [IBAN]",
        "+1 (555) 555-0100 192.168.10.204 both": "[PHONE] [IP] both",
        "1.2.3.4@example.com overlaps": "[EMAIL] overlaps",
    }
    non_pii_texts = [
        "See commit 0123456789abcdef0123456789abcdef01234567 for it",
        "Your order 4111111111111112 has shipped",
        "Apache License, Version 2.0, of 01.02.2004 at 10:15:30",
        "It cost 1,234.50 in 1999 and 2000, see page 12",
    ]
    texts = [*expected_redactions, *non_pii_texts]
    actual = collect_sorted_rows(
        redact(make_documents_df(spark, enumerate(texts)), detector)
    )
    assert [text for _, text in actual] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_precision_and_recall_on_unseen_synthetic_examples(spark, detector):
    unseen = (
        generate_synthetic_examples(spark, 15_000)
        .subtract(generate_synthetic_examples(spark))
        .toArrow()
        .combine_chunks()
    )
    base_spans, all_spans = detector.find(unseen["text"].chunk(0))
    expected = {
        (row, *span.values())
        for row, spans in enumerate(unseen["spans"].to_pylist())
        for span in spans
    }
    baseline, predicted = (
        {(row, *span) for row, spans in enumerate(spans_by_row) for span in spans}
        for spans_by_row in (base_spans, all_spans)
    )
    assert (
        len(predicted & expected) > 0.95 * len(expected) > 2 * len(baseline & expected)
    )
    assert len((predicted - baseline) & expected) > 0.95 * len(predicted - baseline)


def test_span_counts_and_hashes_match_reference_on_edge_cases(spark, tmp_path):
    def summarize_spans(text):
        spans = plain_base_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    rows = [
        *make_edge_case_rows(),
        (
            1,
            "é " * 100_000
            + "+44 20 7946 0000 or 9.9.9.9,\nb@c.de 4111111111111111 a@b.cd",
        ),
    ]
    actual = collect_sorted_rows(
        queries.personal_data(spark, write_corpus(tmp_path, rows))
    )
    assert actual == sort_rows(
        (doc_id, *summarize_spans(text)) for doc_id, text in rows
    )


def test_texts_without_pii_are_unchanged(spark, detector):
    assert collect_sorted_rows(
        redact(make_documents_df(spark, make_edge_case_rows()), detector)
    ) == sort_rows(make_edge_case_rows())


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "a-", "+1 ", "1:", "= ", "(", "a dot "]
)
def test_detection_runs_in_linear_time_on_adversarial_input(detector, unit):
    start = time.process_time()
    detector.find(pa.array([f"+1{unit * 50_000} @"]))
    assert time.process_time() - start < 10


def test_boosted_trees_learn_feature_interaction_and_calibrate_on_held_out_rows():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 4))
    true_probs = np.where((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2), 0.9, 0.1)
    labels = rng.random(6000) < true_probs
    margins = BoostedTrees.fit(
        features[:4000], labels[:4000], trees=15, depth=3
    ).margins(features[4000:])
    slope, intercept = fit_platt_scaling(margins, labels[4000:])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - true_probs[4000:]).mean() < 0.07
    )
