"""Tests for the licence scan, using a brute-force search of every word position as the reference."""

import re
from random import Random

import pytest

from tallyhall.llm.licence_templates import TEMPLATES, fuzzy_template
from tallyhall.llm.licences import build_index, scan_licences
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_base_scan(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]
    positions = range(len(words))
    matches = [
        (pos, label)
        for terms, label in phrases
        for pos in positions
        if words[pos : pos + len(terms)] == terms
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def run_licence_scan(spark, rows):
    documents_df = make_documents_df(spark, rows)
    return scan_licences(documents_df, build_index(documents_df))


@pytest.mark.parametrize("plans", ["spark", "as_if_large"])
def test_base_scan_matches_brute_force_on_shuffled_phrases_and_edge_cases(
    spark, request, plans
):
    request.getfixturevalue(plans)
    rng = Random(0)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC-BY-NC",
        "MİT",
        "licenseé",
        "Version_2.0",
        "under the",
    ]
    rows = [
        (doc_id, rng.choice(" \n,").join(rng.choices(fragments, k=doc_id % 12)))
        for doc_id in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        (301, "cc by nc " * 300),
        (302, f"{generate_text(0, 50_000)} under the MIT license"),
    ]
    actual = collect_sorted_rows(run_licence_scan(spark, rows))
    assert [row[:6] for row in actual] == sort_rows(
        (doc_id, *brute_force_base_scan(text)) for doc_id, text in set(rows)
    )
    assert all((row[6], row[7]) == (row[5], float(bool(row[5]))) for row in actual)


def test_detects_templates_individually_and_combined(spark):
    texts = [
        f"{generate_text(0, 20)}\n{template.text}\n{generate_text(1, 20)}"
        for template in TEMPLATES
    ]
    actual = collect_sorted_rows(
        run_licence_scan(spark, enumerate([*texts, " ".join(texts)])),
        "doc_id",
        "labels",
        "score",
    )
    all_labels = ",".join(sorted({template.label for template in TEMPLATES}))
    assert [row[1:] for row in actual] == [
        *((template.label, 1.0) for template in TEMPLATES),
        (all_labels, 1.0),
    ]


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_word_order(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this library",
        "Permission is hereby refused, free of charge, to any person obtaining a copy of this software",
        "Reserved rights, all",
    ]
    fuzzy_match, *unmatched = collect_sorted_rows(
        run_licence_scan(spark, enumerate(texts)), "doc_id", "labels", "score"
    )
    assert fuzzy_match[1] == "mit" and 0.6 < fuzzy_match[2] < 1
    assert unmatched == [(1, "", 0.0), (2, "", 0.0)]


def test_template_is_indexed_by_rarest_words_in_corpus(spark):
    documents_df = make_documents_df(spark, [(1, "a b c"), (2, "a c"), (3, "c")])
    index = build_index(documents_df, [fuzzy_template("own", "a b c d e f a c", "d e")])
    assert collect_sorted_rows(index.postings, "word", "offset") == [
        ("b", 1),
        ("d", 3),
        ("e", 4),
        ("f", 5),
    ]


def test_plan_has_no_python_operators_or_cross_joins(spark):
    plan = get_physical_plan(run_licence_scan(spark, [(1, "text")]))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
