"""End-to-end pipeline tests on known cases, plus empty-table checks for every corpus query.

The toxic words, low-quality text and email address are synthetic.
"""

import inspect
from itertools import pairwise

import pytest

import corpus_pipeline
from tallyhall.llm import corpus, queries
from tallyhall.plans.scratch import stage
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_toxicity import generate_toxic_text

CLEAN = [(seed, generate_text(seed + 100, 200), "xa") for seed in range(300)]
TOXIC_ROWS = [(seed, generate_toxic_text(seed), "xa") for seed in range(1000, 1060)]
LOW_QUALITY_ROWS = [(2000, generate_text(2000, 100).replace(" ", "### "), "xa")]
DUPLICATE_ROWS = [
    (3000, CLEAN[201][1], "xa"),
    (3001, replace_words(CLEAN[201][1], 1, 0), "xa"),
]
PII_ROWS = [(4000, f"{generate_text(4000, 100)} jo@example.com", "xa")]
EDGE_CASE_ROWS = [(*row, None) for row in make_edge_case_rows()]
LABELS = [(row[0], 1, 0) for row in CLEAN[:200]] + [
    (row[0], None, 1) for row in TOXIC_ROWS[:40]
]
LABELS += [(None, 1, 1), (9000, 1, None)]

QUERIES = [
    query for query in vars(queries).values() if inspect.getmodule(query) is queries
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Map each stage name to its input and output DataFrames."""
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN
        + TOXIC_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + PII_ROWS
        + EDGE_CASE_ROWS,
        LABELS,
    )
    docs_df = corpus.read(spark, corpus_dir, "documents")
    stage_results = {}
    for name, transform in corpus_pipeline.STAGES:
        stage_results[name] = docs_df, (
            docs_df := stage(
                transform(spark, with_conflicting_columns(docs_df), corpus_dir)
            )
        )
    return stage_results


def get_dropped_ids(results, stage_name):
    before, after = (collect_sorted_rows(docs_df) for docs_df in results[stage_name])
    for row in after:
        before.remove(row)
    return [row[0] for row in before]


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        input_df.dtypes == output_df.dtypes
        for input_df, output_df in list(results.values())[:-1]
    )


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert get_dropped_ids(results, "toxicity") == [row[0] for row in TOXIC_ROWS]


def test_quality_stage_drops_low_quality_and_blank_documents(results):
    assert get_dropped_ids(results, "quality") == [2000, 9000, 9001, 9002]


def test_deduplication_stage_drops_later_duplicates_and_repeated_rows(results):
    assert get_dropped_ids(results, "near_duplicates") == [3000, 3001, 9008]


def test_blank_texts_are_not_treated_as_duplicates(spark, results):
    blank_df = results["toxicity"][0].filter("doc_id BETWEEN 9000 AND 9002")
    assert collect_sorted_rows(
        corpus_pipeline.drop_near_duplicates(spark, blank_df, "")
    ) == collect_sorted_rows(blank_df)


def test_redaction_stage_changes_only_pii(results):
    before, after = (
        set(collect_sorted_rows(docs_df, "doc_id", "text", "n_chars"))
        for docs_df in results["personal_data"]
    )
    redacted = f"{generate_text(4000, 100)} [EMAIL]"
    assert after - before == {(4000, redacted, len(redacted))} and len(after) == len(
        before
    )


def test_packing_stage_packs_all_remaining_documents(results):
    input_df, chunks_df = results["packing"]
    assert collect_sorted_rows(
        chunks_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(input_df, "doc_id")
    chunks = chunks_df.toArrow().to_pylist()
    assert all(len(chunk["ids"]) == 4 * chunk["length"] for chunk in chunks)
    for previous, current in pairwise(chunks):
        assert current["offset"] == (previous["offset"] + previous["length"]) * (
            current["sequence_id"] == previous["sequence_id"]
        )


def test_failed_run_resumes_after_last_completed_stage(
    warehouse, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(tmp_path, CLEAN[:10])
    started_stages = []

    def make_filter_stage(name, condition):
        def apply_filter(spark, docs_df, sf_dir):
            started_stages.append(name)
            return docs_df.filter(condition)

        return name, apply_filter

    first_stage = make_filter_stage("first", "doc_id < 6")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "raise_error('stopped') IS NULL")],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(warehouse, corpus_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id > 3")],
    )
    assert collect_sorted_rows(
        corpus_pipeline.run_with_checkpoints(warehouse, corpus_dir), "doc_id"
    ) == [(4,), (5,)]
    assert started_stages == ["first", "second", "second"]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
