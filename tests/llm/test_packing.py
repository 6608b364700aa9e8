"""Tests that sequence packing preserves every token, leaves no gaps and wastes little capacity."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from tallyhall.llm import corpus, queries
from tallyhall.llm.packing import (
    DocumentTokenizer,
    assemble_sequences,
    chunk_documents,
    first_fit,
    pack_pieces,
)
from tallyhall.llm.token_cache import read_tokenizer_definition
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS


@pytest.fixture(
    scope="module", params=[corpus.PACKING_TOKENIZER, queries.BYTE_TOKENIZER]
)
def both_tokenizers(request):
    definition = read_tokenizer_definition(request.param)
    return DocumentTokenizer(definition, 2), Tokenizer.from_str(definition)


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_token_ids_match_reference(both_tokenizers, texts):
    tokenizer, reference = both_tokenizers
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, tmp_path):
    rows = [
        (seed, generate_text(seed, 5 + seed**2 % 900)) for seed in range(400)
    ] + make_edge_case_rows()
    packed_rows = collect_sorted_rows(
        queries.packed_pieces(spark, write_corpus(tmp_path, rows))
    )
    reference = Tokenizer.from_str(read_tokenizer_definition(corpus.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert [row[:5] for row in packed_rows] == sort_rows(expected)

    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (*row[5:], row[2]) for row in packed_rows
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert (
        max(seq_lengths.values()) == 4096
        and len(seq_lengths) <= sum(seq_lengths.values()) / 4096 + 2
    )


def test_checksums_are_computed_from_packed_ids(spark, tmp_path, monkeypatch):
    def pack_and_truncate(*args):
        # Simulate corruption by keeping only the last token of each chunk.
        return pack_pieces(*args).withColumn("ids", substring("ids", -4, 4))

    monkeypatch.setattr(queries.packing, "pack_pieces", pack_and_truncate)
    packed_df = queries.packed_pieces(
        spark, write_corpus(tmp_path, [(1, generate_text(1, 20))])
    )
    assert collect_sorted_rows(packed_df, "ids_crc32") == [
        (zlib.crc32(np.array([corpus.EOS_TOKEN_ID], "<u4")),)
    ]


def test_only_short_ids_are_shuffled(spark, tmp_path):
    plan = get_physical_plan(
        queries.packed_pieces(
            spark, write_corpus(tmp_path, [(1, generate_text(1, 20))])
        )
    )
    (udf_inputs,) = re.findall(r"FlatMapGroupsInArrow .* task\((.*?)\)", plan)
    assert plan.count("Exchange ") == 1 and re.findall(r"(\w*ids)#", udf_inputs) == [
        "short_ids"
    ]


@pytest.mark.parametrize("end_id", [2, 65_535, 65_536])
def test_short_ids_are_used_within_uint16_range_and_do_not_affect_output(spark, end_id):
    tokenizer = DocumentTokenizer(
        read_tokenizer_definition(corpus.PACKING_TOKENIZER), end_id
    )
    documents_df = make_documents_df(
        spark,
        [(seed, generate_text(seed, 300)) for seed in range(40)]
        + make_edge_case_rows(),
    )
    wide_df, short_df = (
        chunk_documents(documents_df, tokenizer, short_ids=enabled)
        for enabled in (False, True)
    )
    assert ("short_ids" in short_df.columns) == (end_id < 65_536)
    assert collect_sorted_rows(pack_pieces(short_df, groups=3)) == collect_sorted_rows(
        pack_pieces(wide_df, groups=3)
    )
    assert collect_sorted_rows(
        pack_pieces(short_df.drop("ids"), groups=3)
    ) == collect_sorted_rows(pack_pieces(wide_df.drop("ids"), groups=3))


def test_sequences_concatenate_chunks_and_pad_unless_length_is_power_of_two(spark):
    tokenizer = DocumentTokenizer(
        read_tokenizer_definition(corpus.PACKING_TOKENIZER), 2
    )
    chunks_df = chunk_documents(
        make_documents_df(spark, [(1, "a " * 4), (2, "a " * 3), (3, None)]),
        tokenizer,
        capacity=7,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(
            pack_pieces(chunks_df, groups=1, capacity=7), pad_id=9, capacity=7
        )
    )
    a_id = tokenizer.encode(pa.array(["a"]))[0][0]
    actual = [
        (length, offsets, np.frombuffer(ids, "<u4").tolist())
        for _, length, offsets, ids in sequences
    ]
    assert actual == [
        (6, [0, 5], [a_id, a_id, a_id, a_id, 2, 2, 9]),
        (4, [0], [a_id, a_id, a_id, 2]),
    ]


def test_duplicate_texts_pack_into_balanced_groups_regardless_of_row_order(spark):
    tokenizer = DocumentTokenizer(
        read_tokenizer_definition(corpus.PACKING_TOKENIZER), 2
    )
    rows = [(doc_id, "the same few words") for doc_id in range(600)]
    forward_result, reversed_result = (
        collect_sorted_rows(
            pack_pieces(
                chunk_documents(make_documents_df(spark, input_rows), tokenizer), 4
            ),
            "doc_id",
            "sequence_id",
            "offset",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert all(
        100 < size < 200
        for size in np.unique([row[1] for row in forward_result], return_counts=True)[1]
    )
