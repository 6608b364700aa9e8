"""Tests for byte-level BPE, using the `tokenizers` library as the reference."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhall.llm import corpus, queries, token_cache
from tallyhall.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tallyhall.llm.token_cache import read_tokenizer_definition
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)

FRAGMENTS = [
    *" \n\t\r\v\f\x01\x1c\x85\xa0 　́'<!.a1Σİ",
    "  ",
    "'s",
    "'LL",
    "the",
    "aaa",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_tokenizer_definition(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer_definition(queries.BYTE_TOKENIZER))


def encode_to_lists(codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None)
@given(texts=EDGE_CASE_TEXTS)
def test_token_ids_match_reference(codec, library, texts):
    assert encode_to_lists(codec, texts) == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_tokenization_matches_reference_for_common_unicode_scripts(codec, library):
    texts = [
        f"a{char}'s{char}1{char}! {char}  {char}x" for char in map(chr, range(0x3100))
    ]
    assert encode_to_lists(codec, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_does_not_affect_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(token_cache, "CACHE_BYTES", 500)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert encode_to_lists(codec, [text]) == [library.encode(text).ids]


def test_round_trip_digests_match_reference_on_edge_cases(spark, library, tmp_path):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(value.encode()).hexdigest() for value in hash_inputs)

    actual = collect_sorted_rows(
        queries.bpe_round_trip(spark, write_corpus(tmp_path, make_edge_case_rows()))
    )
    assert actual == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in make_edge_case_rows()
    )


def test_encoded_documents_decode_to_original_text(spark, codec):
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, make_edge_case_rows()), codec), codec
    )
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_decode_skips_unknown_ids_and_replaces_incomplete_utf8(spark, codec, library):
    partial_ids = library.encode("😀").ids[:1]
    df = spark.createDataFrame(
        [(1, None), (2, [64, None, 99_999, -1, 65]), (3, partial_ids)],
        "doc_id long, ids array<int>",
    )
    assert collect_sorted_rows(decode_documents(df, codec)) == [
        (1, ""),
        (2, "ab"),
        (3, library.decode(partial_ids)),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_tokenizer_definition(corpus.PACKING_TOKENIZER))
