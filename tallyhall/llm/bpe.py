"""Vectorized byte-level BPE encoding and decoding.

The symbols of all uncached words in a batch slice are stored in one flat array. Each round looks up the rank of every
new adjacent pair by binary search over the sorted pair keys, merges the lowest-ranked pair in each word, and removes
finished words from the working set. No shuffle is needed, and only the vocabulary is broadcast.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tallyhall.llm.arrays import (
    sizes_to_offsets,
    decode_utf8,
    from_binary,
    from_lists,
    offsets_to_segment_ids,
    run_offsets,
    to_binary,
    to_lists,
)
from tallyhall.llm.tasks import map_partitions, map_texts
from tallyhall.llm.token_cache import Encoded, TokenCache

# Byte-level pre-tokenization splits text into pieces. Merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters outside Latin, Cyrillic and common punctuation, whose category may differ between Unicode versions.
_UNSTABLE_UNICODE_PATTERN = regex.compile(r"[^\x00-ͯЀ-ԓ -⁣]")

_NO_MERGE = np.iinfo(np.int32).max
_DECODE_BATCH_SIZE = 256


def _build_byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes use their own code point; the rest are numbered from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


_ALPHABET = _build_byte_alphabet()


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_ALPHABET).encode("latin-1")


class BytePairCodec:
    """Byte-level BPE encoder and decoder, built from a JSON definition in the `tokenizers` library format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._cache = TokenCache(longest_first)

        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self._special
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._size + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [
                vocabulary[chr(code_point)]
                for code_point in sorted(_ALPHABET, key=_ALPHABET.get)
            ]
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        keys = np.array(
            [
                vocabulary[left] * self._size + vocabulary[right]
                for left, right in merges
            ],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._pair_keys = np.append(np.sort(keys), self._size**2)
        self._pair_ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts into a flat array of token ids and per-text offsets."""
        return self._cache.encode(texts, self._encode_words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size).astype(
            np.int32
        )
        data, token_offsets = from_binary(self._spellings.take(lookup_ids))
        return decode_utf8(to_binary(data, token_offsets[offsets]))

    def _encode_words(self, words: list[str]) -> Encoded:
        pieces_per_word = [self._pieces(word) for word in words]
        pieces = list(chain.from_iterable(pieces_per_word))
        special_ids = {
            position: piece
            for position, piece in enumerate(pieces)
            if isinstance(piece, int)
        }
        for position in special_ids:
            pieces[position] = b" "
        data, offsets = from_binary(pa.array(pieces, pa.large_binary()))
        symbols = self._byte_ids[data]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        ids, piece_offsets = self._merge(symbols, offsets)
        return (
            ids,
            piece_offsets[sizes_to_offsets([len(word) for word in pieces_per_word])],
        )

    def _pieces(self, word: str) -> list[str | bytes | int]:
        """Pre-tokenize a word into pieces, replacing special tokens with their ids."""
        if word in self._special:
            return [self._special[word]]
        if self._special_pattern.search(word):
            return [
                piece
                for part in self._special_pattern.split(word)
                for piece in self._pieces(part)
            ]
        if word.isascii() or not _UNSTABLE_UNICODE_PATTERN.search(word):
            return _PRETOKENIZE_PATTERN.findall(word)
        return [
            _token_to_bytes(piece)
            for piece, _ in ByteLevel(add_prefix_space=False).pre_tokenize_str(word)
        ]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> Encoded:
        piece_ids = offsets_to_segment_ids(offsets).astype(np.int32)
        ranks = self._ranks_at(symbols, piece_ids, np.arange(len(symbols)))
        finished = []
        while len(symbols):
            active_offsets = run_offsets(piece_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, active_offsets[:-1]), np.diff(active_offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((symbols[~is_active], piece_ids[~is_active]))
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged_ids[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            piece_ids = piece_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(symbols, piece_ids, stale_positions)
        ids, piece_ids = map(np.concatenate, zip(*finished))
        return ids[np.argsort(piece_ids, kind="stable")], sizes_to_offsets(
            np.bincount(piece_ids, minlength=len(offsets) - 1)
        )

    def _ranks_at(
        self, symbols: np.ndarray, piece_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the symbol at each position and the next symbol in the same piece."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions] * self._size + symbols[next_positions]
        pair_indices = np.searchsorted(self._pair_keys, keys)
        can_merge = (
            (self._pair_keys[pair_indices] == keys)
            & (piece_ids[positions] == piece_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(can_merge, self._pair_ranks[pair_indices], _NO_MERGE)


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decoded: bool = False
) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id``, ``ids`` and, if ``decoded`` is set, the round-tripped text.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text yields no tokens.
    Special tokens in the text are recognized, but none are added. When identical pairs overlap, the left one is merged.
    """
    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return map_texts(docs, _encode_slice, schema, codec, decoded)


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` to ``text`` for each ``doc_id``, keeping special tokens. Nulls and unknown ids are skipped."""
    schema = (
        f"doc_id {encoded_df.schema['doc_id'].dataType.simpleString()}, text string"
    )
    return map_partitions(
        encoded_df.select("doc_id", "ids"), _decode_batches, schema, codec
    )


def _encode_slice(texts: pa.Array, codec: BytePairCodec, decoded: bool) -> Sequence:
    ids, offsets = codec.encode(texts)
    id_lists = to_lists(ids.view(np.int32), offsets)
    return (id_lists, codec.decode(ids, offsets)) if decoded else (id_lists,)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], codec: BytePairCodec
) -> Iterator[Sequence]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            batch_slice = batch.slice(start, _DECODE_BATCH_SIZE)
            yield batch_slice["doc_id"], codec.decode(*from_lists(batch_slice["ids"]))


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that in ``aaa`` only the first two letters merge."""
    offsets = run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[offsets[:-1]], np.diff(offsets))) % 2 == 0
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normalizer, affixes or dropout."
        )
