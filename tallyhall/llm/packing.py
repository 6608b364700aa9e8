"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are chunked only if they exceed the sequence length. Chunks are hash-partitioned into groups of bounded
size, and each group is packed independently: longest chunk first, into the first sequence with enough space, found
in logarithmic time with a tournament tree. Grouping is the only shuffle, and no source or text can skew a group.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyhall.llm.arrays import (
    sizes_to_offsets,
    decode_utf8,
    from_lists,
    concat_ranges,
    to_binary,
    to_lists,
)
from tallyhall.llm.tasks import per_group, map_partitions, slice_batches
from tallyhall.llm.token_cache import ID_TYPE, Encoded, TokenCache

CAPACITY = 4096
DOCUMENTS_PER_GROUP = 20_000

# Approximate limit on text size per group, applied when token ids are shuffled with their chunks.
TEXT_BYTES_PER_GROUP = 16 << 20

# A tokenizer that encodes these identically is whitespace-insensitive, so it can be run word by word.
_SPACINGS = ("one, two three", " one,\ntwo \t three ")

_MARK = "\x01"
_WORDS_PER_TEXT = 256


class DocumentTokenizer:
    """Wraps a `tokenizers` tokenizer loaded from its JSON definition and appends ``end_id`` to each document."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._mark_ids = end_id, self._ids(_MARK)
        self._cache = TokenCache(
            [
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
        )
        per_word_ids = [
            token_id for word in _SPACINGS[0].split() for token_id in self._ids(word)
        ]
        self._ignores_spacing = all(
            self._ids(text) == per_word_ids for text in _SPACINGS
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._ignores_spacing:
            ids, offsets = self._cache.encode(texts, self._encode_words)
        else:
            ids, offsets = self._encode_each(decode_utf8(texts).to_pylist())
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def has_short_ids(self) -> bool:
        """Return whether every possible token id fits in 16 bits."""
        return (
            max([self._end_id, *self._tokenizer.get_vocab().values()])
            <= np.iinfo(np.uint16).max
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode words joined by a separator, since the library is much faster on continuous text without offsets."""
        groups = (
            words[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(words), _WORDS_PER_TEXT)
        )
        texts = [f" {_MARK} ".join([*group, ""]) for group in groups]
        # One text per call keeps the task on one core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        separator_indices = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(words))
        )

    def _encode_each(self, texts: list[str]) -> Encoded:
        id_lists = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
            [len(ids) for ids in id_lists]
        )


def chunk_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = CAPACITY,
    short_ids: bool = False,
) -> DataFrame:
    """Split each document into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``ids`` holds little-endian unsigned 32-bit integers.
    A null or empty text yields only the end token. Every row is a document, including duplicates and null ids.

    If the vocabulary fits in 16 bits, ``short_ids`` adds a column of that name with the same ids as ``smallint``,
    wrapping around at 32,768. `pack_pieces` shuffles it instead of ``ids``, so enable it only if ``ids`` is not
    modified in between.
    """
    short_ids = short_ids and tokenizer.has_short_ids()
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    if short_ids:
        schema += ", short_ids array<smallint>"
    return map_partitions(
        documents.select("doc_id", "text"),
        _chunk_batches,
        schema,
        tokenizer,
        capacity,
        short_ids,
    )


def estimate_num_groups(documents: DataFrame, with_ids: bool) -> int:
    """Estimate the number of packing groups. Each group leaves about one sequence partially filled."""
    text_bytes = (
        (documents.agg(F.sum(octet_length("text"))).first()[0] or 0) if with_ids else 0
    )
    return max(
        1,
        ceil(documents.count() / DOCUMENTS_PER_GROUP),
        ceil(text_bytes / TEXT_BYTES_PER_GROUP),
    )


def pack_pieces(
    chunks: DataFrame, groups: int, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Ties in length are broken by ``doc_id`` and ``start``, so the result is independent of row order. All other
    columns are shuffled too: drop or hash ``ids`` first if only the layout is needed. The chunks of a sequence are
    output contiguously and in order. Empty input yields no rows.

    If `chunk_documents` added ``short_ids``, the ids are shuffled only in that form and converted back to ``ids``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunk_schema = chunks.drop("short_ids").schema
    use_short_ids = {"ids", "short_ids"} <= set(chunks.columns)

    def pack_group(group: pa.Table) -> Sequence:
        ordered = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(ordered["length"].to_numpy().tolist(), capacity)
        order = np.argsort(bins, kind="stable")
        sequence_ids = group["sequence_id"][0].as_py() + bins[order]
        ordered = ordered.take(order)
        if use_short_ids:
            ordered = ordered.append_column("ids", _widen_ids(ordered["short_ids"]))
        return *ordered.select(chunk_schema.names).columns, sequence_ids, offsets[order]

    chunk = (
        expr("struct(* EXCEPT (short_ids))")
        if "short_ids" in chunks.columns
        else struct("*")
    )
    base_sequence_id = shiftleft(pmod(xxhash64(chunk, lit(seed)), lit(groups)), 32)
    schema = f"{chunk_schema.toDDL()}, sequence_id bigint, offset bigint"
    keyed_chunks = chunks.withColumn("sequence_id", base_sequence_id).drop(
        "ids" if use_short_ids else "short_ids"
    )
    return per_group(
        keyed_chunks, ["sequence_id"], pack_group, schema, shiftright("sequence_id", 32)
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with its ``length``, chunk start ``offsets`` and concatenated ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padding = np.array(pad_id, ID_TYPE).tobytes()
    padded = when(bit_count("length") == 1, ids).otherwise(
        rpad(ids, len(padding) * capacity, lit(padding))
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length, in order, to the first bin with enough space, and return the bin indices and offsets.

    The leaves of the tournament tree are the bins, and each node holds the maximum free space in its subtree.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"A piece of {max(lengths)} tokens does not fit a sequence of {capacity}."
        )
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: DocumentTokenizer,
    capacity: int,
    short_ids: bool,
) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        ids, doc_bounds = tokenizer.encode(batch["text"])
        sizes = np.diff(doc_bounds)
        chunk_counts = -(-sizes // capacity)
        row = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = capacity * concat_ranges(0, chunk_counts)
        chunk_bounds = np.append(doc_bounds[row] + starts, len(ids))
        columns = [
            batch["doc_id"].take(row),
            starts,
            np.diff(chunk_bounds),
            sizes[row],
            to_binary(ids, chunk_bounds),
        ]
        if short_ids:
            columns.append(to_lists(ids.astype(np.int16), chunk_bounds))
        yield columns


def _widen_ids(short_ids: pa.ChunkedArray) -> pa.Array:
    ids, offsets = from_lists(short_ids)
    return to_binary(ids.view(np.uint16).astype(ID_TYPE), offsets)
