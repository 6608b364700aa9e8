"""A cache that tokenizes each distinct word once, for tokenizers whose tokens never span the start of a word."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhall.llm.arrays import decode_utf8, from_binary, to_binary
from tallyhall.llm.words import WHITESPACE

ID_TYPE = "<u4"

# Enough for about a million words per worker.
CACHE_BYTES = 40 << 20

# UTF-8 leading bytes of all Unicode whitespace characters.
_MAY_START_WHITESPACE = WHITESPACE + b"\xc2\xe1\xe2\xe3"

Encoded = tuple[np.ndarray, np.ndarray]


def read_tokenizer_definition(name: str, directory: str | None = None) -> str:
    """Read a tokenizer file. ``name`` is an absolute path or relative to ``directory`` (default ``$TOKENIZER_DIR``)."""
    path = (
        Path(name)
        if Path(name).is_absolute()
        else Path(directory or os.environ["TOKENIZER_DIR"], name)
    )
    return path.read_text(encoding="utf-8")


class TokenCache:
    """Encodes texts word by word and caches the token ids of a bounded number of words.

    A word starts at the last whitespace character before other text, unless that text may be one of ``special_tokens``.
    """

    def __init__(self, special_tokens: list[str]):
        unsafe_bytes = _MAY_START_WHITESPACE + bytes(
            token.encode()[0] for token in special_tokens
        )
        self._is_space = bytes(byte in WHITESPACE for byte in range(256))
        self._is_safe = bytes(byte not in unsafe_bytes for byte in range(256))
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[str]], Encoded]
    ) -> Encoded:
        """Return flat token ids and per-text offsets. ``encode_words`` does the same for words not in the cache."""
        data, text_offsets = from_binary(texts)
        content = data.tobytes()
        is_space, is_safe = (
            np.frombuffer(content.translate(table), bool)
            for table in (self._is_space, self._is_safe)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & is_safe[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._ids_of(words.dictionary, encode_words).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _ids_of(
        self, words: pa.Array, encode_words: Callable[[list[str]], Encoded]
    ) -> pa.Array:
        """Return the packed token ids of distinct ``words``, encoding and caching any misses.

        Cached words are looked up in ``words`` rather than the reverse, which builds the smaller hash table.
        """
        word_idx = pc.index_in(self._words.column(), words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        if len(missing := np.flatnonzero(cache_idx < 0)):
            new_words = words.take(missing)
            ids, offsets = encode_words(
                decode_utf8(new_words).to_numpy(zero_copy_only=False).tolist()
            )
            cache_idx[missing] = len(self._words) + np.arange(len(missing))
            self._words.extend(*from_binary(new_words))
            self._ids.extend(ids.astype(ID_TYPE), offsets)
        packed_ids = self._ids.column().take(cache_idx)
        if (size := self._words.size() + self._ids.size()) > CACHE_BYTES:
            # Frequent words tend to be seen early, so evict the newest entries.
            num_retained = int(0.8 * len(self._words) * CACHE_BYTES / size)
            self._words.truncate(num_retained)
            self._ids.truncate(num_retained)
        return packed_ids


class _ByteStringBuffer:
    """A column of byte strings that is resized in place, avoiding the full copy an Arrow array would need."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def size(self) -> int:
        return len(self._data) + self._bounds.itemsize * len(self)

    def column(self) -> pa.Array:
        """Return a zero-copy Arrow view, which must be released before the buffer is next modified."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._bounds.frombytes(
            (len(self._data) + values.itemsize * offsets[1:]).tobytes()
        )
        self._data += values.tobytes()

    def truncate(self, count: int) -> None:
        del self._data[self._bounds[count] :], self._bounds[count + 1 :]
