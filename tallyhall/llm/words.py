"""Vectorized tokenization and 64-bit hashing of words and n-grams."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased words from a batch of texts, stored as offsets into the UTF-8 ``data`` buffer."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on runs of ``separators``, which must include a space. Null texts produce no words."""
        text_bytes, text_offsets = from_binary(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        data = text_bytes.tobytes().lower() + b" " * 8
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self._eight_bytes(self.starts, self.lengths)
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._eight_bytes(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_indices] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``size``-byte prefix hashes of words at least that long. ``size`` is at most 8."""
        indices = np.flatnonzero(self.lengths >= size)
        return indices, ~self._eight_bytes(self.starts[indices], np.array([size]))

    def _eight_bytes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(values + remaining.view(np.uint64) * GOLDEN_RATIO_64)


def ngram_hashes(word_hashes: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield hashes of the n-grams ending at each position. The first n - 1 are invalid."""
    hashes = word_hashes
    yield hashes
    for _ in range(order - 1):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + word_hashes)
        yield hashes
