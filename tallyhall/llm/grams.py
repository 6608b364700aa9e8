"""Word n-grams as arrays of hashes. Row 0 holds the last word of each n-gram, row 1 the previous word, and so on."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from tallyhall.llm.words import Words

# Weights are fixed-point multiples of this many nats, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24
ROTATION = 7

# Sentinel hashes for the begin-of-text and end-of-text markers.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)


def padded_word_hashes(
    texts: pa.Array, order: int, max_period: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded word hashes, and each text's start offset and token count.

    Each text is padded with ``order`` begin markers and one end marker.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    hashes += (
        _repetition_offsets(hashes, words.bounds, max_period).view(np.uint64)
        * GOLDEN_RATIO_64
    )
    offsets = sizes_to_offsets(n_words + order + 1)
    padded = np.full(offsets[-1], _BEGIN)
    padded[concat_ranges(offsets[:-1] + order, n_words)] = hashes
    padded[offsets[1:] - 1] = _END
    return padded, offsets[:-1] + order, n_words + 1


def ngrams_ending_at(
    padded: np.ndarray, positions: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-grams of ``order`` words that end at the given positions."""
    return padded.view(np.int64)[positions - np.arange(order)[:, None]]


def ngram_keys(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each n-gram's key by XORing its word hashes, each rotated according to its distance from the end."""
    keys = ngrams[0].astype(np.uint64)
    for distance in range(1, len(ngrams)):
        word = ngrams[distance].view(np.uint64)
        shift = distance * ROTATION
        keys ^= word << np.uint64(shift % 64) | word >> np.uint64(-shift % 64)
    return keys.view(np.int64)


def _repetition_offsets(
    hashes: np.ndarray, text_offsets: np.ndarray, max_period: int
) -> np.ndarray:
    """Return each word's distance past the second occurrence of a consecutively repeated phrase, or 0 if none."""
    distances = np.zeros(len(hashes), np.int64)
    for period in range(1, max_period + 1):
        repeat_idx = period + np.flatnonzero(hashes[period:] == hashes[:-period])
        repeat_idx = repeat_idx[
            repeat_idx - period
            >= text_offsets[np.searchsorted(text_offsets, repeat_idx, "right") - 1]
        ]
        run_lengths = np.diff(run_offsets(repeat_idx - np.arange(len(repeat_idx))))
        distances[repeat_idx] = np.maximum(
            distances[repeat_idx], concat_ranges(1 - period, run_lengths)
        )
    return distances
