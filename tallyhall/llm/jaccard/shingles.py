"""Word shingle sets, and the signatures used to find candidate pairs of similar sets.

A set's shingles are hashed into ``2 ** level`` buckets, and a signature is the hash of one bucket. Two sets that
differ in d shingles differ in at most d signatures, so with more than d buckets they share at least one (Deng, Li, Wen
and Feng, 2015). A bucket holds several shingles, so unrelated texts rarely share a signature by chance.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least

from tallyhall.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from tallyhall.llm.words import Words, ngram_hashes

# The lowest bits of a signature hold its level.
LEVEL_MASK = 31

# Similar sets differ in less than this percentage of their buckets.
MAX_DIFFERENCE_PERCENT = 80


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text in a batch, sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles. A shorter text has one shingle, and a text with no words has none."""
        words = Words.of(texts)
        n_words = np.diff(words.bounds)
        shingle_widths = np.minimum(n_words, width)
        n_shingles = n_words - np.maximum(shingle_widths - 1, 0)
        last_word_idx = concat_ranges(words.bounds[1:] - n_shingles, n_shingles)
        hashes = np.stack(list(ngram_hashes(words.hashes(), width)))[
            np.repeat(shingle_widths - 1, n_shingles), last_word_idx
        ]
        offsets = sizes_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_run_start = run_start_mask(hashes, offsets_to_segment_ids(offsets))
        return cls(hashes[is_run_start], sizes_to_offsets(is_run_start)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def ids(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        return segment_sums(self.hashes, self.bounds).view(np.int64)

    def signatures(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures and the row index of each.

        A pair is compared at the level of its smaller set, so a set may have signatures at more than one level.
        """
        sizes = self.sizes
        min_level = _required_level(-(-sizes * percent // 100), percent)
        max_level = _required_level(sizes, percent)
        level_counts = np.where(sizes > 0, max_level - min_level + 1, 0)
        row_idx = np.repeat(np.arange(len(sizes)), level_counts)
        level = concat_ranges(min_level, level_counts)
        n_buckets = 1 << level
        hashes = self.hashes[concat_ranges(self.bounds[row_idx], sizes[row_idx])]
        bucket = (hashes >> np.repeat(64 - level, sizes[row_idx]).view(np.uint64)).view(
            np.int64
        )
        bucket_sizes = np.bincount(
            bucket + np.repeat(sizes_to_offsets(n_buckets)[:-1], sizes[row_idx]),
            minlength=n_buckets.sum(),
        )
        bucket_hashes = mix64(
            segment_sums(hashes, sizes_to_offsets(bucket_sizes))
            + concat_ranges(n_buckets, n_buckets).view(np.uint64) * GOLDEN_RATIO_64
        )
        return bucket_hashes.view(np.int64) & ~LEVEL_MASK | np.repeat(
            level, n_buckets
        ), np.repeat(row_idx, n_buckets)


def signature_level(signature_col: str) -> Column:
    """Extract the level from a signature column."""
    return col(signature_col).bitwiseAND(LEVEL_MASK)


def min_shared_signatures(level: Column, size: Column, percent: int) -> Column:
    """Return the minimum number of signatures a set of this size shares with any similar set compared at this level."""
    n_buckets = F.pow(2, level).cast("long")
    max_diff_by_size = floor(size * (100 - percent) / percent)
    max_diff_by_level = floor(n_buckets * MAX_DIFFERENCE_PERCENT / 100) - 1
    return n_buckets - least(max_diff_by_size, max_diff_by_level)


def _required_level(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the lowest level with enough buckets for each set's maximum symmetric difference from a similar set."""
    max_diff_by_level = (1 << np.arange(LEVEL_MASK)) * MAX_DIFFERENCE_PERCENT // 100 - 1
    return np.searchsorted(max_diff_by_level, sizes * (100 - percent) // percent)
