"""Exact top-k search using multi-resolution segment statistics (Hwang, Han and Ahn, 2012).

When two vectors are split into segments of length n, their squared distance is at least n times the summed squared
differences of the segment means and standard deviations. Shorter segments give a tighter bound. Since twice the inner
product equals the sum of the squared norms minus the squared distance, this yields an upper bound on the score. A pair
is pruned at the first resolution where it cannot exceed the query's current k-th best score, and only the remaining
pairs are scored exactly.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, transform

from tallyhall.llm.arrays import run_offsets
from tallyhall.llm.search import blocks
from tallyhall.llm.search.blocks import Arrays, Matches

# Squared norms below this limit guarantee that inner products do not overflow int64.
NORM_LIMIT = 2.0**62

# Bounds are computed in floating point, so they are relaxed by this fraction of the product of the norms.
ROUNDING_TOLERANCE = 1e-9

QUERY_BATCH_SIZE = 512
MAX_CANDIDATE_BATCH_SIZE = 1024

_NO_SCORE = np.iinfo(np.int64).min


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with each component x quantized to ``floor(scale * x)``.

    Drops rows with a null id, a null vector or a null or non-finite component, as well as vectors whose norm is
    large enough for a score to overflow int64.
    """
    finite_df = blocks.filter_finite_vectors(vectors)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + F.pow(scale * x, 2)
    )
    quantized = transform("embedding", lambda x: floor(scale * x))
    return finite_df.filter(squared_norm < NORM_LIMIT).withColumn(
        "embedding", quantized
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 256,
    shard_size: int = blocks.VECTORS_PER_SHARD,
    block_size: int = blocks.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``, and are quantized with `quantize_vectors` and deduplicated by id.
    A query's candidates are all vectors of the same dimension, including zero vectors but excluding its own id.
    If there are fewer than ``k``, all are returned. Ties are broken by ascending id. An empty input returns no rows.
    """
    shards = blocks.pack(quantize_vectors(vectors, scale), shard_size)
    query_blocks = blocks.pack(quantize_vectors(queries, scale), block_size)
    return blocks.search_all_shards(
        shards, query_blocks, partial(search_shard, k=k), k, "bigint"
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations from coarse to fine, scaled to preserve each vector's norm.

    The distance between two rows is a lower bound on the vectors' distance, so their inner product is an upper bound
    on the score.
    """
    levels, segment_length = [], 2
    while not levels or segment_length < vectors.shape[1]:
        padded = np.pad(
            vectors.astype(np.float64),
            ((0, 0), (0, -vectors.shape[1] % segment_length)),
        )
        segments = padded.reshape(len(vectors), -1, segment_length)
        levels.insert(
            0,
            np.sqrt(segment_length)
            * np.hstack([segments.mean(axis=2), segments.std(axis=2)]),
        )
        segment_length *= 4
    return levels


def prune_candidates(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    thresholds: np.ndarray,
) -> Sequence:
    """Return the query and candidate indices of pairs whose upper bound meets the threshold at every resolution."""
    rows = np.arange(len(thresholds))
    columns = np.arange(len(candidates[0]))
    pair_mask = np.ones((len(rows), len(columns)), bool)
    for query_stats, candidate_stats in zip(queries, candidates):
        pair_mask &= (
            query_stats[rows] @ candidate_stats[columns].T >= thresholds[rows, None]
        )
        row_mask = pair_mask.any(axis=1)
        column_mask = pair_mask.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        pair_mask = pair_mask[row_mask][:, column_mask]
    row_idx, column_idx = np.nonzero(pair_mask)
    return rows[row_idx], columns[column_idx]


def search_shard(shard: Arrays, block: Arrays, k: int) -> Matches:
    """Return the top ``k`` matches in ``shard`` for each query in ``block``."""
    shard_stats = segment_statistics(shard["vectors"])
    batches = (
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, len(block["ids"]), QUERY_BATCH_SIZE)
    )
    matches = [
        _search(shard, shard_stats, block["ids"][batch], block["vectors"][batch], k)
        for batch in batches
    ]
    return tuple(map(np.concatenate, zip(*matches)))


def _search(
    shard: Arrays,
    shard_stats: list[np.ndarray],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Matches:
    """Return the top ``k`` matches for each query in one batch.

    Candidates are scanned in id order, so a later one must score strictly higher than the k-th best to replace it.
    """
    ids, vectors = shard["ids"], shard["vectors"]
    query_stats = segment_statistics(queries)
    slack = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_stats[0], axis=1)
        * np.linalg.norm(shard_stats[0], axis=1).max()
    )
    kth_scores = np.full(len(queries), _NO_SCORE)
    top_k = (np.empty(0, np.int64),) * 3
    start = 0
    while start < len(ids):
        end = start + min(start + k + 1, MAX_CANDIDATE_BATCH_SIZE)
        query_idx, offset = prune_candidates(
            query_stats,
            [level[start:end] for level in shard_stats],
            kth_scores + 0.5 - slack,
        )
        candidate_idx = start + offset
        scores = blocks.paired_inner_products(
            queries, query_idx, vectors, candidate_idx
        )
        is_better = (scores > kth_scores[query_idx]) & (
            ids[candidate_idx] != query_ids[query_idx]
        )
        to_merge = zip(
            top_k,
            (query_idx[is_better], ids[candidate_idx[is_better]], scores[is_better]),
        )
        top_k = blocks.top_k_matches(*map(np.concatenate, to_merge), k)
        query_offsets = run_offsets(top_k[0])
        kth_idx = query_offsets[1:][np.diff(query_offsets) == k] - 1
        kth_scores[top_k[0][kth_idx]] = top_k[2][kth_idx]
        start = end
    return query_ids[top_k[0]], top_k[1], top_k[2]
