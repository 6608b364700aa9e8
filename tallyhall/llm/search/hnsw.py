"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Every vector is indexed. The index is an ordinary table with one row of flat arrays per shard, which can be stored as
Parquet and reused across searches. Each query block is run against every shard, and the per-shard results are merged.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from tallyhall.llm.arrays import sizes_to_offsets, concat_ranges
from tallyhall.llm.search import blocks
from tallyhall.llm.search.blocks import Arrays, VectorBlocks, Matches
from tallyhall.llm.search.graph import SEARCH_BATCH_SIZE, Graph
from tallyhall.plans.scratch import stage

_GRAPH_SCHEMA = "copies array<int>, layer_sizes array<int>, neighbours array<int>"


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    beam_width: int = 100,
    shard_size: int = blocks.VECTORS_PER_SHARD,
) -> DataFrame:
    """Build and materialize a sharded HNSW index from ``vec_id`` and ``embedding``.

    Drops rows with a null id, and vectors that are null, empty or zero or have a null or non-finite component.
    Rows are deduplicated by id. Identical vectors in a shard share one node, so duplicates cannot disconnect
    the graph.
    """
    build = partial(_build_shard, degree=degree, beam_width=beam_width)
    return stage(
        blocks.pack(
            _filter_nonzero_vectors(vectors), shard_size, build, _GRAPH_SCHEMA
        ).table
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 160,
    block_size: int = blocks.QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top ``k`` matches as ``query_id, rank, vec_id, score``.

    Scores are double-precision inner products. Queries are filtered and deduplicated as in `build_index`. A query's
    candidates are the vectors of the same dimension, excluding its own id. If there are fewer than ``k``, all are
    returned. Ties are broken by ascending id. An empty input returns no rows. A larger ``beam_width`` improves recall.
    """
    shards = VectorBlocks(index, (index.agg(F.max("part")).first()[0] or 0) + 1)
    search = partial(_search_shard, k=k, beam_width=max(beam_width, k + 1))
    return blocks.search_all_shards(
        shards,
        blocks.pack(_filter_nonzero_vectors(queries), block_size),
        search,
        k,
        "double",
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return blocks.filter_finite_vectors(vectors).filter(
        exists("embedding", lambda x: x != 0)
    )


def _build_shard(
    ids: np.ndarray, vectors: np.ndarray, degree: int, beam_width: int
) -> Sequence:
    unique_vectors, inverse, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = Graph.build(unique_vectors[permutation], degree, beam_width)
    order_by_node = np.argsort(np.argsort(permutation)[inverse.ravel()], kind="stable")
    return (
        ids[order_by_node],
        graph.vectors,
        counts[permutation],
        graph.layer_sizes,
        graph.neighbours,
    )


def _search_shard(shard: Arrays, block: Arrays, k: int, beam_width: int) -> Matches:
    graph = Graph(shard["vectors"], shard["layer_sizes"], shard["neighbours"])
    id_offsets = sizes_to_offsets(shard["copies"])
    matches = []
    for start in range(0, len(block["ids"]), SEARCH_BATCH_SIZE):
        batch_ids, queries = (
            block[name][start : start + SEARCH_BATCH_SIZE]
            for name in ("ids", "vectors")
        )
        nodes, approx_scores = graph.search(queries, beam_width)
        query_idx, slot = np.nonzero(
            (nodes >= 0) & (approx_scores >= approx_scores[:, k, None])
        )
        node_idx = nodes[query_idx, slot]
        # Sum from left to right so that floating-point scores are reproducible across shards and implementations.
        scores = sum(
            query_col[query_idx] * node_col[node_idx]
            for query_col, node_col in zip(queries.T, graph.vectors.T)
        )
        counts = np.minimum(shard["copies"][node_idx], k + 1)
        query_ids = np.repeat(batch_ids[query_idx], counts)
        ids = shard["ids"][concat_ranges(id_offsets[node_idx], counts)]
        not_self = query_ids != ids
        matches.append(
            blocks.top_k_matches(
                query_ids[not_self],
                ids[not_self],
                np.repeat(scores, counts)[not_self],
                k,
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))
