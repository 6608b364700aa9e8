"""Tests for exact and approximate vector search against a brute-force baseline."""

import numpy as np

from tallyhall.llm import queries
from tallyhall.llm.search import exact, hnsw
from tallyhall.llm.search.graph import Graph
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import read_rows, vectors

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5]),
    (0, [1.0, 0.5]),
    (1, [0.0, 0.0]),
    (2, None),
    (3, [1.0, None]),
    (4, [float("nan"), 1.0]),
    (5, [float("-inf"), 1.0]),
    (6, []),
    (7, [1.0, 2.0, 3.0]),
    (None, [9.0, 9.0]),
    (10, [-0.001, 2.0]),
    (9, [-0.001, 2.0]),
    (8, [-1.0, -1.0]),
]


def brute_force_top_k(matrix, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_vectors_with_duplicates(num_rows, dimension):
    """Generate vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(num_rows, dimension)) * rng.lognormal(0, 0.5, (num_rows, 1))
    ).astype(np.float32)
    matrix[::3] = matrix[0]
    return matrix.astype(np.float64)


def test_exact_search_handles_ties_across_shards_and_blocks(spark):
    matrix = make_vectors_with_duplicates(700, 13)
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    top_k_df = exact.exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 7 = 0"),
        k=5,
        scale=4,
        shard_size=150,
        block_size=30,
    )
    assert collect_sorted_rows(top_k_df) == brute_force_top_k(
        np.floor(4 * matrix), range(0, 700, 7), 5
    )


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = vectors(spark, [*EDGE_CASE_VECTORS, (11, [1e30, 1.0]), (12, [])])
    actual = collect_sorted_rows(
        exact.exact_top_k(
            vectors_df, vectors_df.filter("vec_id IN (0, 2, 4, 6, 7, 11)"), k=5
        )
    )
    assert actual == [
        (0, 1, 9, 65280),
        (0, 2, 10, 65280),
        (0, 3, 1, 0),
        (0, 4, 8, -98304),
        (6, 1, 12, 0),
    ]


def test_upper_bounds_tighten_at_each_level_and_prune_smooth_vectors():
    random_walks = np.cumsum(
        np.random.default_rng(0).integers(-9, 10, (300, 70)), axis=1
    )
    levels = exact.segment_statistics(random_walks)
    scores = random_walks @ random_walks.T
    bounds = [*(level @ level.T for level in levels), scores]
    assert len(levels) == 3 and all(
        (finer <= coarser + 1e-6).all() for coarser, finer in zip(bounds, bounds[1:])
    )
    assert (
        len(exact.prune_candidates(levels, levels, np.sort(scores)[:, -5] - 1e-6)[0])
        < 0.03 * scores.size
    )


def test_exact_neighbours_matches_reference_sql(spark, large_sample):
    assert_matches_sql(
        queries.exact_neighbours(spark, large_sample),
        queries.EXACT_NEIGHBOURS_SQL,
        large_sample,
    )


def test_graph_neighbours_has_high_recall(spark, large_sample):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_rows(large_sample, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    expected = brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
    actual = collect_sorted_rows(queries.graph_neighbours(spark, large_sample))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.97


def test_sharded_index_is_complete_and_has_high_recall_with_duplicates_and_varying_norms(
    spark,
):
    matrix = make_vectors_with_duplicates(4000, 24)
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    index_df = hnsw.build_index(vectors_df, shard_size=1500)
    assert sorted(
        vec_id for (ids,) in collect_sorted_rows(index_df, "ids") for vec_id in ids
    ) == list(range(4000))
    actual = collect_sorted_rows(
        hnsw.search_index(
            index_df, vectors_df.filter("vec_id % 20 = 0"), k=10, block_size=80
        )
    )
    assert recall(actual, brute_force_top_k(matrix, range(0, 4000, 20), 10)) >= 0.97


def test_graph_search_handles_edge_case_vectors(spark):
    vectors_df = vectors(spark, EDGE_CASE_VECTORS)
    actual = collect_sorted_rows(
        hnsw.search_index(
            hnsw.build_index(vectors_df), vectors_df.filter("vec_id < 8"), k=5
        )
    )
    tied_score = float(np.float32(-0.001)) + 1
    assert actual == [(0, 1, 9, tied_score), (0, 2, 10, tied_score), (0, 3, 8, -1.5)]


def test_graph_has_smaller_upper_layers_and_high_recall_on_tight_clusters():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 2000)] + rng.normal(
        0, 0.01, (2000, 16)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = Graph.build(points, degree=8, beam_width=60)
    assert [links.shape for links in graph.layers()] == [
        (3, 8),
        (31, 8),
        (250, 8),
        (2000, 16),
    ]
    for links in graph.layers():
        for node, neighbours in enumerate(links):
            assert (
                node not in neighbours
                and len(set(neighbours[neighbours >= 0])) == (neighbours >= 0).sum()
            )
    assert (
        graph.search(points[-200:], 40)[0][:, 0] == np.arange(1800, 2000)
    ).mean() >= 0.97
