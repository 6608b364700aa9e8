"""Tests for the Jaccard similarity join, using a brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhall.llm import queries
from tallyhall.llm.jaccard import join
from tallyhall.llm.jaccard.count_tree import CountTree, build_count_vectors
from tallyhall.llm.jaccard.join import cluster_near_duplicates, find_similar_pairs
from tallyhall.llm.jaccard.shingles import ShingleSets
from tallyhall.llm.jaccard.tiles import search_tile
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if 2 * len(sets[i]) >= len(sets[j]) >= len(
            sets[i]
        ) / 2 and meets_jaccard_threshold(sets[i], sets[j], percent):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return sort_rows(
        (row[0], len(shingle_set), min(doc_ids[label], default=None))
        for row, shingle_set, label in zip(rows, sets, labels)
    )


def make_near_duplicate_rows():
    """Build near-duplicates above and below the threshold, a chain of them, exact duplicates and overlapping texts."""
    rng = Random(0)
    texts = [
        replace_words(generate_text(n, n), rng.randrange(1 + n // 25), seed)
        for n in (30, 200)
        for seed in range(60)
    ]
    texts += [
        " ".join(generate_text(7, 400).split()[:size])
        for size in (*range(1, 30), *range(30, 400, 23))
    ]
    texts += [
        generate_text(8, 50).upper(),
        generate_text(8, 50).replace(" ", "\t\n"),
    ] * 5
    texts += [
        f"{generate_text(9, 80)} {generate_text(seed, rng.randrange(40))}"
        for seed in range(30)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force_with_many_tiles_and_edge_cases(spark):
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width=4, percent=85, sets_per_tile=6
    )
    assert collect_sorted_rows(
        clusters_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(rows, 4, 85)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    first_ids = {
        shingles(text, 5): doc_id
        for doc_id, text in reversed(make_near_duplicate_rows())
    }
    expected = [
        (
            *sorted((first_ids[left], first_ids[right])),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(first_ids, 2)
        if meets_jaccard_threshold(left, right, 80)
    ]
    assert 0.8 in {similarity for *_, similarity in expected}
    assert collect_sorted_rows(
        find_similar_pairs(
            make_documents_df(spark, make_near_duplicate_rows()), sets_per_tile=10
        )
    ) == sorted(expected)


def test_sets_are_routed_by_level_to_balanced_shards(spark, monkeypatch):
    shuffled_dfs = []
    original_per_group = join.per_group
    monkeypatch.setattr(
        join,
        "per_group",
        lambda df, *args: shuffled_dfs.append(df) or original_per_group(df, *args),
    )
    sizes = [size for size in (120, 240, 480, 960) for _ in range(19_200 // size)]
    join._SimilarityJoin(
        make_documents_df(
            spark,
            [(seed, generate_text(seed, size)) for seed, size in enumerate(sizes)],
        ),
        4,
        85,
        10,
    )
    shards = collect_sorted_rows(
        shuffled_dfs[0]
        .groupBy("shard")
        .agg(F.sum(F.size("owners")), F.sum(F.size("keys")))
    )
    _, set_counts, signature_counts = zip(*shards)
    assert sum(set_counts) < len(sizes) * len(shards) / 2
    assert max(signature_counts) < 1.2 * sum(signature_counts) / len(shards)


def test_sets_resolved_in_own_tile_are_not_fetched_for_cross_tile_search(
    spark, monkeypatch
):
    texts = [
        replace_words(generate_text(seed, 200), num_changes, seed)
        for seed in range(20)
        for num_changes in (0, 1)
    ]
    similarity_join = join._SimilarityJoin(
        make_documents_df(spark, enumerate(texts)), 4, 85, 10
    )
    filtered_dfs, original_thin = [], join.KeySet.thin
    monkeypatch.setattr(
        join.KeySet,
        "thin",
        lambda keys, df: filtered_dfs.append(original_thin(keys, df))
        or filtered_dfs[-1],
    )
    assert similarity_join._visits(
        similarity_join.members.drop("shingles").withColumn("component", col("anchor"))
    ).isEmpty()
    assert {"signature", "shingles"} <= {
        column for df in filtered_dfs for column in df.columns
    }
    assert similarity_join.members.count() == len(texts) and all(
        df.isEmpty() for df in filtered_dfs
    )


def test_query_matches_reference_sql(spark, medium_sample):
    assert_matches_sql(
        queries.jaccard_classes(spark, medium_sample),
        queries.JACCARD_CLASSES_SQL,
        medium_sample,
    )


def test_count_tree_keeps_all_similar_sets_and_prunes_most_others():
    texts = [
        replace_words(generate_text(seed % 40, 100), seed % 4, seed)
        for seed in range(600)
    ]
    hashed_sets = ShingleSets.of(pa.array(texts), 4)
    raw_sets = [shingles(text, 4) for text in texts]
    count_vectors = build_count_vectors(
        hashed_sets.hashes.view(np.int64), hashed_sets.bounds
    )
    tree = CountTree(count_vectors)
    for probe in range(0, 600, 13):
        candidates = set(tree.candidates(count_vectors[probe], 80, np.ones(600, bool)))
        assert candidates >= {
            i
            for i in range(600)
            if meets_jaccard_threshold(raw_sets[probe], raw_sets[i], 80)
        }
        assert len(candidates) <= 15


def test_near_duplicate_group_yields_spanning_tree_instead_of_all_pairs():
    members = [
        {
            "set_id": set_id,
            "component": set_id,
            "shingles": [*range(100), 1000 + set_id],
            "hosts": True,
            "seeks": True,
        }
        for set_id in range(500)
    ]
    assert len(search_tile(pa.Table.from_pylist(members), 80, spanning=True)[0]) == 499
