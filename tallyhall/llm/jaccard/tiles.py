"""Jaccard similarity search within one tile: index the ``hosts`` rows in an R-tree and query it with ``seeks`` rows."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhall.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    concat_ranges,
    segment_sums,
)
from tallyhall.llm.jaccard.count_tree import CountTree, build_count_vectors

EDGE_SCHEMA = "one bigint, other bigint, jaccard double"


def search_tile(tile: pa.Table, percent: int, spanning: bool) -> Sequence:
    """Return verified edges between the ``component`` IDs of query rows (``seeks``) and indexed rows (``hosts``).

    Rows in the same component are never compared. With ``spanning``, each edge merges its two components immediately,
    so a cluster of near-duplicates takes one search and yields a spanning tree instead of all pairs.
    """
    tile = tile.sort_by([("hosts", "descending"), ("set_id", "ascending")])
    hashes, offsets = from_lists(tile["shingles"])
    shingle_ids, unique_hashes = pd.factorize(hashes)
    sizes = np.diff(offsets)
    count_vectors = build_count_vectors(hashes, offsets)
    component_ids = tile["component"].to_numpy().copy()
    indexed_rows = np.flatnonzero(tile["hosts"].to_numpy())
    tree = CountTree(count_vectors[indexed_rows])
    in_query = np.zeros(len(unique_hashes), np.int64)
    edges = [(component_ids[:0], component_ids[:0], np.empty(0))]

    for query_row in np.flatnonzero(tile["seeks"].to_numpy())[::-1]:
        is_eligible = (indexed_rows < query_row) & (
            component_ids[indexed_rows] != component_ids[query_row]
        )
        if not is_eligible.any() or not len(
            candidates := tree.candidates(
                count_vectors[query_row], percent, is_eligible
            )
        ):
            continue
        query_shingles = shingle_ids[offsets[query_row] : offsets[query_row + 1]]
        in_query[query_shingles] = 1
        overlap = segment_sums(
            in_query[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            sizes_to_offsets(sizes[candidates]),
        )
        in_query[query_shingles] = 0
        union = sizes[query_row] + sizes[candidates] - overlap
        matches = np.flatnonzero(100 * overlap >= percent * union)
        matched_components, first_indices = np.unique(
            component_ids[candidates[matches]], return_index=True
        )
        edges.append(
            (
                np.full(len(matched_components), component_ids[query_row]),
                matched_components,
                (overlap / union)[matches[first_indices]],
            )
        )
        if spanning:
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                query_row
            ]
    return [np.concatenate(column) for column in zip(*edges)]
