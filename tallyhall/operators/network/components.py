"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration every node gets a random priority and is labelled with the node that has the lowest value
in its neighbourhood. Nodes with the same label are then merged. The graph shrinks by a constant factor in
expectation, so the number of iterations is logarithmic even for long chains. Each task extends the
neighbourhoods to the connected components of its local edges, which saves most of the later iterations.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
)

from tallyhall.plans.joins import salted_lookup_join
from tallyhall.plans.scratch import materialize, stage
from tallyhall.plans.skew import detect_hot_keys

# A task holds this many Arrow batches of edges at a time: a million edges by default.
BATCHES_IN_MEMORY = 100
LEAST_EDGES_PER_TASK = 100_000


def find_account_components(payments: DataFrame) -> DataFrame:
    """Return each sender and receiver with its component's id (the smallest account id) and size."""
    members = materialize(label_components(payments, "sender", "receiver")).toDF(
        "account_id", "name"
    )
    components = members.groupBy("name").agg(
        F.min("account_id").alias("component_id"), count("*").alias("component_size")
    )
    return salted_lookup_join(
        members, components, detect_hot_keys(members, "name"), row_id="account_id"
    ).drop("name")


def label_components(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node. The label, ``name``, is a random node of its component."""
    edges = stage(_to_undirected_edges(input_edges, src_col, dst_col))
    label_maps = [_assign_random_labels(edges, seed=0)]
    while not (edges := stage(_contract_edges(edges, label_maps[-1]))).isEmpty():
        label_maps.append(_assign_random_labels(edges, seed=len(label_maps)))
    # Compose from the last (smallest) mapping backward, so each is joined only once.
    return reduce(_compose_labels, reversed(label_maps))


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loops = edges.where(col(src_col) != col(dst_col))
    return non_loops.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    ).distinct()


def _assign_random_labels(edges: DataFrame, seed: int) -> DataFrame:
    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, BATCHES_IN_MEMORY)):
            endpoint_codes, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
            # Union-find: attach each edge's larger root to the smaller and compress paths until its roots match.
            root = np.arange(len(nodes))
            while np.ptp(
                root_pairs := root[endpoint_codes].reshape(-1, 2), axis=1
            ).any():
                np.minimum.at(root, root_pairs.max(axis=1), root_pairs.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
            priorities = pd.util.hash_array(
                pd.util.hash_array(nodes) + np.uint64(seed)
            ).view(np.int64)
            min_indices = pd.Series(priorities).groupby(root).transform("idxmin")
            yield pd.DataFrame(
                {
                    "node": nodes,
                    "ticket": priorities[min_indices],
                    "name": nodes[min_indices],
                }
            )

    node_type = edges.schema["low"].dataType.simpleString()
    # Coalesce first: edges spread over many small partitions would rarely connect within one.
    coalesced = edges.coalesce(edges.count() // LEAST_EDGES_PER_TASK + 1)
    local_labels = coalesced.mapInPandas(
        label_local_components, f"node {node_type}, ticket bigint, name {node_type}"
    )
    return stage(
        local_labels.groupBy("node").agg(
            F.min(struct("ticket", "name"))["name"].alias("name")
        )
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    hot_keys = detect_hot_keys(
        edges,
        "node",
        derive=lambda df: df.select(explode(array("low", "high")).alias("node")),
    )
    for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
        edges = salted_lookup_join(
            edges,
            labels.toDF(endpoint, f"new_{endpoint}"),
            replace(hot_keys, columns=[endpoint]),
            row_id=other_endpoint,
        )
    return _to_undirected_edges(edges, "new_low", "new_high")


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two label mappings. A label missing from ``later`` belongs to a fully contracted component."""
    joined = salted_lookup_join(
        earlier,
        later.toDF("name", "later_name"),
        detect_hot_keys(earlier, "name"),
        row_id="node",
    )
    return joined.select("node", coalesce("later_name", "name").alias("name"))
