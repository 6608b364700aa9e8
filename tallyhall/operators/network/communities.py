"""Detect communities of accounts that mostly pay each other, using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain; communities then become the
nodes of the next level. Modularity discounts the payments that a large community would attract by
chance, so a hub does not collapse the whole network into one community.
"""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallyhall.operators.network.components import label_components
from tallyhall.operators.network.payments import symmetrize_edges
from tallyhall.plans.joins import salted_lookup_join
from tallyhall.plans.scratch import stage
from tallyhall.plans.skew import detect_hot_keys


class _Graph:
    """One Louvain level: its staged symmetric edges (``node``, ``neighbor``, ``weight``) and its hubs (hot keys)."""

    def __init__(self, edges: DataFrame):
        self.edges = stage(
            edges.groupBy("node", "neighbor").agg(F.sum("weight").alias("weight"))
        )
        self.hubs = detect_hot_keys(self.edges, "node")

    def toward(self, communities: DataFrame) -> DataFrame:
        """Sum the edge ``weight`` from each ``node`` to each ``community``; ``is_home`` marks its current one.

        Extra columns of ``communities`` are community attributes. Passing them through saves a shuffle of the edges.
        """
        hot_keys = replace(self.hubs, columns=["neighbor"])
        community_cols = communities.drop("node").columns
        labelled_edges = salted_lookup_join(
            self.edges,
            communities.withColumnRenamed("node", "neighbor"),
            hot_keys,
            row_id="node",
        )
        weight = when(col("node") != col("neighbor"), col("weight")).otherwise(0)
        return (
            labelled_edges.select(
                "node",
                *community_cols,
                weight.alias("weight"),
                lit(False).alias("is_home"),
            )
            .union(communities.select("node", *community_cols, lit(0), lit(True)))
            .groupBy("node", *community_cols)
            .agg(F.sum("weight").alias("weight"), bool_or("is_home").alias("is_home"))
        )

    def between(self, communities: DataFrame) -> "_Graph":
        """Aggregate communities into the next level's graph. Internal edges become self-loops, preserving degrees."""
        edges = self._labelled(communities).select("new_node", "new_neighbor", "weight")
        return _Graph(edges.toDF("node", "neighbor", "weight"))

    def connected_parts(self, communities: DataFrame) -> DataFrame:
        """Split each community into its connected components, which never lowers modularity."""
        internal_edges = self._labelled(communities).filter(
            col("new_node") == col("new_neighbor")
        )
        labelled = communities.join(
            label_components(internal_edges, "node", "neighbor"), "node", "left"
        )
        return stage(
            labelled.select("node", coalesce("name", "node").alias("community"))
        )

    def _labelled(self, communities: DataFrame) -> DataFrame:
        edges = self.edges
        for endpoint, other_endpoint in (("node", "neighbor"), ("neighbor", "node")):
            labels = communities.toDF(endpoint, f"new_{endpoint}")
            edges = salted_lookup_join(
                edges,
                labels,
                replace(self.hubs, columns=[endpoint]),
                row_id=other_endpoint,
            )
        return edges


def detect_communities(payments: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Assign each sender and receiver to a community, identified by its smallest account id.

    Iterations and levels continue while they raise modularity by more than ``min_gain``. Every community is
    connected. ``internal_share`` is the fraction of an account's payments, sent or received, within its community.
    """
    account_graph = _Graph(
        symmetrize_edges(
            payments.select("sender", "receiver", lit(1).alias("weight")),
            "sender",
            "receiver",
        )
    )
    total_weight = account_graph.edges.agg(F.sum("weight")).first()[0] or 1
    communities, gain = _run_local_moves(account_graph, total_weight, min_gain)
    graph, members = account_graph, communities
    while gain > min_gain:
        graph = graph.between(communities)
        communities, gain = _run_local_moves(graph, total_weight, min_gain)
        parents = communities.toDF("community", "parent")
        with_parents = salted_lookup_join(
            members, parents, detect_hot_keys(members, "community"), row_id="node"
        )
        members = stage(with_parents.select("node", col("parent").alias("community")))
    return _add_community_stats(account_graph, account_graph.connected_parts(members))


def _run_local_moves(
    graph: _Graph, total_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run synchronous local moves and return the best community assignment and its modularity gain.

    Iterations alternate between allowing moves to larger and to smaller communities, so two nodes never swap. Each
    iteration also scores its input assignment, and the loop ends when neither direction gains more than ``min_gain``.
    """
    is_current = col("is_home")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    gain = col("weight") - volume_without_node * (col("degree") / total_weight)
    rank_key = struct("volume", "community")
    best = F.max(struct(gain, is_current, rank_key.alias("standing")))["standing"]
    current = F.max(when(is_current, rank_key))
    current_gain = F.sum(when(is_current, gain / total_weight)).alias("gain_at_home")

    state = (
        graph.edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", col("node"))
    )
    assignments, gains = [], []
    for iteration in count():
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        assignments.append(state.select("node", "community"))
        candidates = graph.toward(
            salted_lookup_join(
                assignments[-1],
                volumes,
                detect_hot_keys(state, "community"),
                row_id="node",
            )
        )
        candidates = salted_lookup_join(
            candidates, state.select("node", "degree"), graph.hubs, row_id="community"
        )
        target = least(best, current) if iteration % 2 else greatest(best, current)
        state = stage(
            candidates.groupBy("node", "degree").agg(
                target["community"].alias("community"), current_gain
            )
        )
        gains.append(round(state.agg(F.sum("gain_at_home")).first()[0] or 0, 12))
        if iteration >= 2 and max(gains[-2:]) <= max(gains[:-2]) + min_gain:
            return assignments[gains.index(max(gains))], max(gains)


def _add_community_stats(graph: _Graph, members: DataFrame) -> DataFrame:
    internal_weight = F.sum(when(col("is_home"), col("weight")))
    node_stats = (
        graph.toward(members)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("payment_count"),
            (internal_weight / F.sum("weight")).alias("internal_share"),
        )
    )
    community_stats = members.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    with_stats = salted_lookup_join(
        members, community_stats, detect_hot_keys(members, "community"), row_id="node"
    )
    return (
        with_stats.drop("community")
        .join(node_stats, "node")
        .withColumnRenamed("node", "account_id")
    )
