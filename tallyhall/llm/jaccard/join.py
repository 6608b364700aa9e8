"""Find near-duplicate documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate texts with identical shingle sets, so exact duplicates add no further work.
2. Shuffle the packed signatures once to find those shared by at least two sets. A set can only match if many of its
   signatures are shared, which prunes nearly all texts, including those that merely share a passage. Prefix filtering
   keeps the rarest signatures of the remaining sets: similar sets are guaranteed to retain one in common.
3. Partition the sets into tiles of bounded size by anchor, the most typical set with which they share a signature.
   In each tile, a count-vector R-tree bounds the overlaps, and the remaining candidate pairs are verified.
4. Probe other tiles' trees for sets that share a signature across tiles, are not yet connected and could still match.

Shingles and sets are identified by 64-bit hashes. Barring hash collisions, the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhall.llm import postings
from tallyhall.llm.arrays import sizes_to_offsets, run_offsets, run_start_mask, to_lists
from tallyhall.llm.jaccard.shingles import (
    LEVEL_MASK,
    ShingleSets,
    min_shared_signatures,
    signature_level,
)
from tallyhall.llm.jaccard.tiles import EDGE_SCHEMA, search_tile
from tallyhall.llm.sampling import is_among_most_frequent
from tallyhall.llm.tasks import per_group, map_partitions, map_texts, slice_batches
from tallyhall.operators.network.components import label_components
from tallyhall.plans.joins import lookup_join, tiled_skew_join, salted_lookup_join
from tallyhall.plans.membership import KeySet
from tallyhall.plans.scratch import stage
from tallyhall.plans.skew import HotKeys, detect_hot_keys
from tallyhall.session import get_shuffle_partitions

SIGNATURES_PER_SHARD = 1_000_000
SLOTS_PER_SHARD = 100
MOST_HOT_SIGNATURES = 100_000
SETS_PER_TILE = 1_000
SHINGLES_PER_TILE = 1_000_000


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in each document's connected component.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Two texts match if the Jaccard similarity of their
    distinct ``width``-word shingles is at least ``percent`` percent. A text with fewer words forms a single shingle.
    A null or blank text matches nothing and forms its own cluster. Every input row, including duplicates, produces one
    output row. A row with a null id can connect other rows but never supplies the cluster id. ``text_hash``
    distinguishes rows with the same id, and ``first_copy`` is the smallest id with an identical shingle set.
    """
    join = _SimilarityJoin(documents, width, percent, sets_per_tile)
    labeled = lookup_join(join.sets, join.components(), ["set_id"]).withColumn(
        "name", coalesce("component", "set_id")
    )
    labeled = stage(labeled.where(col("component").isNotNull() | (col("copies") > 1)))
    component_ids = labeled.groupBy("name").agg(F.min("doc_id").alias("component_id"))
    clusters = salted_lookup_join(
        labeled, component_ids, detect_hot_keys(labeled, "name"), row_id="set_id"
    )
    clusters = clusters.select(
        "set_id", "component_id", col("doc_id").alias("first_copy")
    )
    clustered = salted_lookup_join(
        join.rows, clusters, detect_hot_keys(join.rows, "set_id"), row_id="doc_id"
    )
    id_cols = (
        coalesce(name, "doc_id").alias(name) for name in ("component_id", "first_copy")
    )
    return clustered.select("doc_id", "n_shingles", *id_cols, "text_hash")


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Return all matching pairs of distinct shingle sets as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Matching follows `cluster_near_duplicates`, and texts with identical sets are represented by their ``first_copy``.
    The number of pairs is quadratic in the size of a near-duplicate group, so prefer clusters unless pairs are needed.
    """
    join = _SimilarityJoin(documents, width, percent, sets_per_tile)
    edges = join.links()
    edges = edges.select(
        least("one", "other").alias("one"),
        greatest("one", "other").alias("other"),
        "jaccard",
    )
    edges = edges.distinct()
    for endpoint in ("one", "other"):
        edges = lookup_join(
            edges,
            join.members.select("set_id", "doc_id").toDF(endpoint, f"{endpoint}_doc"),
            [endpoint],
        )
    id_cols = "one_doc", "other_doc"
    return edges.select(
        least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id"), "jaccard"
    )


class _SimilarityJoin:
    """Staged intermediate results of a similarity join: document ``rows``, distinct ``sets`` and tile ``members``."""

    def __init__(
        self, documents: DataFrame, width: int, percent: int, sets_per_tile: int
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
            )
        self._texts = documents.select(
            "doc_id", "text", xxhash64("text").alias("text_hash")
        )
        self._width = width
        self._percent = percent
        self._sets_per_tile = sets_per_tile
        schema = "set_id bigint, n_shingles bigint, n_signatures bigint, repeats array<bigint>"
        self.rows = stage(
            map_texts(
                self._texts,
                _summarize_shingle_sets,
                schema,
                width,
                percent,
                keep=["doc_id", "text_hash"],
            )
        )
        self.sets = stage(
            self.rows.where(col("n_shingles") > 0)
            .groupBy("set_id")
            .agg(
                F.max("n_shingles").alias("n_shingles"),
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
            )
        )
        self._prefixes = stage(self._rarest(stage(self._shared_signatures())))
        self._hot_prefixes = detect_hot_keys(self._prefixes, "signature")
        self._leaders = stage(self._best_of_signatures())
        self.members = stage(self._with_shingles(stage(self._tiled())))

    def components(self) -> DataFrame:
        """Return ``set_id`` and its connected ``component`` label for every set that may have a match."""
        singletons = self.members.withColumn("component", col("set_id"))
        anchors = self.members.select(
            col("anchor").alias("set_id"), col("tile").alias("visited")
        ).distinct()
        initial_assignments = singletons.drop("shingles")
        remote_anchors = stage(
            lookup_join(anchors, initial_assignments, ["set_id"], "inner").where(
                col("visited") != col("tile")
            )
        )
        probe_sets = lookup_join(
            remote_anchors,
            self._shingles_of(remote_anchors, "set_id"),
            ["set_id"],
            "inner",
        )
        local_rows = _as_build_side(singletons, lit(0), seeking=True).union(
            _as_probe_side(probe_sets, lit(0))
        )
        assignments = stage(
            _merge_components(
                initial_assignments, self._search(local_rows, spanning=True)
            )
        )
        cross_tile_edges = self._search(self._visits(assignments), spanning=True)
        return _merge_components(assignments, cross_tile_edges).select(
            "set_id", "component"
        )

    def links(self) -> DataFrame:
        """Return all edges between matching sets. Some appear in both directions."""
        singletons = self.members.withColumn("component", col("set_id"))
        local_rows = _as_build_side(singletons, lit(-1), seeking=True)
        return self._search(
            local_rows.union(self._visits(singletons.drop("shingles"))), spanning=False
        )

    def _shared_signatures(self) -> DataFrame:
        """Return ``signature`` and ``set_id`` for signatures in at least two sets, plus a few false positives."""
        repeats = stage(
            self.rows.select(explode("repeats").alias("signature"))
            .groupBy("signature")
            .count()
        )
        hot = repeats.where(
            is_among_most_frequent(repeats, "count", MOST_HOT_SIGNATURES)
        ).toArrow()["signature"]
        # A set has 2 ** level signatures at each of its levels, so each bit of n_signatures is one level's count.
        level_sums = [
            F.sum(col("n_signatures").bitwiseAND(1 << level))
            for level in range(LEVEL_MASK + 1)
        ]
        totals = [total or 0 for total in self.rows.agg(*level_sums).first()]
        shards = max(
            get_shuffle_partitions(self.rows.sparkSession),
            sum(totals) // SIGNATURES_PER_SHARD,
        )
        slots = np.array(
            [
                SLOTS_PER_SHARD * shards * total // max(1, sum(totals)) + 1
                for total in totals
            ]
        )
        args = self._width, self._percent, pd.Index(hot.to_numpy()), slots, shards
        sharded = map_partitions(
            self._texts.select("text"),
            _partition_signatures,
            f"{postings.PACKED_SCHEMA}, is_hot boolean",
            *args,
        )
        shared = per_group(
            sharded,
            ["shard"],
            _find_shared_signatures,
            "signature bigint, set_id bigint",
            col("shard"),
        )
        return shared.distinct()

    def _rarest(self, shared: DataFrame) -> DataFrame:
        """Apply a prefix filter: sets sharing k signatures still share one after each drops its k - 1 most frequent."""
        frequencies = shared.groupBy("signature").count().where(col("count") > 1)
        with_counts = _salted_join(
            shared, frequencies, detect_hot_keys(shared, "signature")
        ).join(self.sets, "set_id")
        level = signature_level("signature")
        window = Window.partitionBy("set_id", level)
        rank = row_number().over(window.orderBy(desc("count"), "signature"))
        ranked = with_counts.withColumns(
            {"rank": rank, "typicality": F.sum("count").over(window) / F.pow(2, level)}
        )
        prefixes = ranked.where(
            col("rank")
            >= min_shared_signatures(level, col("n_shingles"), self._percent)
        )
        return prefixes.select(
            "signature", "set_id", "n_shingles", "doc_id", "typicality"
        )

    def _best_of_signatures(self) -> DataFrame:
        """Pair each set with its leaders (``best``): the most typical set for each signature it shares."""
        leader = F.max(struct("typicality", "set_id")).alias("best")
        blocks = self._prefixes.groupBy("signature").agg(
            leader, count("*").alias("sets")
        )
        with_leaders = _salted_join(
            self._prefixes, blocks.where(col("sets") > 1), self._hot_prefixes
        )
        return with_leaders.select("set_id", "n_shingles", "doc_id", "best").distinct()

    def _tiled(self) -> DataFrame:
        """Assign each set to a tile by its anchor, splitting large groups across several tiles.

        The anchor is the set with the most frequent signatures, which is the original in a group of near duplicates.
        """
        anchor = F.max("best")["set_id"].alias("anchor")
        anchored = stage(
            self._leaders.groupBy("set_id", "n_shingles", "doc_id").agg(anchor)
        )
        with_parts = _salted_join(
            anchored,
            anchored.groupBy("anchor").agg(self._parts()),
            detect_hot_keys(anchored, "anchor"),
        )
        return with_parts.withColumn(
            "tile", xxhash64("anchor", pmod("set_id", "parts"))
        ).drop("parts")

    def _with_shingles(self, members: DataFrame) -> DataFrame:
        texts = KeySet(members, "doc_id").thin(self._texts)
        shingles = map_texts(
            texts, _list_shingles, "set_id bigint, shingles array<bigint>", self._width
        )
        return members.join(
            shingles.drop("doc_id").dropDuplicates(["set_id"]), "set_id"
        )

    def _shingles_of(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the shingles of members whose ``key`` is in the staged ``keys_df``. May include false positives."""
        return KeySet(keys_df, key).thin(self.members).select("set_id", "shingles")

    def _visits(self, assignments: DataFrame) -> DataFrame:
        """Replicate each set to the other tiles where it shares a signature with a set from another component.

        Only one set of each pair needs to probe, so each signature's largest component is left off the probe side.
        """
        entries = stage(self._hopeful(stage(self._contested(assignments))))
        probe_entries = entries.where(col("component") != col("largest"))
        sole_component = when(
            F.min("component") == F.max("component"), F.min("component")
        ).alias("sole")
        tiles = stage(
            entries.groupBy("signature", col("tile").alias("visited")).agg(
                sole_component
            )
        )
        probes = stage(
            tiled_skew_join(probe_entries, tiles, ["signature"])
            .where(
                (col("visited") != col("tile"))
                & ~col("sole").eqNullSafe(col("component"))
            )
            .select("set_id", "component", "n_shingles", "visited")
            .distinct()
        )
        partition_counts = probes.groupBy("visited").agg(self._parts())
        probe_sets = _salted_join(
            probes, partition_counts, detect_hot_keys(probes, "visited")
        )
        probe_sets = lookup_join(
            probe_sets, self._shingles_of(probes, "set_id"), ["set_id"]
        )
        build_sets = assignments.join(
            partition_counts.withColumnRenamed("visited", "tile"), "tile"
        )
        build_sets = build_sets.join(
            self._shingles_of(probes.withColumnRenamed("visited", "tile"), "tile"),
            "set_id",
        )
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        return _as_build_side(build_sets, all_salts, seeking=False).union(
            _as_probe_side(probe_sets, pmod("set_id", "parts"))
        )

    def _contested(self, assignments: DataFrame) -> DataFrame:
        """Return the sets of each signature that spans multiple tiles and components.

        Each row includes the signature's ``largest`` component and ``smallest`` set size.
        """
        prefixes = KeySet(self._unsettled(assignments), "set_id").thin(self._prefixes)
        entries = prefixes.select("signature", "set_id").join(assignments, "set_id")
        bound_aggs = (
            F.min("tile").alias("first"),
            F.max("tile").alias("last"),
            F.min("n_shingles").alias("smallest"),
        )
        component_stats = entries.groupBy("signature", "component").agg(
            count("*").alias("sets"), *bound_aggs
        )
        blocks = component_stats.groupBy("signature").agg(
            F.max(struct("sets", "component"))["component"].alias("largest"),
            F.min("smallest").alias("smallest"),
            ((count("*") > 1) & (F.min("first") != F.max("last"))).alias(
                "is_contested"
            ),
        )
        return _salted_join(entries, blocks.where("is_contested"), self._hot_prefixes)

    def _unsettled(self, assignments: DataFrame) -> DataFrame:
        """Stage and return the set ids of each leader whose sets span multiple tiles and components.

        All sets with a signature share its leader, so no other set can have a signature spanning tiles and components.
        """
        set_leaders = self._leaders.select("set_id", col("best.set_id").alias("leader"))
        is_split = (F.min("tile") != F.max("tile")) & (
            F.min("component") != F.max("component")
        )
        split_leaders = stage(
            set_leaders.join(assignments, "set_id")
            .groupBy("leader")
            .agg(is_split.alias("is_split"))
            .where("is_split")
        )
        return stage(
            KeySet(split_leaders, "leader")
            .thin(set_leaders)
            .select("set_id")
            .distinct()
        )

    def _hopeful(self, entries: DataFrame) -> DataFrame:
        """Prune entries whose set has too many unshared shingles to match even the signature's smallest set."""
        candidates = self.members.join(entries.select("set_id").distinct(), "set_id")
        by_shingle = candidates.select(
            "set_id", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("set_id").alias("set_id"), count("*").alias("sets")
        ).where(col("sets") == 1)
        max_overlap = col("n_shingles") - coalesce("count", lit(0))
        min_union = col("n_shingles") + greatest("smallest", max_overlap) - max_overlap
        with_counts = entries.join(unshared.groupBy("set_id").count(), "set_id", "left")
        return with_counts.where(100 * max_overlap >= self._percent * min_union)

    def _parts(self) -> Column:
        """Return an aggregate expression for the number of tile-sized partitions a group of sets needs."""
        load = greatest(
            count("*") / self._sets_per_tile, F.sum("n_shingles") / SHINGLES_PER_TILE
        )
        return ceil(load).alias("parts")

    def _search(self, df: DataFrame, spanning: bool) -> DataFrame:
        search = partial(search_tile, percent=self._percent, spanning=spanning)
        return per_group(df, ["tile", "party"], search, EDGE_SCHEMA)


def _salted_join(sets: DataFrame, table: DataFrame, hot: HotKeys) -> DataFrame:
    """Inner join on a key that a whole near-duplicate group may share, salting hot keys to spread them across tasks."""
    return salted_lookup_join(sets, table, hot, "inner", row_id="set_id")


def _as_build_side(sets: DataFrame, salt: Column, seeking: bool) -> DataFrame:
    side_flags = lit(True).alias("hosts"), lit(seeking).alias("seeks")
    return sets.select(
        "tile", salt.alias("party"), "set_id", "component", "shingles", *side_flags
    )


def _as_probe_side(sets: DataFrame, salt: Column) -> DataFrame:
    return sets.select(
        "visited", salt, "set_id", "component", "shingles", lit(False), lit(True)
    )


def _merge_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a single label to components connected by ``edges``."""
    labels = label_components(edges, "one", "other").toDF("component", "name")
    return (
        lookup_join(sets, labels, ["component"])
        .withColumn("component", coalesce("name", "component"))
        .drop("name")
    )


def _summarize_shingle_sets(texts: pa.Array, width: int, percent: int) -> Sequence:
    """Return each text's set id, shingle count and signature count, along with candidate hot signatures.

    Candidates are signatures that occur at least three times in the slice. They are emitted once, in its first row.
    """
    sets = ShingleSets.of(texts, width)
    signatures, row_idx = sets.signatures(percent)
    signatures.sort()
    repeats = np.unique(signatures[2:][signatures[2:] == signatures[:-2]])
    repeats_col = to_lists(repeats, np.append(0, np.full(len(texts), len(repeats))))
    return (
        sets.ids(),
        sets.sizes,
        np.bincount(row_idx, minlength=len(texts)),
        repeats_col,
    )


def _partition_signatures(
    batches: Iterator[pa.RecordBatch],
    width: int,
    percent: int,
    hot: pd.Index,
    slots: np.ndarray,
    shards: int,
) -> Iterator[Sequence]:
    """Assign each signature to a shard. Hot signatures are assumed to be shared and are salted by set id.

    A set's id is sent to every shard that receives one of its signatures, so those signatures are co-located: each
    level is hashed into its own number of ``slots``, and each shard covers an equal range of consecutive slots.
    """
    slot_offsets = sizes_to_offsets(slots)
    for batch in slice_batches(batches):
        sets = ShingleSets.of(batch["text"], width)
        ids = sets.ids()
        signatures, row_idx = sets.signatures(percent)
        is_hot = hot.get_indexer(signatures) >= 0
        is_duplicate = pd.Index(ids).duplicated()[row_idx]
        level = signatures & LEVEL_MASK
        slot = slot_offsets[level] + postings.assign_shards(
            np.where(is_hot, signatures ^ ids[row_idx], signatures), slots[level]
        )
        shard = slot * shards // slot_offsets[-1]
        for hot_flag in (False, True):
            mask = (is_hot == hot_flag) & ~is_duplicate
            columns = postings.pack(shard[mask], signatures[mask], row_idx[mask], ids)
            yield *columns, np.full(len(columns[0]), hot_flag)


def _find_shared_signatures(packed: pa.Table) -> Sequence:
    signatures, offsets, packed_ids = postings.unpack(packed)
    is_hot = np.repeat(
        packed["is_hot"].to_numpy(), pc.list_value_length(packed["keys"]).to_numpy()
    )
    order = np.argsort(signatures)
    signatures = signatures[order]
    set_ids = np.repeat(packed_ids, np.diff(offsets))[order]
    is_hot = is_hot[order]
    is_run_start = run_start_mask(signatures, set_ids)
    signatures = signatures[is_run_start]
    set_ids = set_ids[is_run_start]
    is_hot = is_hot[is_run_start]
    run_lengths = np.diff(run_offsets(signatures))
    is_shared = is_hot | np.repeat(run_lengths > 1, run_lengths)
    return signatures[is_shared], set_ids[is_shared]


def _list_shingles(texts: pa.Array, width: int) -> Sequence:
    sets = ShingleSets.of(texts, width)
    return sets.ids(), to_lists(sets.hashes.view(np.int64), sets.bounds)
