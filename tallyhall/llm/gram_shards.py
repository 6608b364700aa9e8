"""Sharded n-gram counts for a corpus, and the join that looks up the n-grams of other texts in them.

N-grams are sharded by their pivot, the second-to-last word. An n-gram's contexts and its suffixes down to bigrams have
the same pivot, so a shard stores only the highest-order n-grams and derives the rest. A skewed pivot is split across
several shards by the preceding word. As a result, two kinds of counts are incomplete within a shard: unigrams, and
bigrams that start with a split pivot. The shards emit these partial counts as plain rows.

There are about as many n-grams as tokens, so they are packed for the shuffle, with common words dictionary-encoded.
Large inputs are shuffled in a few passes, one per range of shards. Neither the layout nor the passes affect results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, islice, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    octet_length,
    posexplode,
    struct,
)

from tallyhall.llm import postings, totals
from tallyhall.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    from_lists,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_binary,
)
from tallyhall.llm.grams import (
    WEIGHT_UNIT,
    ngrams_ending_at,
    ngram_keys,
    padded_word_hashes,
)
from tallyhall.llm.sampling import is_among_most_frequent
from tallyhall.llm.tasks import map_partitions, slice_batches
from tallyhall.plans.scratch import stage, staged_briefly

TOKENS_PER_SHARD = 600_000

# Maximum size of a pivot split, as a fraction of a shard and of all tokens. Keeps tasks and passes balanced.
MOST_OF_A_SHARD = 0.5
MOST_OF_ALL = 0.01

TEXT_BYTES_PER_PASS = 128 << 20
MOST_PASSES = 5

# A shard gets one replica per this many bytes of text looked up in it, which bounds the work per task.
TEXT_BYTES_PER_COPY = 32 << 20

# Dictionary size. Only words that repeat within a group of slices are eligible; all others are shuffled as raw hashes.
CODED_WORDS = 1 << 18
SLICES_PER_TALLY = 8

_PACKED_SCHEMA = "n_grams bigint, codes binary, rare binary"


@dataclass(frozen=True)
class ShardLayout:
    """N-gram extraction settings, the dictionary of ``common`` words, and the shard count of each ``split`` pivot."""

    order: int
    longest_loop: int
    shards: int
    common: pd.Index
    split: pd.Series

    def place(
        self, texts: pa.Array, shards: range
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded word hashes, and the end position, shard and text index of each n-gram in ``shards``."""
        padded, starts, n_tokens = padded_word_hashes(
            texts, self.order, self.longest_loop
        )
        words = padded.view(np.int64)
        positions = concat_ranges(starts, n_tokens)
        pivots = words[positions - 1 % self.order]
        shard = postings.assign_shards(pivots, self.shards)
        split_idx = self.split.index.get_indexer(pivots)
        skewed = np.flatnonzero(split_idx >= 0)
        salt = (
            words[positions[skewed] - 2 % self.order]
            % self.split.to_numpy()[split_idx[skewed]]
        )
        shard[skewed] = (shard[skewed] + salt) % self.shards
        selected = np.flatnonzero((shard >= shards.start) & (shard < shards.stop))
        return (
            padded,
            positions[selected],
            shard[selected],
            offsets_to_segment_ids(
                np.searchsorted(selected, sizes_to_offsets(n_tokens))
            ),
        )

    def pack(self, ngrams: np.ndarray, offsets: np.ndarray) -> Sequence:
        """Encode n-grams as `_PACKED_SCHEMA` columns, with one row per pair of consecutive offsets."""
        codes = (
            (self.common.get_indexer(ngrams.ravel()) + 1)
            .astype(np.int32)
            .reshape(ngrams.shape)
        )
        # The high bytes of the codes are mostly zero, so splitting into byte planes improves compression.
        planes = np.stack([(codes >> shift).astype(np.uint8) for shift in (0, 8, 16)])
        rows = [slice(*bounds) for bounds in pairwise(offsets)]
        packed = [
            pa.compress(planes[..., row].ravel(), "zstd", asbytes=True) for row in rows
        ]
        return (
            np.diff(offsets),
            packed,
            [ngrams[:, row][codes[:, row] == 0].tobytes() for row in rows],
        )

    def unpack(self, batch: pa.RecordBatch) -> np.ndarray:
        """Decode packed rows into a single array of n-grams."""
        chunks = [np.empty((self.order, 0), np.int64)]
        for row in batch.select(["n_grams", "codes", "rare"]).drop_null().to_pylist():
            planes = pa.decompress(
                row["codes"], 3 * self.order * row["n_grams"], "zstd", asbytes=True
            )
            low, middle, high = np.frombuffer(planes, np.uint8).reshape(3, -1)
            codes = low | middle.astype(np.int32) << 8 | high.astype(np.int32) << 16
            words = self._words.take(codes)
            words[codes == 0] = np.frombuffer(row["rare"], np.int64)
            chunks.append(words.reshape(self.order, -1))
        return np.hstack(chunks)

    @cached_property
    def _words(self) -> np.ndarray:
        return np.append(0, self.common)


@dataclass(frozen=True)
class NgramShards:
    """One staged row per shard, holding its distinct highest-order n-grams and their counts."""

    layout: ShardLayout
    sent_layout: Broadcast
    rows: DataFrame

    def counts_of_counts(self) -> np.ndarray:
        """Return the number of n-grams with counts 1 to 4 for each order, excluding those with partial counts."""
        histogram = dict(
            self.rows.select(posexplode("having")).groupBy("pos").sum("col").collect()
        )
        return np.array(
            [histogram.get(pos, 0) for pos in range(4 * self.layout.order)]
        ).reshape(-1, 4)

    def partial_counts(self) -> DataFrame:
        """Return each shard's partial ``count`` and raw frequency (``seen``) for unigrams and split-pivot bigrams.

        ``word_1`` is null for unigrams. ``borrower`` is the shard id if the probability must be joined back to it.
        """
        schema = "word_0 bigint, word_1 bigint, count bigint, seen bigint, key bigint, borrower bigint"
        return map_partitions(
            self.rows, _emit_shard_statistics, schema, self.sent_layout
        )


@dataclass(frozen=True)
class Smoothing:
    """The per-order ``discounts`` and lower-order probabilities needed to convert shard counts into weights.

    Probabilities of ``common`` words are broadcast. The rest are in ``borrowed``, with one staged row per shard.
    """

    discounts: np.ndarray
    common: Broadcast
    borrowed: DataFrame

    @classmethod
    def of(
        cls, shards: NgramShards, discounts: np.ndarray, probabilities: DataFrame
    ) -> "Smoothing":
        """Distribute unigram and split-pivot bigram probabilities (``key``, ``lower``) to the shards that need them."""
        required_keys = (
            shards.partial_counts()
            .select("key", col("borrower").alias("shard"))
            .dropna()
        )
        prob_list = collect_list(struct("key", "lower")).alias("lent")
        shard_probs = (
            required_keys.join(probabilities, "key").groupBy("shard").agg(prob_list)
        )
        common_probs = map_partitions(
            probabilities,
            _filter_common_words,
            "key bigint, lower double",
            shards.sent_layout,
        ).toArrow()
        sc = probabilities.sparkSession.sparkContext
        common_bc = sc.broadcast(
            pd.Series(common_probs["lower"].to_numpy(), common_probs["key"].to_numpy())
        )
        return cls(
            discounts,
            common_bc,
            stage(
                shard_probs.selectExpr(
                    "shard", "lent.key AS keys", "lent.lower AS lowers"
                )
            ),
        )


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one order. ``suffix`` is the index of each one's suffix in the level below."""

    grams: np.ndarray
    counts: np.ndarray
    seen: np.ndarray
    is_whole: np.ndarray
    suffix: np.ndarray | None


def count_ngrams(
    texts: DataFrame, order: int, longest_loop: int, tokens_per_shard: int
) -> NgramShards:
    """Count all n-grams in the ``text`` column. The input is scanned several times and should be staged."""
    layout = _plan_shard_layout(texts, order, longest_loop, tokens_per_shard)
    layout_bc = texts.sparkSession.sparkContext.broadcast(layout)
    schema = f"shard bigint, {_PACKED_SCHEMA}, counts binary"
    staged_passes = []
    for shards in _passes(
        layout, texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    ):
        sharded = map_partitions(texts, _partition_ngrams, schema, layout_bc, shards)
        shuffled = sharded.repartitionById(
            len(shards), (col("shard") - shards.start).cast("int")
        )
        staged_passes.append(
            stage(
                map_partitions(
                    shuffled,
                    _count,
                    f"{schema}, tokens bigint, having array<bigint>",
                    layout_bc,
                )
            )
        )
    return NgramShards(layout, layout_bc, reduce(DataFrame.union, staged_passes))


def add_weights(
    running_totals: DataFrame,
    texts: DataFrame,
    text_bytes: int,
    ngram_shards: NgramShards,
    smoothing: Smoothing,
) -> DataFrame:
    """Add the n-gram weights of each ``text`` to the packed `totals` of its ``owner``, skipping partial counts.

    Each pass stages the running totals for the next, so an owner has one total regardless of the number of passes.
    """
    layout = ngram_shards.layout
    layout_bc = ngram_shards.sent_layout
    groups = totals.estimate_num_groups(text_bytes)
    shard_sizes = ngram_shards.rows.select("shard", "tokens").toArrow()
    tokens = (
        np.bincount(
            shard_sizes["shard"].to_numpy(),
            shard_sizes["tokens"].to_numpy(),
            layout.shards,
        )
        + 1
    )
    n_replicas = np.ceil(
        tokens / tokens.sum() * text_bytes / TEXT_BYTES_PER_COPY
    ).astype(np.int64)
    model = ngram_shards.rows.drop("tokens", "having").unionByName(
        smoothing.borrowed, allowMissingColumns=True
    )
    schema = f"task bigint, {_PACKED_SCHEMA}, owners array<bigint>, sizes array<int>"
    for shards in _passes(layout, text_bytes):
        task_offsets = sizes_to_offsets(n_replicas[shards])
        replicas = pa.table(
            {
                "shard": shards.start + offsets_to_segment_ids(task_offsets),
                "task": np.arange(task_offsets[-1]),
            }
        )
        build_side = model.where(col("shard").between(shards[0], shards[-1]))
        build_side = build_side.join(
            broadcast(texts.sparkSession.createDataFrame(replicas)), "shard"
        )
        # Replace null arrays with empty ones: Spark takes quadratic time to convert a run of null arrays to Arrow.
        copartitioned = (
            build_side.unionByName(
                map_partitions(
                    texts,
                    _build_lookup_requests,
                    schema,
                    layout_bc,
                    shards,
                    task_offsets,
                ),
                allowMissingColumns=True,
            )
            .withColumns(
                {
                    name: coalesce(name, array())
                    for name in ("owners", "sizes", "keys", "lowers")
                }
            )
            .repartitionById(len(replicas), col("task").cast("int"))
            .sortWithinPartitions(col("shard").isNull())
        )
        pass_totals = map_partitions(
            copartitioned,
            _probe_shard,
            totals.PACKED_SCHEMA,
            layout_bc,
            smoothing.discounts,
            smoothing.common,
            groups,
        )
        running_totals = stage(
            totals.sum_by_owner(pass_totals.union(running_totals), groups)
        )
    return running_totals


def _plan_shard_layout(
    texts: DataFrame, order: int, longest_loop: int, tokens_per_shard: int
) -> ShardLayout:
    pivot_counts = map_partitions(
        texts, _count_pivot_words, "word bigint, count bigint", longest_loop
    )
    with staged_briefly(
        pivot_counts.groupBy("word").agg(F.sum("count").alias("count"))
    ) as counts:
        n_tokens = counts.agg(F.sum("count")).first()[0] or 1
        word_counts = counts.dropna()
        top_words = word_counts.where(
            is_among_most_frequent(word_counts, "count", CODED_WORDS)
        ).toArrow()
    common = pd.Series(
        top_words["count"].to_numpy(), top_words["word"].to_numpy()
    ).sort_values(ascending=False)
    n_shards = ceil(n_tokens / tokens_per_shard)
    max_split_size = min(MOST_OF_A_SHARD * tokens_per_shard, MOST_OF_ALL * n_tokens)
    n_splits = np.ceil(common / max_split_size).clip(upper=n_shards).astype(np.int64)
    return ShardLayout(
        order, longest_loop, n_shards, common.index, n_splits[n_splits > 1]
    )


def _passes(layout: ShardLayout, text_bytes: int) -> list[range]:
    n_passes = min(ceil(text_bytes / TEXT_BYTES_PER_PASS), MOST_PASSES, layout.shards)
    return [
        range(*bounds)
        for bounds in pairwise(
            layout.shards * i // n_passes for i in range(n_passes + 1)
        )
    ]


def _count_pivot_words(
    batches: Iterator[pa.RecordBatch], longest_loop: int
) -> Iterator[Sequence]:
    """Yield pivot counts per group of slices. Pivots that occur once are counted together under a null key."""
    padded = (
        padded_word_hashes(batch["text"], 1, longest_loop)
        for batch in slice_batches(batches)
    )
    slice_counts = (
        np.unique(words[concat_ranges(starts - 1, sizes)], return_counts=True)
        for words, starts, sizes in padded
    )
    while chunks := [
        (words.view(np.int64)[None], counts)
        for words, counts in islice(slice_counts, SLICES_PER_TALLY)
    ]:
        (words,), counts = _merge_ngram_counts(chunks)
        yield words[counts > 1], counts[counts > 1]
        yield [None], [np.count_nonzero(counts == 1)]


def _filter_common_words(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[Sequence]:
    for batch in batches:
        yield batch.filter(
            layout.common.get_indexer(batch["key"].to_numpy()) >= 0
        ).columns


def _deduplicate_ngrams(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index and total count of each distinct n-gram, and the inverse index of each input n-gram."""
    inverse, keys = pd.factorize(ngram_keys(ngrams))
    unique_idx = np.empty(len(keys), np.int64)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, np.bincount(inverse, counts).astype(np.int64), inverse


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        padded, positions, shard, _ = layout.place(batch["text"], shards)
        ngrams = ngrams_ending_at(padded, positions, layout.order)
        unique_idx, counts, _ = _deduplicate_ngrams(ngrams)
        by_shard = np.argsort(shard[unique_idx])
        sorted_idx = unique_idx[by_shard]
        offsets = run_offsets(shard[sorted_idx])
        yield shard[sorted_idx[offsets[:-1]]], *layout.pack(
            ngrams.take(sorted_idx, 1), offsets
        ), to_binary(counts[by_shard], offsets)


def _merge_ngram_counts(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.hstack, zip(*chunks))
    chunks.clear()
    unique_idx, counts, _ = _deduplicate_ngrams(ngrams, counts)
    return ngrams.take(unique_idx, 1), counts


def _count(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[Sequence]:
    """Aggregate one shard's counts incrementally, so duplicate n-grams do not accumulate in memory."""
    chunks = []
    for batch in batches:
        shard = batch["shard"][0].as_py()
        chunks.append((layout.unpack(batch), from_binary(batch["counts"], "i8")[0]))
        if sum(len(counts) for _, counts in chunks[1:]) > max(
            len(chunks[0][1]), TOKENS_PER_SHARD
        ):
            chunks = [_merge_ngram_counts(chunks)]
    if chunks:
        ngrams, counts = _merge_ngram_counts(chunks)
        # Sort by pivot, since runs of equal pivots compress very well on disk.
        by_pivot = np.argsort(ngrams[1 % layout.order])
        offsets = np.array([0, len(counts)])
        ngrams, counts = ngrams.take(by_pivot, 1), counts[by_pivot]
        complete_counts = (
            level.counts[level.is_whole]
            for level in _build_levels(ngrams, counts, layout)
        )
        counts_of_counts = [
            np.count_nonzero(level_counts == k)
            for level_counts in complete_counts
            for k in (1, 2, 3, 4)
        ]
        yield [shard], *layout.pack(ngrams, offsets), to_binary(counts, offsets), [
            counts.sum()
        ], [counts_of_counts]


def _build_levels(
    ngrams: np.ndarray, counts: np.ndarray, layout: ShardLayout
) -> list[_NgramLevel]:
    """Build one level per order, lowest first. Lower orders use continuation counts (distinct preceding words)."""
    levels, raw_counts = [], counts
    while len(ngrams) > 1:
        is_complete = (
            layout.split.index.get_indexer(ngrams[1]) < 0
            if len(ngrams) == 2
            else np.ones(len(counts), bool)
        )
        unique_idx, suffix_raw_counts, suffix_idx = _deduplicate_ngrams(
            ngrams[:-1], raw_counts
        )
        levels.append(_NgramLevel(ngrams, counts, raw_counts, is_complete, suffix_idx))
        ngrams = ngrams[:-1].take(unique_idx, 1)
        raw_counts = suffix_raw_counts
        counts = np.bincount(suffix_idx[is_complete], minlength=len(unique_idx))
    return [
        _NgramLevel(ngrams, counts, raw_counts, np.zeros(len(counts), bool), None),
        *reversed(levels),
    ]


def _emit_shard_statistics(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[Sequence]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        levels = _build_levels(
            layout.unpack(row), from_binary(row["counts"], "i8")[0], layout
        )[:2]
        for order, level in enumerate(levels, 1):
            ngrams, counts, raw_counts = (
                column.compress(~level.is_whole, -1) for column in level[:3]
            )
            keys = ngram_keys(ngrams)
            skip_lookup = (
                (order == layout.order)
                | (counts == 0)
                | (layout.common.get_indexer(keys) >= 0)
            )
            requesting_shard = pa.array(
                np.full(len(keys), row["shard"][0].as_py()), mask=skip_lookup
            )
            yield ngrams[0], (
                ngrams[1] if order == 2 else pa.nulls(len(keys))
            ), counts, raw_counts, keys, requesting_shard


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    shards: range,
    tasks: np.ndarray,
) -> Iterator[Sequence]:
    """Pack the n-grams of each slice and route them to one of the tasks holding a replica of their shard."""
    for batch in slice_batches(batches):
        padded, positions, shard, row_idx = layout.place(batch["text"], shards)
        owners = batch["owner"].to_numpy()
        shard, *owner_runs, position_lists = postings.pack(
            shard - shards.start, positions, row_idx, owners
        )
        positions, offsets = from_lists(position_lists)
        task = tasks[shard] + owners[0] % np.diff(tasks)[shard]
        yield task, *layout.pack(
            ngrams_ending_at(padded, positions, layout.order), offsets
        ), *owner_runs


def _compute_shard_weights(
    shard_rows: pa.RecordBatch,
    layout: ShardLayout,
    discounts: np.ndarray,
    common: pd.Series,
) -> Iterator[tuple]:
    """Yield (slice of a highest-order n-gram, keys, weights) for a shard's n-grams and contexts at each order."""
    levels = _build_levels(
        layout.unpack(shard_rows), from_binary(shard_rows["counts"], "i8")[0], layout
    )
    global_probs = pd.concat(
        [
            common,
            pd.Series(
                from_lists(shard_rows["lowers"])[0], from_lists(shard_rows["keys"])[0]
            ),
        ]
    )
    probs = global_probs.reindex(levels.pop(0).grams[0]).to_numpy()
    for order, order_discounts in enumerate(discounts[1:], 2):
        ngrams, counts, _, is_complete, suffix_idx = levels.pop(0)
        keys = ngram_keys(ngrams)
        discount = order_discounts[np.minimum(counts, 3) - 1]
        contexts, context_totals, context_idx = _deduplicate_ngrams(ngrams[1:], counts)
        backoff_weights = np.bincount(context_idx, discount) / context_totals
        backoff_probs = backoff_weights[context_idx] * probs[suffix_idx]
        probs = (counts - discount) / context_totals[context_idx] + backoff_probs
        probs[~is_complete] = global_probs.reindex(keys[~is_complete]).to_numpy()
        yield slice(0, order), keys[is_complete], np.log(probs / backoff_probs)[
            is_complete
        ]
        yield slice(1, order), ngram_keys(ngrams[1:])[
            contexts[is_complete[contexts]]
        ], np.log(backoff_weights[is_complete[contexts]])


def _probe_shard(
    batches: Iterator[pa.RecordBatch],
    layout: ShardLayout,
    discounts: np.ndarray,
    common: pd.Series,
    groups: int,
) -> Iterator[Sequence]:
    """Hash join against one shard replica: buffer its rows, which arrive first, then stream the lookup requests."""
    build_batches = []
    for batch in batches:
        build_batches.append(batch.slice(0, len(batch) - batch["shard"].null_count))
        if batch["shard"].null_count:
            break
    else:
        return
    shard_rows = pa.RecordBatch.from_struct_array(
        pa.concat_arrays([chunk.to_struct_array() for chunk in build_batches])
    )
    hash_tables = [
        (
            word_slice,
            pd.Index(keys),
            np.append(np.rint(weights / WEIGHT_UNIT).astype(np.int64), 0),
        )
        for word_slice, keys, weights in _compute_shard_weights(
            shard_rows, layout, discounts, common
        )
    ]
    for probe_batch in chain([batch.slice(len(build_batches[-1]))], batches):
        ngrams = layout.unpack(probe_batch)
        weight_sums = np.zeros(ngrams.shape[1], np.int64)
        for word_slice, keys, weights in hash_tables:
            weight_sums += weights[keys.get_indexer(ngram_keys(ngrams[word_slice]))]
        owners, sizes = (
            from_lists(probe_batch[name])[0] for name in ("owners", "sizes")
        )
        yield totals.pack(
            owners, segment_sums(weight_sums, sizes_to_offsets(sizes)), groups
        )
