"""Interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998), stored as tables.

Each n-gram has a single weight, such that a text's log-probability is the sum of the weights of its n-grams of all
orders, and n-grams missing from the model contribute zero (Heafield, Koehn and Lavie, 2012). Lookups are therefore
independent: document n-grams are joined to the model's shards, and each shard returns one partial sum per document.

Every n-gram in the training corpus is counted. Most weights are derived from a single shard's counts; see
`gram_shards`. For unigrams and split bigrams (those that start with a very common word), Spark aggregates the counts
across shards and joins them to their contexts and lower-order probabilities. These weights go in a separate table, and
two bounded-size structures are broadcast to reduce the input of the join against it: a cache of the most frequent
n-grams, which would skew their shards, and a Bloom filter that drops missing keys. Neither affects the results.

An n-gram cannot distinguish the third consecutive repetition of a phrase from the hundredth, so a text that repeats
common words would score as fluent. Words in a repeated run are therefore tagged with their position, and the training
corpus determines which run lengths are plausible.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    rint,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhall.llm import postings, totals
from tallyhall.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tallyhall.llm.gram_shards import (
    TOKENS_PER_SHARD,
    NgramShards,
    Smoothing,
    add_weights,
    count_ngrams,
)
from tallyhall.llm.grams import (
    ROTATION,
    WEIGHT_UNIT,
    ngrams_ending_at,
    ngram_keys,
    padded_word_hashes,
)
from tallyhall.llm.tasks import map_partitions, slice_batches
from tallyhall.llm.words import ngram_hashes
from tallyhall.plans.joins import lookup_join
from tallyhall.plans.scratch import shuffle_cleanup, stage, staged_briefly
from tallyhall.session import get_shuffle_partitions

# Discounts for counts of 1, 2 and 3+, used when they cannot be estimated from the counts of counts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

GRAMS_PER_SHARD = 250_000
FREQUENT_SLOTS = 1 << 19
MOST_FILTER_WORDS = 1 << 22
GRAMS_PER_FILTER_WORD = 4

# Shards get one replica per this many bytes of text per n-gram, which bounds the lookups each replica serves.
TEXT_BYTES_PER_GRAM = 256

_FILTER_SHIFTS = (34, 40, 46, 52, 58)
_ANSWER_SCHEMA = "owner bigint, weight bigint, tokens bigint, family bigint"


@dataclass(frozen=True)
class KneserNeyModel:
    """Trained model: ``weights`` (``key, weight, seen``) for unigrams and split bigrams, and ``shards`` for the rest.

    ``token_cost`` is a constant per-token penalty, and ``training`` holds the ``text_hash`` of each training text.
    """

    order: int
    longest_loop: int
    weights: DataFrame
    token_cost: float
    training: DataFrame
    shards: NgramShards
    smoothing: Smoothing


def train_kneser_ney(
    trusted: DataFrame,
    order: int = 3,
    *,
    longest_loop: int = 4,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> KneserNeyModel:
    """Train a model on all distinct, non-empty ``text`` values, without sampling or truncation.

    Text is split on ASCII whitespace and A-Z is lowercased. End of text is a token. All unknown words map to one
    token, which gets a share of the discounted mass. With an empty corpus, every token has probability 1.
    Once a phrase of up to ``longest_loop`` words occurs twice in a row, each word that continues the repetition
    becomes a distinct token for its position in the run. Set it to 0 to use plain words as tokens.
    """
    with shuffle_cleanup(trusted.sparkSession):
        with staged_briefly(
            trusted.select("text").where(octet_length("text") > 0).distinct()
        ) as texts:
            training_hashes = stage(texts.select(xxhash64("text").alias("text_hash")))
            shards = count_ngrams(texts, order, longest_loop, tokens_per_shard)
        with staged_briefly(
            _sum_counts(shards.partial_counts(), "word_0", "word_1")
        ) as counts:
            bigrams = counts.where(col("word_1").isNotNull())
            # Continuation counts: one per distinct preceding word. The shards' counts omit the split bigrams.
            continuations = bigrams.withColumns({"count": lit(1), "seen": lit(0)})
            with staged_briefly(
                _sum_counts(
                    counts.where(col("word_1").isNull()).union(continuations), "word_0"
                )
            ) as unigrams:
                weights, token_cost, smoothing = _estimate_weights(
                    unigrams, bigrams, shards
                )
    return KneserNeyModel(
        order, longest_loop, weights, token_cost, training_hashes, shards, smoothing
    )


def score_perplexity(
    documents: DataFrame,
    model: KneserNeyModel,
    keep: Sequence[str] = ("doc_id",),
    grams_per_shard: int = GRAMS_PER_SHARD,
    frequent_slots: int = FREQUENT_SLOTS,
) -> DataFrame:
    """Return the ``keep`` columns, ``text_hash``, ``n_tokens``, ``log_prob`` (base e) and ``perplexity`` per full text.

    A null or blank text has only the end-of-text token. Rows are deduplicated on ``keep`` and ``text`` (null-safe).
    ``family`` is the minimum hash over all ``order + 2``-token shingles, which most near-duplicates of a text share.
    """
    texts = documents.select(
        *keep, "text", xxhash64(to_json(struct(*keep)), "text").alias("owner")
    )
    grouped_texts = texts.groupBy(*keep, xxhash64("text").alias("text_hash"), "owner")
    with shuffle_cleanup(documents.sparkSession):
        doc_stats = stage(
            grouped_texts.agg(
                count("*").alias("copies"), F.sum(octet_length("text")).alias("bytes")
            )
        )
        text_bytes = doc_stats.agg(F.sum("bytes")).first()[0] or 1
        lookup_args = (texts.select("owner", "text"), text_bytes)
        num_groups = totals.estimate_num_groups(text_bytes)
        with staged_briefly(
            _lookup_table_weights(*lookup_args, model, grams_per_shard, frequent_slots)
        ) as lookup_results:
            cached_scores = stage(
                lookup_results.select("owner", "weight", "tokens", "family").dropna()
            )
            weight_sums = stage(totals.sum_by_owner(lookup_results, num_groups))
        weight_sums = add_weights(
            weight_sums, *lookup_args, model.shards, model.smoothing
        )
    scored = doc_stats.join(
        _by_owner(
            cached_scores.unionByName(
                totals.unpack(weight_sums), allowMissingColumns=True
            )
        ),
        "owner",
    )
    n_tokens = expr("tokens div copies")
    log_prob = expr("weight div copies") * WEIGHT_UNIT - n_tokens * model.token_cost
    perplexity = exp(-log_prob / n_tokens).alias("perplexity")
    metrics = n_tokens.alias("n_tokens"), log_prob.alias("log_prob"), perplexity
    return scored.select(*keep, "text_hash", *metrics, "family")


def _sum_counts(counts: DataFrame, *key_cols: str) -> DataFrame:
    return counts.groupBy(*key_cols).agg(
        F.sum("count").alias("count"), F.sum("seen").alias("seen")
    )


def _estimate_weights(
    unigrams: DataFrame, bigrams: DataFrame, shards: NgramShards
) -> tuple[DataFrame, float, Smoothing]:
    """Return the staged unigram and split-bigram weights, the per-token cost, and the shards' smoothing parameters."""
    count_of_counts_aggs = [count_if(col("count") == k) for k in (1, 2, 3, 4)]
    vocab_size, total, *unigram_counts_of_counts = unigrams.agg(
        count("*"), F.sum("count"), *count_of_counts_aggs
    ).first()
    counts_of_counts = np.pad(shards.counts_of_counts(), ((0, 1), (0, 0)))
    counts_of_counts[:2] += [
        unigram_counts_of_counts,
        bigrams.agg(*count_of_counts_aggs).first(),
    ]
    discounts = np.array(
        [_estimate_discounts(row) for row in counts_of_counts.tolist()]
    )

    discounted_mass = discounts[0] @ [
        *unigram_counts_of_counts[:2],
        vocab_size - sum(unigram_counts_of_counts[:2]),
    ]
    unknown_prob = float(discounted_mass / total if total else 1) / (vocab_size + 1)
    unigrams = _interpolate_probabilities(
        unigrams.withColumn("discount", _discount_for_count(discounts[0])),
        lit(total or 1),
        lit(unknown_prob),
    )
    bigrams = bigrams.withColumn("discount", _discount_for_count(discounts[1]))
    context_aggs = F.sum("count").alias("total"), (
        F.sum("discount") / F.sum("count")
    ).alias("spare")
    contexts = bigrams.groupBy("word_1").agg(*context_aggs)
    bigrams = lookup_join(
        lookup_join(bigrams, broadcast(contexts), ["word_1"]),
        unigrams.select("word_0", "lower"),
        ["word_0"],
    )
    bigrams = _interpolate_probabilities(
        bigrams, col("total"), col("spare") * col("lower")
    )
    unigram_weights = unigrams.select(
        _ngram_key(["word_0"]).alias("key"), "lower", "weight", "seen"
    )
    with staged_briefly(
        unigram_weights.union(
            bigrams.select(_ngram_key(["word_0", "word_1"]), "lower", "weight", "seen")
        )
    ) as ngrams:
        smoothing = Smoothing.of(shards, discounts[:-1], ngrams.select("key", "lower"))
        weights_by_key = (
            ngrams.drop("lower")
            .union(contexts.select(_ngram_key(["word_1"]), F.log("spare"), lit(0)))
            .groupBy("key")
        )
        quantized_weight = (
            rint(F.sum("weight") / WEIGHT_UNIT).cast("long").alias("weight")
        )
        return (
            stage(weights_by_key.agg(quantized_weight, F.sum("seen").alias("seen"))),
            -log(unknown_prob),
            smoothing,
        )


def _interpolate_probabilities(
    counts: DataFrame, total: Column, backoff_prob: Column
) -> DataFrame:
    """Add each n-gram's probability as ``lower`` (for the next order) and its log-ratio to backoff as ``weight``."""
    probability = (col("count") - col("discount")) / total + backoff_prob
    return counts.withColumns(
        {"lower": probability, "weight": F.log(probability / backoff_prob)}
    )


def _estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if all(counts_of_counts):
        base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimates = [
            k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return FALLBACK_DISCOUNTS


def _discount_for_count(discounts: np.ndarray) -> Column:
    d1, d2, d3_plus = discounts.tolist()
    return when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)


def _lookup_table_weights(
    texts: DataFrame,
    text_bytes: int,
    model: KneserNeyModel,
    grams_per_shard: int,
    frequent_slots: int,
) -> DataFrame:
    """Return each text's token count, family and cached unigram/split-bigram weight, plus packed sums for the rest."""
    num_ngrams = max(1, model.weights.count())
    num_shards = ceil(num_ngrams / grams_per_shard)
    num_replicas = ceil(text_bytes / (num_ngrams * TEXT_BYTES_PER_GRAM))
    filters = _build_frequent_ngram_cache(
        model.weights, frequent_slots
    ), _build_bloom_filter(model.weights, num_ngrams)
    task_args = model.order, model.longest_loop, num_shards, *filters
    requests = map_partitions(
        texts,
        _build_lookup_requests,
        f"{postings.PACKED_SCHEMA}, {_ANSWER_SCHEMA}",
        *task_args,
    )
    replicated_weights = model.weights.select(
        pmod(shiftright("key", 32), lit(num_shards)).alias("shard"),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias("lane"),
        "key",
        "weight",
    )
    # Spark takes quadratic time to convert a run of null arrays to Arrow, so rows without requests get empty arrays.
    copartitioned = (
        replicated_weights.unionByName(
            requests.withColumn("lane", spark_partition_id() % num_replicas),
            allowMissingColumns=True,
        )
        .withColumns(
            {name: coalesce(name, array()) for name in ("owners", "sizes", "keys")}
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "shard", "lane")
        .sortWithinPartitions("shard", "lane", col("key").isNull())
    )
    return map_partitions(
        copartitioned,
        _probe_shards,
        f"{totals.PACKED_SCHEMA}, {_ANSWER_SCHEMA}",
        totals.estimate_num_groups(text_bytes),
    )


def _by_owner(answers: DataFrame) -> DataFrame:
    sum_aggs = F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens")
    return answers.groupBy("owner").agg(*sum_aggs, F.min("family").alias("family"))


def _ngram_key(word_cols: Sequence[str]) -> Column:
    """Build an n-gram key from word hashes (last word first), XORing each rotated by its distance from the end."""
    rotated = (
        shiftleft(word_col, distance * ROTATION).bitwiseOR(
            shiftrightunsigned(word_col, -distance * ROTATION)
        )
        for distance, word_col in enumerate(word_cols)
    )
    return reduce(Column.bitwiseXOR, rotated)


def _build_frequent_ngram_cache(weights: DataFrame, num_slots: int) -> np.ndarray:
    """Build a direct-mapped cache holding the key and weight of the most frequent n-gram in each slot."""
    slot = pmod("key", lit(num_slots))
    top_per_slot = weights.groupBy(slot).agg(
        F.max(struct("seen", "key", "weight")).alias("top")
    )
    entries = top_per_slot.select("top.key", "top.weight").toArrow()
    cache = np.zeros((num_slots, 2), np.int64)
    cache[entries["key"].to_numpy() % num_slots] = np.column_stack(
        [column.to_numpy() for column in entries.columns]
    )
    return cache


def _build_bloom_filter(weights: DataFrame, num_ngrams: int) -> np.ndarray:
    bloom = np.zeros(
        min(MOST_FILTER_WORDS, ceil(num_ngrams / GRAMS_PER_FILTER_WORD)), np.int64
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    block_masks = (
        weights.groupBy(pmod("key", lit(len(bloom)))).agg(bit_or(mask)).toArrow()
    )
    bloom[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return bloom


def _compute_family_keys(
    padded_hashes: np.ndarray, starts: np.ndarray, n_tokens: np.ndarray, order: int
) -> np.ndarray:
    """Return each text's minimum shingle hash.

    Shingles of this length extend back only to the previous end-of-text marker, so keys are independent of other texts.
    """
    *_, shingle_hashes = ngram_hashes(padded_hashes, order + 2)
    return np.minimum.reduceat(
        shingle_hashes[concat_ranges(starts, n_tokens)].view(np.int64),
        sizes_to_offsets(n_tokens)[:-1],
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    order: int,
    longest_loop: int,
    shards: int,
    frequent: np.ndarray,
    bloom: np.ndarray,
) -> Iterator[Sequence]:
    """Yield packed lookup requests for the shards, and one row per text with the total weight of its cache hits."""
    for batch in slice_batches(batches):
        padded_hashes, starts, n_tokens = padded_word_hashes(
            batch["text"], order, longest_loop
        )
        # The padding before a text is the context of its first word, so the last padding token has weights too.
        positions = concat_ranges(starts - 1, n_tokens + 1)
        offsets = sizes_to_offsets(n_tokens + 1)
        row_ids = offsets_to_segment_ids(offsets)
        owners = batch["owner"].to_numpy()
        ngrams = ngrams_ending_at(padded_hashes, positions, min(order, 2))
        cached_weights = 0
        pending_lookups = []
        for size in range(1, len(ngrams) + 1):
            keys = ngram_keys(ngrams[:size])
            cache_entries = frequent.take(keys % len(frequent), axis=0)
            is_cache_hit = cache_entries[:, 0] == keys
            cached_weights = cached_weights + segment_sums(
                cache_entries[:, 1] * is_cache_hit, offsets
            )
            mask = reduce(
                np.bitwise_or, (1 << (keys >> shift & 63) for shift in _FILTER_SHIFTS)
            )
            needs_lookup = ~is_cache_hit & (bloom[keys % len(bloom)] & mask == mask)
            pending_lookups.append((keys[needs_lookup], row_ids[needs_lookup]))
        lookup_keys, lookup_rows = map(np.concatenate, zip(*pending_lookups))
        requests = postings.pack(
            postings.assign_shards(lookup_keys, shards),
            lookup_keys,
            lookup_rows,
            owners,
        )
        yield *requests, *[pa.nulls(len(requests[0]))] * 4
        cached_scores = (
            owners,
            cached_weights,
            n_tokens,
            _compute_family_keys(padded_hashes, starts, n_tokens, order),
        )
        yield postings.assign_shards(owners, shards), *[
            pa.nulls(len(batch))
        ] * 3, *cached_scores


def _probe_shards(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[Sequence]:
    """Hash join each shard replica: build on its n-grams, which sort first, then probe with the streamed requests."""
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches),
        key=lambda batch: (batch["shard"][0], batch["lane"][0]),
    ):
        keys = pd.Index([], dtype=np.int64)
        weights = np.zeros(1, np.int64)
        for batch in shard_batches:
            if num_build_rows := len(batch) - batch["key"].null_count:
                keys = keys.append(pd.Index(batch["key"][:num_build_rows].to_numpy()))
                weights = np.insert(
                    weights, -1, batch["weight"][:num_build_rows].to_numpy()
                )
            if num_build_rows < len(batch):
                probe_keys, offsets, owners = postings.unpack(batch)
                packed_sums = totals.pack(
                    owners,
                    segment_sums(weights[keys.get_indexer(probe_keys)], offsets),
                    groups,
                )
                yield *packed_sums, *[pa.nulls(len(packed_sums[0]))] * 4
                cached_scores = batch.select(
                    ["owner", "weight", "tokens", "family"]
                ).drop_null()
                yield *[pa.nulls(len(cached_scores))] * 3, *cached_scores.columns


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            run_offsets(batch["shard"].to_numpy(), batch["lane"].to_numpy())
        ):
            yield batch.slice(start, end - start)
