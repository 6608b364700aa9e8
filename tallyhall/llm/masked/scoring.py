"""Masked pseudo-likelihood (Salazar, Liang, Nguyen and Kirchhoff, 2020) under a model trained on the corpus itself.

Every word is predicted from its left and right context, and a document's score is the sum of these conditional
log-probabilities. Training reads the whole corpus: in each epoch, every task trains a network replica on masked words
from all texts in its partition, and the replicas are averaged on the executors (McDonald, Hall and Mann, 2010).

Every word is scored using its own corpus count. Counts of the most frequent words are broadcast to avoid partition
skew, and all other words are joined to the counts table.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
)

from tallyhall.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    mix64,
    concat_ranges,
    segment_sums,
    to_lists,
)
from tallyhall.llm.masked.network import Adagrad, WindowNetwork
from tallyhall.llm.masked.vocabulary import Vocabulary, build_vocabulary
from tallyhall.llm.tasks import map_partitions, map_texts, slice_batches
from tallyhall.plans.joins import lookup_join
from tallyhall.plans.scratch import stage
from tallyhall.session import get_shuffle_partitions

BATCH_SIZE = 2048
LEARNING_RATE = 0.1
PARAMETERS_PER_ROW = 1 << 15

_UPDATE_SCHEMA = "part int, examples bigint, change array<float>"
_SCORE_SCHEMA = "n_tokens bigint, settled double, unlisted array<bigint>"


@dataclass(frozen=True)
class MaskedModel:
    """A bounded-size vocabulary and network, plus out-of-vocabulary word counts in ``rare_words`` (``word, uses``)."""

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame


def train_masked_model(
    documents: DataFrame,
    window_radius: int = 2,
    hidden_size: int = 24,
    epochs: int = 2,
    mask_rate: float = 0.075,
    most_words: int = 250_000,
) -> MaskedModel:
    """Train a model to predict each word in ``text`` from the ``window_radius`` words on either side.

    Text is split on ASCII whitespace and punctuation, and A-Z is lowercased. Each epoch masks a fresh ``mask_rate``
    fraction of the words in every text. A corpus without words yields a model with only stem symbols.
    Counts for up to ``most_words`` words are broadcast, and the rest are stored in a table.
    """
    vocabulary, rare_words = build_vocabulary(documents, most_words)
    network = WindowNetwork.from_frequencies(
        vocabulary.frequency, window_radius, hidden_size
    )
    intermediate_buckets = isqrt(get_shuffle_partitions(documents.sparkSession))
    for epoch in range(epochs):
        task_args = vocabulary, network, mask_rate, epoch
        updates = map_partitions(
            documents.select("text"), _train_replica, _UPDATE_SCHEMA, *task_args
        )
        for num_buckets in (intermediate_buckets, 1):
            salted_updates = updates.withColumn(
                "lane", spark_partition_id() % num_buckets
            ).repartition("part", "lane")
            updates = map_partitions(salted_updates, _sum_updates, _UPDATE_SCHEMA)
        if len(summed_updates := updates.toArrow().sort_by("part")):
            mean_delta = from_lists(summed_updates["change"])[0] / np.float32(
                summed_updates["examples"][0].as_py()
            )
            network = WindowNetwork(*network.shape, network.parameters + mean_delta)
    return MaskedModel(vocabulary, network, rare_words)


def score_pseudo_likelihood(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` (base e) and ``pseudo_perplexity`` per full text.

    Each input row yields one output row, including duplicates and null IDs. A text that is null or has no words gets 0
    tokens, a log-likelihood of 0 and a null perplexity. Identical texts score the same up to float32 rounding.
    """
    partial_scores = map_texts(
        documents, _score, _SCORE_SCHEMA, model.vocabulary, model.network
    )
    # Materialize so that both sides of the join below see the same row IDs.
    staged_scores = stage(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    oov_words = staged_scores.select("row", explode("unlisted").alias("word"))
    # The planner estimates one word per array, so without the hint it might broadcast all the exploded rows.
    oov_counts = lookup_join(
        oov_words.hint("merge"), model.rare_words, ["word"], "inner"
    )
    adjustments = oov_counts.groupBy("row").agg(F.sum(log("uses")).alias("gain"))
    log_likelihood = (col("settled") + coalesce("gain", lit(0.0))).alias(
        "pseudo_log_likelihood"
    )
    scored = staged_scores.join(adjustments, "row", "left").select(
        "doc_id", "n_tokens", log_likelihood
    )
    return scored.withColumn(
        "pseudo_perplexity", exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
    )


def _score(texts: pa.Array, vocabulary: Vocabulary, network: WindowNetwork) -> Sequence:
    """Return each text's word count, log-likelihood (assuming a count of 1 for OOV words) and OOV word hashes."""
    hashes, entry_ids, offsets = vocabulary.entries(texts)
    symbols = vocabulary.symbol[entry_ids]
    oov_positions = np.flatnonzero(entry_ids >= len(vocabulary.words))
    symbol_log_probs = network.log_probabilities(
        network.windows(symbols, offsets), symbols
    )
    partial_scores = segment_sums(
        symbol_log_probs + vocabulary.log_share[entry_ids], offsets
    )
    return (
        np.diff(offsets),
        partial_scores,
        to_lists(hashes[oov_positions], np.searchsorted(oov_positions, offsets)),
    )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    network: WindowNetwork,
    mask_rate: float,
    epoch: int,
) -> Iterator[Sequence]:
    """Train a replica on this partition and yield its parameter delta, weighted by the number of masked words."""
    optimizer = Adagrad(network, LEARNING_RATE / (1 + epoch))
    num_examples = 0
    for batch in slice_batches(batches):
        symbols, _, offsets = vocabulary.read(batch["text"])
        masked_positions = _sample_mask_positions(symbols, offsets, mask_rate, epoch)
        windows = network.windows(symbols, offsets)
        for start in range(0, len(masked_positions), BATCH_SIZE):
            minibatch = masked_positions[start : start + BATCH_SIZE]
            optimizer.step(windows[:, minibatch], symbols[minibatch])
        num_examples += len(masked_positions)
    if num_examples:
        delta = (optimizer.network.parameters - network.parameters) * np.float32(
            num_examples
        )
        starts = np.arange(0, len(delta), PARAMETERS_PER_ROW)
        yield np.arange(len(starts)), np.full(len(starts), num_examples), to_lists(
            delta, np.append(starts, len(delta))
        )


def _sample_mask_positions(
    symbols: np.ndarray, offsets: np.ndarray, mask_rate: float, epoch: int
) -> np.ndarray:
    """Sample positions to mask, in shuffled order. Hashing the text and position keeps task retries deterministic."""
    sizes = np.diff(offsets)
    seeds = mix64(
        segment_sums(symbols.astype(np.uint64), offsets) * GOLDEN_RATIO_64
        + np.uint64(epoch)
    )
    position_hashes = mix64(
        np.repeat(seeds, sizes)
        + concat_ranges(1, sizes).view(np.uint64) * GOLDEN_RATIO_64
    )
    masked_positions = np.flatnonzero(position_hashes <= mask_rate * 2.0**64)
    return masked_positions[np.argsort(position_hashes[masked_positions])]


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    example_counts = defaultdict(int)
    deltas = defaultdict(float)
    for batch in batches:
        for chunk_id, count, delta in zip(
            batch["part"].to_pylist(), batch["examples"].to_pylist(), batch["change"]
        ):
            example_counts[chunk_id] += count
            deltas[chunk_id] += delta.values.to_numpy().astype(np.float64)
    for chunk_id, delta in deltas.items():
        yield [chunk_id], [example_counts[chunk_id]], to_lists(
            delta.astype(np.float32), np.array([0, len(delta)])
        )
