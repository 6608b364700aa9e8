"""Symbol vocabulary for the network's inputs and targets, built from word counts over the whole corpus.

The most frequent words each get their own symbol. Every other word is hashed to a shared symbol by its stem (a fixed
prefix) and gets a share of that symbol's probability proportional to its count. Counts of the more frequent words are
collected for broadcast, and the rest stay in a table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhall.llm.sampling import is_among_most_frequent
from tallyhall.llm.tasks import map_partitions, slice_batches
from tallyhall.llm.words import PUNCTUATION, WHITESPACE, Words
from tallyhall.plans.scratch import stage

WORD_SYMBOLS = 3072
STEM_SYMBOLS = 1024
STEM_BYTES = 3


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from words to their ``symbol`` and their ``log_share`` of that symbol's probability.

    Both arrays have one entry per word in ``words``, then one per stem for an out-of-vocabulary (OOV) word with a
    count of 1. Symbols are numbered by descending ``frequency``.
    """

    words: pd.Index
    symbol: np.ndarray
    log_share: np.ndarray
    frequency: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's symbol and log-share (assuming a count of 1 for OOV words), and the text offsets."""
        _, entry_ids, offsets = self.entries(texts)
        return self.symbol[entry_ids], self.log_share[entry_ids], offsets

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash and index into ``symbol`` and ``log_share``, and the text offsets."""
        hashes, stems, offsets = _hash_words_and_stems(texts)
        word_ids = self.words.get_indexer(hashes)
        return (
            hashes,
            np.where(word_ids >= 0, word_ids, len(self.words) + stems),
            offsets,
        )


def build_vocabulary(
    documents: DataFrame, most_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Count all words in ``text``; return a vocabulary of up to ``most_words`` and ``word, uses`` for the rest.

    Words that occur once are omitted from the table, since a word missing from both defaults to a count of 1.
    """
    partial_counts = map_partitions(
        documents.select("text"), _count_words, "word bigint, stem int, uses bigint"
    )
    counts = stage(
        partial_counts.groupBy("word", "stem").agg(F.sum("uses").alias("uses"))
    )
    in_vocab = is_among_most_frequent(counts, "uses", most_words)
    vocab_words = (
        counts.where(in_vocab)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    oov_by_stem = counts.where(~in_vocab).groupBy("stem").agg(F.sum("uses")).toArrow()

    # Add a pseudocount of 1 per stem to reserve probability mass for unseen words.
    oov_counts = np.ones(STEM_SYMBOLS)
    oov_counts[oov_by_stem[0].to_numpy()] += oov_by_stem[1].to_numpy()
    entry_counts = np.append(vocab_words["uses"].to_numpy(), oov_counts)
    rank = np.arange(len(vocab_words))
    symbols = np.append(
        np.where(rank < WORD_SYMBOLS, STEM_SYMBOLS + rank, vocab_words["stem"]),
        np.arange(STEM_SYMBOLS),
    )
    frequency = np.bincount(symbols, entry_counts, WORD_SYMBOLS + STEM_SYMBOLS)
    log_share = np.log(
        np.append(entry_counts[: len(vocab_words)], np.ones(STEM_SYMBOLS))
        / frequency[symbols]
    )
    order = np.argsort(-frequency, kind="stable")
    remapped_symbols = np.argsort(order).astype(np.int16)[symbols]
    vocabulary = Vocabulary(
        pd.Index(vocab_words["word"].to_numpy()),
        remapped_symbols,
        log_share,
        frequency[order],
    )
    return vocabulary, counts.where(~in_vocab & (col("uses") > 1)).select(
        "word", "uses"
    )


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts, WHITESPACE + PUNCTUATION)
    hashes = words.hashes()
    prefix_hashes = hashes.copy()
    has_stem, stems = words.stems(STEM_BYTES)
    prefix_hashes[has_stem] = stems
    return (
        hashes.view(np.int64),
        prefix_hashes.view(np.int64) % STEM_SYMBOLS,
        words.bounds,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        hashes, stems, _ = _hash_words_and_stems(batch["text"])
        word_ids, unique_hashes = pd.factorize(hashes)
        stem_by_word = np.empty_like(unique_hashes)
        stem_by_word[word_ids] = stems
        yield unique_hashes, stem_by_word, np.bincount(word_ids)
