"""Semi-joins and Bloom filters for filtering a large table by a set of keys without shuffling the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from tallyhall.functions.rules import false_if_null
from tallyhall.plans.joins import (
    get_broadcast_row_limit,
    lookup_join,
    salted_lookup_join,
)
from tallyhall.plans.skew import detect_hot_keys

# Four keys per 64-bit word, at five bits per key, give a false positive rate of about 0.6%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5

# A word takes about a quarter of the memory of a broadcast id.
WORDS_PER_BROADCAST_ROW = 4

# At this load a filter still rejects 80% of absent keys. Beyond it, the filter is not worth building.
MOST_KEYS_PER_WORD = 16

# If the keys span more files than this, skip file pruning and scan the whole table.
MOST_NAMED_FILES = 10_000
LARGE_SCAN_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame of ``word`` and ``bits``.

    It is built by a distributed aggregation and never has to fit on one machine.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], word_count: int) -> "BloomFilter":
        """Build a filter over the ``keys`` of ``df`` using at most ``word_count`` words."""
        words = df.groupBy(_word(keys, word_count).alias("word")).agg(
            bit_or(_bloom_mask(keys)).alias("bits")
        )
        return cls(words, word_count)

    def probe(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_col: str,
        salt_by: str | None = None,
    ) -> DataFrame:
        """Add the membership flag ``output_col``, which has occasional false positives but no false negatives.

        If the filter may be too large to broadcast, set ``salt_by`` to a row id column for salting hot keys.
        """
        words = self.words.select(
            col("word").alias("_word"), col("bits").alias("_bits")
        )
        with_word_index = df.withColumn("_word", _word(keys, self.word_count))
        if salt_by:
            probed = salted_lookup_join(
                with_word_index,
                words,
                detect_hot_keys(with_word_index, "_word"),
                row_id=salt_by,
            )
        else:
            probed = lookup_join(with_word_index, words, ["_word"])
        might_contain = false_if_null(
            col("_bits").bitwiseAND(_bloom_mask(keys)) == _bloom_mask(keys)
        )
        return probed.select(*df.columns, might_contain.alias(output_col))


class KeySet:
    """The ``keys`` of a materialized DataFrame, including nulls, with a filtering strategy chosen by key count.

    Small sets are broadcast directly. Larger sets are broadcast as a Bloom filter of bounded size, and only
    the rows that pass it are shuffled. If that filter would be saturated, a regular join is used instead.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._keys = keys
        self._values = df.select(*keys)
        self._count = self._values.count()
        if not self._is_small:
            self._values = self._values.distinct()
            self._count = self._values.count()

    def thin(self, table: DataFrame) -> DataFrame:
        """Pre-filter ``table`` without shuffling it. All matching rows are kept, but false positives may remain."""
        max_words = (
            get_broadcast_row_limit(table.sparkSession) * WORDS_PER_BROADCAST_ROW
        )
        if self._is_small:
            return lookup_join(
                table,
                broadcast(self._values),
                self._keys,
                "left_semi",
                match_nulls=True,
            )
        if self._count > max_words * MOST_KEYS_PER_WORD:
            return table
        word_count = min(self._count // KEYS_PER_WORD + 1, max_words)
        words = broadcast(BloomFilter.of(self._values, self._keys, word_count).words)
        return (
            BloomFilter(words, word_count)
            .probe(table, self._keys, "_passes")
            .filter("_passes")
            .drop("_passes")
        )

    def select_from(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` whose key is in the set."""
        candidates = self.thin(table)
        return (
            candidates
            if self._is_small
            else lookup_join(
                candidates, self._values, self._keys, "left_semi", match_nulls=True
            )
        )

    def select_from_files(self, scan: DataFrame) -> DataFrame:
        """Apply `select_from` to a plain file scan. For a large scan, first prune files by reading only the key columns.

        Duplicates mostly match recent rows, so the remaining columns are then read from only a few files.
        """
        cores = scan.sparkSession.sparkContext.defaultParallelism
        if scan.rdd.getNumPartitions() > LARGE_SCAN_TASKS_PER_CORE * cores:
            matching_files = (
                self.select_from(scan.select(*self._keys, "_metadata.file_name"))
                .select("file_name")
                .distinct()
            )
            file_names = [
                row["file_name"] for row in matching_files.take(MOST_NAMED_FILES + 1)
            ]
            if len(file_names) <= MOST_NAMED_FILES:
                scan = scan.filter(col("_metadata.file_name").isin(file_names))
        return self.select_from(scan)

    @property
    def _is_small(self) -> bool:
        return self._count <= get_broadcast_row_limit(self._values.sparkSession)


def _word(keys: Sequence[str], word_count: int) -> Column:
    return pmod(xxhash64(*keys), lit(word_count))


def _bloom_mask(keys: Sequence[str]) -> Column:
    """Build the key's bit mask. A 64-bit shift uses only the low six bits of its distance, so one hash is enough."""
    hash_expr = f"hash({', '.join(keys)})"
    return expr(
        " | ".join(
            f"shiftleft(1L, shiftright({hash_expr}, {6 * bit}))"
            for bit in range(BITS_PER_KEY)
        )
    )
