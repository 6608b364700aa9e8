"""Detection of hot keys, which have too many rows for one task. The detected keys affect plans but never results."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, when, xxhash64

from tallyhall.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.tallyhall.hotKeyRows"
MIN_HOT_KEY_ROWS = 25_000
SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The hashed hot keys of ``columns`` with their shares of all rows. Holds no more keys than shuffle partitions."""

    columns: Sequence[str]
    shares: Mapping[int, float]

    def __bool__(self) -> bool:
        return bool(self.shares)

    def matches(self) -> Column:
        """Return whether the row's key is hot. A null key can be hot, but the result is never null."""
        return xxhash64(*self.columns).isin(*self.shares)

    def portion_of(self, bucket_count: int) -> Column:
        """Return the key's proportional share of ``bucket_count``, rounded up, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {ceil(share * bucket_count)}"
            for key_hash, share in self.shares.items()
        )
        return when(
            self.matches(), expr(f"map({map_entries})")[xxhash64(*self.columns)]
        ).otherwise(1)


def get_hot_key_threshold(spark: SparkSession, row_count: float) -> float:
    """Return how many rows, out of ``row_count``, make a key hot.

    Defaults to the average shuffle partition size, with a floor of ``MIN_HOT_KEY_ROWS``.
    """
    configured = spark.conf.get(HOT_KEY_SETTING, None)
    return (
        int(configured)
        if configured
        else max(MIN_HOT_KEY_ROWS, row_count / get_shuffle_partitions(spark))
    )


def detect_hot_keys(
    df: DataFrame,
    *columns: str,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> HotKeys:
    """Detect the hot keys of ``columns`` from a sample. Sampling scans ``df``, so it should be materialized.

    Expensive transformations needed to produce the key columns belong in ``derive``, which runs only on the sample.
    """
    spark = df.sparkSession
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / get_hot_key_threshold(spark, 0))
    key_counts = (
        derive(df.sample(fraction, seed=0))
        .select(xxhash64(*columns).alias("hash"))
        .rollup("hash")
        .count()
    )
    top_counts = key_counts.orderBy(desc("count")).limit(
        get_shuffle_partitions(spark) + 1
    )
    estimates = {key_hash: count / fraction for key_hash, count in top_counts.collect()}
    total_rows = estimates.pop(None, 0)
    threshold = get_hot_key_threshold(spark, total_rows)
    return HotKeys(
        columns,
        {
            key_hash: size / total_rows
            for key_hash, size in estimates.items()
            if size >= threshold
        },
    )
