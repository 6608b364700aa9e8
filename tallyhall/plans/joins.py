"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhall.plans.skew import HotKeys
from tallyhall.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.tallyhall.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
TILE_SETTING = "spark.tallyhall.tileRows"
DEFAULT_TILE_ROWS = 1_000
SAMPLED_ROWS_PER_TILE = 20
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. That fails when ``lookup_df`` is aggregated on
    the join keys, or the result is grouped by them. A null-safe comparison partitions on derived
    expressions instead of the keys themselves, so both conditions always hold.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(keys))
    aliases = {key: f"_{key}_sought" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    match_nulls: bool = False,
    row_id: str = "id",
) -> DataFrame:
    """Run a `lookup_join` that salts the known ``hot_keys`` instead of relying on AQE.

    Each hot key gets salts in proportion to its row count. Its rows are salted by ``row_id``, and its few rows in
    ``lookup_df`` are replicated to every salt, so replication grows with the partition count, not the data size.
    """
    if not hot_keys:
        return lookup_join(df, lookup_df, hot_keys.columns, how, match_nulls)
    salt_count = hot_keys.portion_of(
        SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    salted = df.withColumn("_salt", pmod(xxhash64(row_id), salt_count).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return lookup_join(
        salted, replicated, [*hot_keys.columns, "_salt"], how, match_nulls
    ).drop("_salt")


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows to broadcast, or 0 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``row_count`` is within the limit; otherwise leave it to be shuffled."""
    return (
        broadcast(df) if row_count <= get_broadcast_row_limit(df.sparkSession) else df
    )


def get_tile_rows(spark: SparkSession) -> int:
    """Return the per-side row count above which a join key is considered hot and split into tiles."""
    return int(spark.conf.get(TILE_SETTING, str(DEFAULT_TILE_ROWS)))


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join whose keys may be skewed on either or both sides.

    The row pairs of a hot key are split into a grid of tiles: a left row is replicated to every tile of one
    grid row and a right row to every tile of one column, so each pair is joined exactly once. Only the
    hottest keys get a grid, which bounds the broadcast size; all others join in a single tile.
    Both inputs are read twice and should be materialized.
    """
    spark = left.sparkSession
    right = right.dropna(subset=list(keys))
    tile_rows = get_tile_rows(spark)
    hot_key_sizes = _estimate_hot_key_sizes(left, right, keys, tile_rows)
    collected_sizes = hot_key_sizes.collect()
    if not collected_sizes:
        return left.join(right, list(keys), how)
    broadcast_sizes = broadcast(
        spark.createDataFrame(collected_sizes, hot_key_sizes.schema)
    )

    def tile_count(size_col: str) -> Column:
        return least(
            greatest(ceil(col(size_col) / tile_rows), lit(1)),
            lit(get_shuffle_partitions(spark)),
        )

    def assign_tile(df: DataFrame, size_col: str) -> Column:
        return pmod(xxhash64(*df.columns), tile_count(size_col))

    def explode_tiles(size_col: str) -> Column:
        return explode(sequence(lit(0), tile_count(size_col) - 1))

    left_tiles = (
        lookup_join(left, broadcast_sizes, keys, match_nulls=True)
        .withColumn("_row", assign_tile(left, "_lefts"))
        .withColumn("_column", explode_tiles("_rights"))
    )
    right_tiles = lookup_join(right, broadcast_sizes, keys).select(
        *right.columns,
        explode_tiles("_lefts").alias("_row"),
        assign_tile(right, "_rights").alias("_column"),
        lit(True).alias("_met"),
    )
    joined = left_tiles.join(right_tiles, [*keys, "_row", "_column"], how)
    # A left row with no match in one tile is truly unmatched only if its key has no right rows at all.
    filtered = joined.filter(
        col("_met").isNotNull() | (coalesce("_rights", lit(0)) == 0)
    )
    return filtered.drop("_row", "_column", "_lefts", "_rights", "_met")


def _estimate_hot_key_sizes(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Estimate each hot key's row count on both sides from a sample.

    The estimates only size the grids, and a positive estimate guarantees that at least one row exists.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TILE / tile_rows)
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    return (
        tagged_keys.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(
            (count_if("_is_left") / fraction).alias("_lefts"),
            (count_if(~col("_is_left")) / fraction).alias("_rights"),
        )
        .filter(greatest("_lefts", "_rights") > tile_rows)
        .orderBy(desc(col("_lefts") + col("_rights")))
        .limit(MAX_HOT_KEYS)
    )
