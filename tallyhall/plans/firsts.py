"""First-row and top-N selection per group, without shuffling an entire hot group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number, when

from tallyhall.plans.scratch import materialize
from tallyhall.plans.skew import HotKeys
from tallyhall.session import get_shuffle_partitions

SALTS_PER_PARTITION = 8


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``.

    Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle, so each
    map task emits at most ``n`` rows per key, however many it reads.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, using a single shuffle with map-side reduction."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def flag_first_per_group(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    row_id: Sequence[str],
    is_candidate: Column,
) -> DataFrame:
    """Add ``is_first`` to every row: true for the first ``is_candidate`` row in each group of ``hot_keys.columns``.

    This takes one shuffle, in which non-candidate rows are salted by a hash of ``row_id``. Only hot groups
    take two: they are salted the same way and ranked per salt, then the first rows of all salts are ranked together.
    """
    salt = pmod(
        F.hash(*row_id), SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )

    def flag_first(input_df: DataFrame, salt_candidates: bool = False) -> DataFrame:
        bucket = when(~col("is_first"), -1 - salt).otherwise(
            salt if salt_candidates else 0
        )
        is_first_in_bucket = (
            row_number().over(
                Window.partitionBy(*hot_keys.columns, bucket).orderBy(*order_by)
            )
            == 1
        )
        return input_df.withColumn("is_first", col("is_first") & is_first_in_bucket)

    flagged = (materialize(df) if hot_keys else df).withColumn("is_first", is_candidate)
    if not hot_keys:
        return flag_first(flagged)
    return flag_first(
        flagged.filter(~hot_keys.matches()).union(
            flag_first(flagged.filter(hot_keys.matches()), salt_candidates=True)
        )
    )
