"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tallyhall.functions.money import from_cents, to_cents
from tallyhall.functions.times import truncate_to_day, truncate_to_month
from tallyhall.plans.membership import KEYS_PER_WORD, BloomFilter

# 2^14 HyperLogLog registers take about 8 kB and have a standard error of 0.8%.
HLL_LG_REGISTERS = 14

# A KLL sketch of this size is exact up to this many values, with a rank error of about 0.02% beyond that.
KLL_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

KEY_FIELDS = ("transaction_id", "account_id", "customer_id", "transfer_id")
SKETCH_MERGE_BUCKETS = 256


def build_daily_customer_sketches(valid_df: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of customers per day. Ids are hashed so that empty ids count too."""
    return (
        valid_df.filter(col("transaction_at").isNotNull())
        .groupBy(truncate_to_day().alias("day"))
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg(xxhash64("customer_id"), HLL_LG_REGISTERS).alias(
                "customers"
            ),
        )
    )


def estimate_distinct_customers(daily_sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week and month using only the `build_daily_customer_sketches` output."""
    period_starts = {
        "DAY": col("day"),
        "WEEK": trunc("day", "week"),
        "MONTH": trunc("day", "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches_df.select(
            inline(array(*periods)), "transaction_count", "customers"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_amount_quantiles(valid_df: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of amounts per month and transaction type.

    The sketch stores integer cents, so each quantile is an observed amount.
    """
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), KLL_SIZE)
    sketches_df = (
        valid_df.filter(col("amount").isNotNull())
        .groupBy(truncate_to_month().alias("report_month"), "transaction_type")
        .agg(count("*").alias("amount_count"), sketch.alias("cents"))
    )
    quantiles = {
        name: from_cents(kll_sketch_get_quantile_bigint("cents", lit(q)))
        for name, q in QUANTILES.items()
    }
    return sketches_df.withColumns(quantiles).drop("cents")


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str] = KEY_FIELDS, share: float = 0.002
) -> DataFrame:
    """Return every value that occurs in at least ``share`` of the rows, and none below ``share / 2``.

    Each task builds a frequent-items sketch per field, and the sketches are merged in two stages so that no
    task reads them all. A sketch that tracks ``16 / share`` values has a frequency error below ``share / 4``.
    """
    max_items_tracked = round(16 / share)
    top_k = round(2 / share)

    def apply_to_fields(function_name: str, size: int) -> list[Column]:
        return [
            call_function(function_name, col(field), lit(size)).alias(field)
            for field in fields
        ]

    top_items = [
        struct(lit(field).alias("field_name"), col(field).alias("leaders"))
        for field in fields
    ]
    return (
        df.groupBy(spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .agg(
            count("*").alias("rows"),
            *apply_to_fields("approx_top_k_accumulate", max_items_tracked),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("rows"),
            *apply_to_fields("approx_top_k_combine", max_items_tracked),
        )
        .select("rows", *apply_to_fields("approx_top_k_estimate", top_k))
        .select("rows", inline(array(*top_items)))
        .select("rows", "field_name", inline("leaders"))
        .filter(col("item").isNotNull() & (col("count") >= 0.75 * share * col("rows")))
        .select(
            "field_name",
            col("item").alias("field_value"),
            col("count").alias("approx_count"),
        )
    )


def build_id_bloom_filter(history_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of transaction ids, stored as a table of bitset words that takes a few bytes per id."""
    ids_df = history_df.select("transaction_id").dropna()
    approx_id_count = ids_df.agg(approx_count_distinct("transaction_id")).first()[0]
    bloom_filter = BloomFilter.of(
        ids_df, ["transaction_id"], approx_id_count // KEYS_PER_WORD + 1
    )
    return bloom_filter.words.withColumn(
        "word_count", lit(bloom_filter.word_count).cast("bigint")
    ).sortWithinPartitions("word")


def probe_id_bloom_filter(df: DataFrame, words_df: DataFrame) -> DataFrame:
    """Add ``maybe_seen`` by probing the filter from `build_id_bloom_filter`, dropping rows with a null transaction id.

    There are no false negatives, and false positives are rare.
    """
    first_row = words_df.select("word_count").first()
    bloom_filter = BloomFilter(words_df, first_row["word_count"] if first_row else 1)
    return bloom_filter.probe(
        df.dropna(subset="transaction_id"),
        ["transaction_id"],
        "maybe_seen",
        salt_by="id",
    )
