"""Low-cost approximate queries with documented error bounds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.functions.times import timestamp_literal
from tallyhall.operators import sketches
from tallyhall.queries._inputs import (
    PREVIOUS_CLOSE,
    read_history,
    open_warehouse,
    read_valid_history,
)


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Store daily customer sketches and use them to estimate distinct customers per day, week and month."""
    daily_sketches_df = sketches.build_daily_customer_sketches(
        read_valid_history(spark, data_dir)
    )
    return sketches.estimate_distinct_customers(
        open_warehouse(spark, warehouse_dir).replace(
            "daily_customer_sketches", daily_sketches_df
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per month and transaction type, with at most 0.1% rank error."""
    return sketches.estimate_amount_quantiles(read_valid_history(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters among accounts, customers and IDs, such as hub wallets, test IDs and heavily replayed events."""
    return sketches.find_heavy_hitters(read_history(spark, data_dir), share=share)


def approx_seen_id_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    new_from: datetime = PREVIOUS_CLOSE
) -> DataFrame:
    """Check new rows against a stored Bloom filter of earlier IDs, so that only possible duplicates need a lookup."""
    bloom_filter_df = sketches.build_id_bloom_filter(
        read_history(spark, data_dir, new_from)
    )
    stored_filter_df = open_warehouse(spark, warehouse_dir).replace(
        "seen_id_filter", bloom_filter_df
    )
    new_rows_df = read_history(spark, data_dir).filter(
        col("loaded_at") >= timestamp_literal(new_from)
    )
    return sketches.probe_id_bloom_filter(
        new_rows_df.select("id", "transaction_id"), stored_filter_df
    )
