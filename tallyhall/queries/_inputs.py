"""Shared input readers and default dates for the queries."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhall.functions.times import timestamp_literal
from tallyhall.jobs.loading import LOG, RAW
from tallyhall.operators.parsing import parse_payloads
from tallyhall.operators.validation import filter_valid
from tallyhall.plans.scratch import mark_materialized, new_scratch_path
from tallyhall.sources.landing import LandingArea, PackedLanding, open_folder
from tallyhall.sources.tables import SCHEMAS, read_table, table_path
from tallyhall.sources.topic import stream_topic_table
from tallyhall.sources.warehouse import Warehouse
from tallyhall.vocabulary import BLOCKED_IDS

# The default dates correspond to the Q1 2024 close.
RUN_TIME = datetime(2024, 4, 8)
QUARTER_END = date(2024, 3, 31)
PREVIOUS_CLOSE = datetime(2024, 3, 1)

# Start times of the second and third batches.
BATCH_STARTS = (datetime(2024, 3, 12), datetime(2024, 3, 13))


def read_history(
    spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
) -> DataFrame:
    """Read the typed event history, optionally filtered to rows loaded before ``loaded_before``."""
    df = read_table(spark, data_dir, "wallet_transactions")
    return mark_materialized(
        df
        if loaded_before is None
        else df.filter(col("loaded_at") < timestamp_literal(loaded_before))
    )


def read_valid_history(
    spark: SparkSession,
    data_dir: str,
    loaded_before: datetime | None = None,
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> DataFrame:
    """Return the valid rows from `read_history`. Validation runs after the ``loaded_before`` filter."""
    return filter_valid(read_history(spark, data_dir, loaded_before), blocked_ids)


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table, which has one JSON payload per row."""
    return read_table(spark, data_dir, "raw_transactions")


def read_valid_raw_transactions(
    spark: SparkSession, data_dir: str, blocked_ids: Collection[str] = BLOCKED_IDS
) -> DataFrame:
    """Parse the raw table into typed columns and return the valid rows."""
    return filter_valid(
        parse_payloads(read_raw_transactions(spark, data_dir)), blocked_ids
    )


def split_topic_streams(
    spark: SparkSession, data_dir: str, batch_starts: Sequence[datetime]
) -> list[DataFrame]:
    """Split the topic by arrival time: one stream before the first of ``batch_starts``, then one per batch start."""
    topic_df = stream_topic_table(spark, table_path(data_dir, "topic_messages"))
    batch_index = sum(
        (
            (col("arrived_at") >= timestamp_literal(start)).cast("int")
            for start in batch_starts
        ),
        lit(0),
    )
    return [topic_df.filter(batch_index == i) for i in range(len(batch_starts) + 1)]


def open_landing_area(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> LandingArea:
    """Open the landing area at ``landing_dir``, defaulting to one backed by the ``landed_files`` table."""
    if landing_dir:
        return open_folder(spark, landing_dir)
    return PackedLanding(read_table(spark, data_dir, "landed_files"))


def open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Open the warehouse at ``warehouse_dir``, defaulting to a new scratch directory."""
    return Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open a warehouse and seed its raw and log tables from the input tables, without copying or modifying them."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        for table in (RAW, LOG):
            commit.create(table, SCHEMAS[table], table_path(data_dir, table))
    return warehouse
