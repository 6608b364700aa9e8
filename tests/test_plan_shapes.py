"""Tests for physical plan properties that matter at scale: column pruning, predicate pushdown and skew handling."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from tallyhall.operators import audits, reconciliation, timelines, validation
from tallyhall.plans.joins import lookup_join
from tallyhall.queries.catalog import QUERIES
from tests.building import settings
from tests.comparing import get_physical_plan

ROW_COUNT = 120_000


def max_task_row_fraction(df, *columns):
    """Return the fraction of rows produced by the final stage's largest task, forcing evaluation of ``columns``."""
    tasks = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), *map(F.max, columns))
        .collect()
    )
    return max(task["rows"] for task in tasks) / sum(task["rows"] for task in tasks)


@pytest.fixture
def skewed(spark):
    """Yield transactions where one transaction ID, one account ID and one transfer ID each cover a third of the rows."""

    def make_skewed_key(hot_remainder, default_key):
        return when(col("id") % 3 == hot_remainder, "hot").otherwise(
            default_key.cast("string")
        )

    columns = {
        "transaction_id": make_skewed_key(0, col("id")),
        "account_id": make_skewed_key(1, col("id") % 5_000),
        "customer_id": lit("C"),
        "transaction_type": lit("TRANSFER"),
        "amount": lit(1).cast("decimal(18,2)"),
        "direction": when(col("id") < 3, "CREDIT").otherwise("DEBIT"),
        "transfer_id": make_skewed_key(2, col("id")),
        "transaction_at": lit("2024-03-01").cast("timestamp_ntz"),
        "loaded_at": lit("2024-03-02").cast("timestamp_ntz"),
    }
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, cluster_like_conf):
        yield spark.range(ROW_COUNT, numPartitions=16).withColumns(columns)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_sample):
    assert "audit_reason" not in get_physical_plan(
        QUERIES["balance_as_of"](spark, small_sample)
    )
    assert "EqualTo(transaction_type,ADJUSTMENT)" in get_physical_plan(
        QUERIES["check_adjustments"](spark, small_sample)
    )


def test_hot_id_is_partially_deduplicated_before_shuffle(skewed):
    plan = get_physical_plan(validation.filter_valid(skewed))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_validation_distributes_hot_id_across_tasks(skewed):
    assert (
        max_task_row_fraction(validation.validate_transactions(skewed), "error_code")
        < 0.15
    )
    assert (
        max_task_row_fraction(validation.flag_each_rule(skewed), "occurrence_rank")
        < 0.15
    )


def test_running_balances_distribute_hot_account_across_tasks_despite_tied_timestamps(
    skewed,
):
    assert (
        max_task_row_fraction(
            timelines.compute_running_balances(skewed), "balance_after"
        )
        < 0.15
    )


def test_leg_matching_distributes_hot_transfer_across_tasks(skewed):
    assert (
        max_task_row_fraction(
            reconciliation.match_legs(reconciliation.extract_transfer_legs(skewed)),
            "audit_status",
        )
        < 0.15
    )


def test_referential_checks_distribute_hot_account_and_customer_across_tasks(
    spark, skewed
):
    accounts_df = skewed.filter("id < 3").select(
        "account_id", "customer_id", col("loaded_at").alias("opened_at")
    )
    customers_df = spark.range(10).select(col("id").cast("string").alias("customer_id"))
    assert (
        max_task_row_fraction(
            audits.find_referential_violations(skewed, accounts_df, customers_df),
            "finding",
        )
        < 0.15
    )


def test_aqe_splits_skewed_lookup_join_against_aggregate(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 64}):
        joined_df = lookup_join(
            skewed, skewed.groupBy("account_id").count(), ["account_id"]
        )
        assert max_task_row_fraction(joined_df, "id", "count") < 0.15
