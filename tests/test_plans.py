"""Tests that skew-aware plans return the same rows as the equivalent built-in Spark operators."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, row_number

from tallyhall.plans import membership, running, scratch
from tallyhall.plans.joins import (
    BROADCAST_SETTING,
    lookup_join,
    tiled_skew_join,
    salted_lookup_join,
)
from tallyhall.plans.membership import KeySet
from tallyhall.plans.skew import detect_hot_keys
from tallyhall.sources.files import Location
from tests.building import make_dataframe, numbered, settings
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_skewed_df(spark, num_rows, seed=0):
    """Build a DataFrame where about a third of the rows have the key ``hot`` and a sixth have a null key."""
    rng = Random(seed)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(seed, seed + 30)]
    rows = [
        {"key": rng.choice(keys), "value": rng.choice([None, *range(-3, 9)])}
        for _ in range(num_rows)
    ]
    return make_dataframe(spark, "id bigint, key string, value bigint", numbered(rows))


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_on_skewed_groups_match_window_functions(spark):
    df = make_skewed_df(spark, 300)
    order_by = [desc_nulls_first("value"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    result_df = running.accumulate(
        df,
        ["key"],
        order_by,
        number=running.running_count(),
        so_far=running.running_sum("value"),
        lowest=running.running_min("id"),
        highest=running.running_max("id"),
        before=running.preceding_max("id"),
        in_all=running.group_sum("value"),
    )
    expected_columns = {
        "number": row_number().over(window),
        "so_far": F.sum("value").over(window),
        "lowest": F.min("id").over(window),
        "highest": F.max("id").over(window),
        "before": F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        "in_all": F.sum("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(result_df, df.withColumns(expected_columns))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("sizes", [(90, 60), (90, 4), (4, 90)])
def test_tiled_skew_join_matches_standard_join(spark, how, sizes):
    left_df = make_skewed_df(spark, sizes[0])
    right_df = make_skewed_df(spark, sizes[1], seed=15).toDF(
        "other_id", "key", "other_value"
    )
    assert_same_rows(
        tiled_skew_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiled_left_join_returns_unmatched_hot_key_rows_exactly_once(spark):
    left_df = make_skewed_df(spark, 90)
    right_df = (
        make_skewed_df(spark, 30)
        .filter("key != 'hot'")
        .toDF("other_id", "key", "other_value")
    )
    assert_same_rows(
        tiled_skew_join(left_df, right_df, ["key"], "left"),
        left_df.join(right_df, "key", "left"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_unsalted_lookup_joins_match_standard_join(spark, how):
    df = make_skewed_df(spark, 60)
    lookup_df = make_skewed_df(spark, 30, seed=15).groupBy("key").count()
    hot_keys = detect_hot_keys(df, "key")
    expected_df = df.join(lookup_df, "key", how)
    assert hot_keys
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected_df)
    assert_same_rows(salted_lookup_join(df, lookup_df, hot_keys, how), expected_df)


@pytest.mark.parametrize(
    "broadcast_rows", [1_000, 2, 0], ids=["broadcast", "bloom filter", "shuffle"]
)
def test_key_set_selects_same_rows_with_every_strategy(spark, broadcast_rows):
    df = make_skewed_df(spark, 200)
    keys_df = make_skewed_df(spark, 30, seed=15)
    keys = {key for (key,) in collect_sorted_rows(keys_df, "key")}
    with settings(spark, {BROADCAST_SETTING: broadcast_rows}):
        assert collect_sorted_rows(KeySet(keys_df, "key").select_from(df)) == [
            row for row in collect_sorted_rows(df) if row[1] in keys
        ]
    assert None in keys


@pytest.mark.parametrize("most_named_files", [100, 1])
@pytest.mark.parametrize("ids", [[3, 4, 390], [-1]])
def test_file_pruning_on_large_scan_returns_matching_rows(
    spark, tmp_path, monkeypatch, most_named_files, ids
):
    monkeypatch.setattr(membership, "LARGE_SCAN_TASKS_PER_CORE", 0)
    monkeypatch.setattr(membership, "MOST_NAMED_FILES", most_named_files)
    df = spark.range(400, numPartitions=4).withColumn("square", col("id") * col("id"))
    df.write.parquet(str(tmp_path / "squares"))
    key_set = KeySet(
        make_dataframe(spark, "id bigint", [{"id": row_id} for row_id in ids]), "id"
    )
    result_df = key_set.select_from_files(spark.read.parquet(str(tmp_path / "squares")))
    assert_same_rows(result_df, df.filter(col("id").isin(ids)))


def test_intermediate_results_are_staged_in_configured_directory(spark):
    shared_dir = (
        spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.stage(spark.range(5)).inputFiles()
    assert files and all(
        Location(spark, shared_dir).bare_path in path for path in files
    )


def test_new_scratch_path_raises_on_cluster_without_shared_directory(
    spark, monkeypatch
):
    monkeypatch.setattr(
        scratch, "SHARED_FOLDER_SETTING", "spark.tallyhall.unsetForThisTest"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.new_scratch_path(spark, "test")
