"""Tests that commits are atomic and merges hide exactly the superseded rows."""

import pytest
from pyspark.sql.functions import col, lit

from tallyhall.plans.membership import KeySet
from tallyhall.sources import warehouse as storage
from tests.building import make_dataframe
from tests.comparing import get_physical_plan, collect_sorted_rows


def merge(warehouse, *changes):
    rows = [dict(zip(("change", "key", "value"), change)) for change in changes]
    with warehouse.commit() as commit:
        commit.merge(
            "pairs",
            make_dataframe(
                warehouse.spark, "key string, value bigint, change string", rows
            ),
            ["key"],
        )
        commit.finish_batch("job", commit.number)


def test_uncommitted_writes_are_invisible_to_readers(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    with warehouse.commit() as commit:
        commit.replace("first", spark.range(2))
        commit.append("second", spark.range(3))
        assert commit.read("first").count() == 2
        assert warehouse.read("first").count() == 1 and not warehouse.version().has(
            "second"
        )
    assert (warehouse.read("first").count(), warehouse.read("second").count()) == (2, 3)
    assert warehouse.version(1).read("first").count() == 1


def test_failed_commit_leaves_warehouse_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(InterruptedError), warehouse.commit() as commit:
        commit.append("numbers", spark.range(5))
        commit.marks["job"] = 1
        raise InterruptedError
    assert warehouse.read(
        "numbers"
    ).count() == 1 and not warehouse.version().has_applied("job", 1)


def test_concurrent_write_conflict_rejects_stale_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.commit() as stale_commit:
        stale_commit.replace("numbers", spark.range(1))
        warehouse.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 2


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds"), warehouse.commit() as commit:
        commit.append("numbers", spark.range(1).withColumn("id", lit("text")))


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="ledger"):
        warehouse.read("ledger")


@pytest.mark.parametrize("folders_per_pack", [100, 2])
def test_merge_inserts_updates_and_deletes_by_key(
    warehouse, monkeypatch, folders_per_pack
):
    monkeypatch.setattr(storage, "FOLDERS_PER_PACK", folders_per_pack)
    merge(
        warehouse,
        ("insert", "a", 1),
        ("insert", "b", 1),
        ("insert", "c", 1),
        ("insert", None, 1),
    )
    merge(warehouse, ("update", "a", 2), ("delete", "b", 1), ("update", None, 2))
    merge(warehouse)
    assert collect_sorted_rows(warehouse.read("pairs")) == [
        (None, 2),
        ("a", 2),
        ("c", 1),
    ]
    merge(warehouse, ("update", "a", 3), ("insert", "b", 3), ("delete", None, 2))
    assert collect_sorted_rows(warehouse.read("pairs")) == [
        ("a", 3),
        ("b", 3),
        ("c", 1),
    ]
    with warehouse.commit() as commit:
        commit.compact("pairs")
    merge(warehouse, ("update", "c", 4))
    assert collect_sorted_rows(warehouse.read("pairs")) == [
        ("a", 3),
        ("b", 3),
        ("c", 4),
    ]


def test_small_batches_are_compacted_only_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "FOLDERS_PER_PACK", 3)
    for batch_id in range(7):
        with warehouse.commit() as commit:
            commit.append("numbers", spark.range(batch_id, batch_id + 1))
            commit.finish_batch("job", batch_id)
    v4_folders, v7_folders = (
        warehouse.version(version_number).tables["numbers"]["folders"]
        for version_number in (4, 7)
    )
    assert len(v7_folders) == 3 and v7_folders[:2] == v4_folders
    assert collect_sorted_rows(warehouse.read("numbers")) == collect_sorted_rows(
        spark.range(7)
    )


def test_compaction_drops_superseded_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "FOLDERS_PER_PACK", 3)
    merge(warehouse, ("insert", "a", 0))
    for value in (1, 2, 3):
        merge(warehouse, ("update", "a", value))
    _, compacted_folder = warehouse.version().tables["pairs"]["folders"]
    assert (
        collect_sorted_rows(spark.read.parquet(compacted_folder), "key", "value")
        == collect_sorted_rows(warehouse.read("pairs"))
        == [("a", 3)]
    )


def test_read_pushes_filters_down_to_revisions(spark, warehouse):
    merge(warehouse, ("insert", "a", 1), ("insert", "b", 1))
    merge(warehouse, ("update", "a", 2), ("update", "b", 2))
    key_filter = KeySet(make_dataframe(spark, "key string", [{"key": "a"}]), "key")
    filtered_df = warehouse.version().read("pairs", key_filter, col("key") < "b")
    plan = get_physical_plan(filtered_df)
    assert (
        plan.count("LeftSemi"),
        plan.count("LessThan(key,b)"),
        collect_sorted_rows(filtered_df),
    ) == (2, 2, [("a", 2)])


def test_resolves_latest_version_after_each_commit(warehouse):
    for version_number in range(1, 20):
        with warehouse.commit() as commit:
            commit.marks["job"] = version_number
        assert (warehouse.version().number, warehouse.version().marks) == (
            version_number,
            {"job": version_number},
        )


def test_unused_folders_excludes_retained_versions_and_open_commits(spark, warehouse):
    first_file = warehouse.replace("numbers", spark.range(1)).inputFiles()[0]
    merge(warehouse, ("insert", "a", 1))
    merge(warehouse, ("delete", "a", 1))
    warehouse.replace("numbers", spark.range(2))
    with warehouse.commit() as commit:
        commit.replace("numbers", spark.range(3))
        assert warehouse.unused_folders(versions_kept=2) == []
        assert [folder.split("/")[-1] for folder in warehouse.unused_folders()] == [
            first_file.split("/")[-2]
        ]
