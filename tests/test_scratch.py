"""Tests for scratch table caching and cleanup."""

from pyspark.sql import DataFrameReader

from tallyhall.plans.scratch import LISTING_CACHE_SETTING, stage, staged_briefly
from tallyhall.sources.files import Location


def test_stage_bypasses_file_listing_cache(spark, monkeypatch):
    original_cache_size = spark.conf.get(LISTING_CACHE_SETTING)
    original_parquet = DataFrameReader.parquet
    cache_sizes = []

    def parquet_spy(reader, *paths):
        cache_sizes.append(spark.conf.get(LISTING_CACHE_SETTING))
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    assert stage(spark.range(5)).count() == 5
    assert (
        cache_sizes == ["0"]
        and spark.conf.get(LISTING_CACHE_SETTING) == original_cache_size != "0"
    )


def test_cleanup_removes_only_scratch_files(spark, tmp_path):
    with staged_briefly(spark.range(5)) as staged_df:
        staged_file = Location(spark, staged_df.inputFiles()[0])
        assert staged_df.count() == 5 and staged_file.exists()
    (tmp_path / "other").write_text("kept")
    Location(spark, str(tmp_path / "other")).remove_scratch()
    assert not staged_file.exists() and (tmp_path / "other").exists()
