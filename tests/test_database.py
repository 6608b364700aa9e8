"""Tests for publishing tables over JDBC to an embedded database."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import assert_true, col

from tallyhall.sources.database import URL_SETTING, Database
from tests.building import settings
from tests.comparing import assert_same_rows


@pytest.fixture
def database(spark):
    return Database.of_session(spark)


def test_round_trip_preserves_values_and_publishing_is_idempotent(spark, database):
    rows = [
        (date(2024, 3, 10), "Ünï \U0001f600 ", Decimal("123456789012345678901234.56")),
        (date(1999, 12, 31), "", Decimal("-0.01")),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "day date, label string, amount decimal(38,2)")
    for _ in range(2):
        database.replace_tables(spark, {"round_trip": df})
    assert_same_rows(database.read(spark, "round_trip", df.schema), df)


def test_failed_write_leaves_all_tables_unchanged(spark, database):
    previous_df = spark.range(3)
    database.replace_tables(spark, {"sound": previous_df, "failing": previous_df})
    failing_df = spark.range(5).filter(
        assert_true(col("id") < 4, "made to fail").isNull()
    )
    with pytest.raises(Exception, match="made to fail"):
        database.replace_tables(spark, {"sound": spark.range(9), "failing": failing_df})
    for table in ("sound", "failing"):
        assert_same_rows(database.read(spark, table, previous_df.schema), previous_df)


def test_duplicate_rows_from_task_retry_are_not_published(spark, database, monkeypatch):
    df = spark.range(5)
    original_count = Database._count
    pending_duplicates = [spark.range(2)]

    def count_after_task_retry(self, session, table):
        if pending_duplicates:
            pending_duplicates.pop().write.jdbc(self.url, table, "append")
        return original_count(self, session, table)

    monkeypatch.setattr(Database, "_count", count_after_task_retry)
    database.replace_tables(spark, {"repeated": df})
    assert_same_rows(database.read(spark, "repeated", df.schema), df)


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=URL_SETTING):
        Database.of_session(spark)
    # Placeholder URL; no connection is opened.
    with settings(spark, {URL_SETTING: "jdbc:postgresql://reports.example/finance"}):
        assert Database.of_session(spark).url.endswith("/finance")
