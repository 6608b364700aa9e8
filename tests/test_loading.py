"""Tests for ingesting and archiving files from directories on disk."""

import os

import pyarrow as pa
import pytest
from tallyhall.queries.catalog import QUERIES, get_reference_sql
from tallyhall.sources.tables import read_table
from tests.building import write_files
from tests.comparing import assert_matches_sql, collect_sorted_rows

DAY_PARTITION_PATH = "topics/wallet-transactions/year=2024/month=03/day=01"

# The malformed line is synthetic test data.
FILES = {
    f"{DAY_PARTITION_PATH}/a+0+0.json": '{"n":1}\r\n\r\n   \n{"n":"é"} \n{"cut',
    f"{DAY_PARTITION_PATH}/b copy 100%.json": '{"n":1}\n',
    f"{DAY_PARTITION_PATH}/empty.json": "",
    f"{DAY_PARTITION_PATH}/c.json.tmp": "{}\n",
    f"{DAY_PARTITION_PATH}/d.JSON": "{}\n",
    "topics/other/e.json": "{}\n",
}
EXPECTED_LINES = [
    (f"{DAY_PARTITION_PATH}/a+0+0.json", 1, '{"n":1}'),
    (f"{DAY_PARTITION_PATH}/a+0+0.json", 4, '{"n":"é"} '),
    (f"{DAY_PARTITION_PATH}/a+0+0.json", 5, '{"cut'),
    (f"{DAY_PARTITION_PATH}/b copy 100%.json", 1, '{"n":1}'),
]


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing area", FILES)
    return tmp_path / "landing area"


@pytest.mark.parametrize(
    "name", ["load_new_files", "ingestion_audit", "compact_landed_files"]
)
def test_landing_directory_and_landed_files_table_give_same_result(
    spark, awkward, tmp_path, name
):
    files = dict(
        collect_sorted_rows(
            read_table(spark, awkward, "landed_files"), "file_name", "content"
        )
    )
    result_df = QUERIES[name](spark, awkward, landing_dir=write_files(tmp_path, files))
    assert_matches_sql(result_df, get_reference_sql(name), awkward)
