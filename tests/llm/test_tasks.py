"""Tests for the settings that limit memory retained by Spark tasks and Parquet scans."""

import pyarrow as pa
import pytest

from tallyhall.llm import corpus
from tallyhall.llm.tasks import per_group, map_partitions
from tests.building import settings
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import write_corpus

VECTORED_IO_CONFIG_KEY = "parquet.hadoop.vectored.io.enabled"


def test_tasks_use_arrow_system_memory_pool(spark):
    def uses_system_pool(_):
        bytes_before = pa.system_memory_pool().bytes_allocated()
        buffer = pa.allocate_buffer(1 << 20)
        return [
            [pa.system_memory_pool().bytes_allocated() - bytes_before == buffer.size]
        ]

    df = spark.range(2, numPartitions=2)
    assert (
        collect_sorted_rows(per_group(df, ["id"], uses_system_pool, "taken boolean"))
        == [(True,)] * 2
    )
    assert (
        collect_sorted_rows(
            map_partitions(
                df, lambda batches: map(uses_system_pool, batches), "taken boolean"
            )
        )
        == [(True,)] * 2
    )


@pytest.mark.parametrize(
    ("turned_on", "expected"),
    [
        (None, "false"),
        (VECTORED_IO_CONFIG_KEY, "true"),
        (f"spark.hadoop.{VECTORED_IO_CONFIG_KEY}", None),
    ],
)
def test_corpus_read_disables_vectored_io_unless_explicitly_enabled(
    spark, tmp_path, turned_on, expected
):
    spark.conf.unset(VECTORED_IO_CONFIG_KEY)
    with settings(spark, {turned_on: "true"} if turned_on else {}):
        assert (
            corpus.read(
                spark, write_corpus(tmp_path, [(1, "ka to")]), "documents"
            ).count()
            == 1
        )
        assert spark.conf.get(VECTORED_IO_CONFIG_KEY, None) == expected
