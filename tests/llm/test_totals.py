"""Tests for incremental aggregation against sums computed in plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa

from tallyhall.llm import totals
from tallyhall.llm.tasks import spark_to_arrow_schema
from tests.building import settings
from tests.comparing import collect_sorted_rows


def test_sum_by_owner_is_exact_across_groups_batches_and_incremental_merges(spark):
    rng = np.random.default_rng(1)
    expected = Counter()

    def make_partial_sums():
        schema = spark_to_arrow_schema(totals.PACKED_SCHEMA)
        batches = []
        for size in (30, 0, 1, 200, 50):
            owners = rng.integers(-40, 40, size)
            weights = rng.integers(-(1 << 56), 1 << 56, size)
            for owner, weight in zip(owners.tolist(), weights.tolist()):
                expected[owner] += weight
            batches.append(
                pa.RecordBatch.from_arrays(
                    list(totals.pack(owners, weights, 3)), schema=schema
                )
            )
        return spark.createDataFrame(pa.Table.from_batches(batches).combine_chunks())

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        totals_df = totals.sum_by_owner(
            make_partial_sums().union(totals.sum_by_owner(make_partial_sums(), 3)), 3
        )
        assert collect_sorted_rows(
            totals.unpack(totals_df), "owner", "weight"
        ) == sorted(expected.items())
