"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhall.queries.catalog import QUERIES, get_reference_sql
from tallyhall.sources.warehouse import Commit, Version
from tests.building import make_arrow_table, march_datetime, to_payload, transaction
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.stopping import stopped

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
KEYED_STREAMING_QUERIES = [
    name
    for name in STREAMING_QUERIES
    if name not in ("stream_orphan_alerts", "stream_error_rates")
]


def publish_messages(data_dir, messages):
    """Add a Parquet file to the topic with a later modification time than all existing files."""
    topic_dir = data_dir / "topic_messages.parquet"
    topic_dir.mkdir(exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    pq.write_table(messages, topic_dir / f"{file_index}.parquet")
    os.utime(topic_dir / f"{file_index}.parquet", (1e9 + file_index, 1e9 + file_index))


def make_transfer_message(offset, arrived_at, transaction_id, transfer_id, **overrides):
    """Build a transfer credit message on partition 0, with optional payload overrides."""
    event = transaction(
        transaction_id,
        transaction_type="TRANSFER",
        transfer_id=transfer_id,
        transaction_at=arrived_at,
    )
    metadata = {
        "topic_partition": 0,
        "message_offset": offset,
        "arrived_at": arrived_at,
    }
    return {**metadata, "message_value": to_payload(event | overrides)}


@pytest.mark.parametrize("name", KEYED_STREAMING_QUERIES)
def test_batch_deduplicates_without_rescanning_history(
    spark, tmp_path, monkeypatch, name
):
    def publish_and_run(*messages):
        publish_messages(tmp_path, make_arrow_table("topic_messages", messages))
        return QUERIES[name](
            spark, str(tmp_path), warehouse_dir=str(tmp_path / "warehouse")
        )

    def scan_spy(version, *args):
        df = original_scan(version, *args)
        scanned_row_counts.append(df.count() if isinstance(version, Commit) else 0)
        return df

    old_messages = [
        make_transfer_message(
            offset, datetime(2024, 1, 1), f"old{offset}", f"T{offset}"
        )
        for offset in range(500)
    ]
    publish_and_run(
        *old_messages, make_transfer_message(500, march_datetime(9), "a", "X")
    )
    original_scan = Version._scan
    scanned_row_counts = []
    monkeypatch.setattr(Version, "_scan", scan_spy)
    out_of_order_duplicate = make_transfer_message(
        502, march_datetime(9, 1), "a", "X", transaction_at=march_datetime(8)
    )
    replayed_message = make_transfer_message(501, march_datetime(9, 1), "old7", "T7")
    matching_debit = make_transfer_message(
        503, march_datetime(9, 1), "b", "X", direction="DEBIT"
    )
    result_df = publish_and_run(
        replayed_message, out_of_order_duplicate, matching_debit
    )
    assert sum(scanned_row_counts) < 20
    assert_matches_sql(result_df, get_reference_sql(name), str(tmp_path))
