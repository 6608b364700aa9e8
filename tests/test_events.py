"""Tests for event serialization round trips and transfer leg reconciliation."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tallyhall.operators import events
from tallyhall.operators.parsing import parse_payloads
from tallyhall.operators.reconciliation import validate_transfers
from tallyhall.queries.events import encode_event_messages
from tallyhall.sources.tables import read_table, table_path
from tallyhall.vocabulary import AUDIT_KEYS, EVENT_KEYS
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_encoded_messages_round_trip_through_stdlib_json(spark, awkward):
    history = pq.read_table(table_path(awkward, "wallet_transactions")).to_pylist()
    for row, (row_id, key, value) in zip(
        history, collect_sorted_rows(encode_event_messages(spark, awkward)), strict=True
    ):
        json_keys = (
            EVENT_KEYS | AUDIT_KEYS
            if row["transaction_type"] == "ADJUSTMENT"
            else EVENT_KEYS
        )
        expected = {json_key: row[column] for column, json_key in json_keys.items()}
        expected["event_time"] = (
            row["transaction_at"] and f"{row['transaction_at']:%Y-%m-%dT%H:%M:%S.%f}Z"
        )
        assert (row_id, key) == (row["id"], row["transaction_id"])
        assert json.loads(value, parse_float=Decimal) == expected and "\n" not in value


def test_messages_written_to_custom_sink_parse_to_original_rows(
    spark, awkward, tmp_path
):
    encode_event_messages(
        spark, awkward, sink_format="json", sink_options={"path": str(tmp_path)}
    )
    parsed_df = parse_payloads(spark.read.json(str(tmp_path)), "message_value")
    assert_same_rows(
        parsed_df,
        read_table(spark, awkward, "wallet_transactions").select("id", *EVENT_KEYS),
    )


def test_valid_instructions_produce_balanced_transfers(spark, awkward):
    instructions_df = (
        read_table(spark, awkward, "transfer_instructions")
        .distinct()
        .filter(col("amount").isNotNull())
    )
    legs_df = events.split_into_legs(instructions_df).withColumnRenamed(
        "txn_type", "transaction_type"
    )
    assert set(
        collect_sorted_rows(validate_transfers(legs_df), "integrity_status")
    ) == {("BALANCED",)}
