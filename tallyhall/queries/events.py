"""Event producer queries: assign directions, split transfers into legs and encode JSON messages for the topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import events
from tallyhall.plans.scratch import new_scratch_path
from tallyhall.queries._inputs import read_history
from tallyhall.sources.tables import read_table
from tallyhall.sources.topic import write_messages


def encode_event_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    sink_format: str | None = None,
    sink_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialize the typed history as keyed JSON messages and write them to a sink for publishing or replay.

    ``sink_format`` is any Spark sink, such as ``kafka``. If omitted, messages go to a new Parquet scratch directory.
    """
    messages_df = events.encode_messages(read_history(spark, data_dir)).select(
        "id", "message_key", "message_value"
    )
    if sink_format:
        write_messages(messages_df, sink_format, sink_options or {})
        return messages_df
    output_path = new_scratch_path(spark, "messages")
    write_messages(messages_df, "parquet", {"path": output_path})
    return spark.read.schema(messages_df.schema).parquet(output_path)


def assign_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing directions: top-ups and refunds are credits, and everything else is a debit."""
    filled_df = events.fill_directions(read_history(spark, data_dir))
    return filled_df.select("id", "transaction_type", "direction", "was_assigned")


ASSIGN_DIRECTION_SQL = """
SELECT id, transaction_type,
    coalesce(t.direction, if(transaction_type IN ('TOPUP', 'REFUND'), 'CREDIT', 'DEBIT')) AS direction,
    t.direction IS NULL AS was_assigned
FROM wallet_transactions t
"""


def expand_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transfer instruction into its two double-entry events."""
    return events.split_into_legs(read_table(spark, data_dir, "transfer_instructions"))


EXPAND_TRANSFERS_SQL = """
SELECT event_id, sender_account AS account_id, sender_customer AS customer_id, 'TRANSFER' AS txn_type, amount,
    'DEBIT' AS direction, transfer_id, event_time
FROM transfer_instructions
UNION ALL
SELECT event_id || '_C', receiver_account, receiver_customer, 'TRANSFER', amount, 'CREDIT', transfer_id, event_time
FROM transfer_instructions
"""
