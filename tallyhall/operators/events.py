"""Conversion of transactions into the events that producers publish to the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tallyhall.functions.rules import is_type
from tallyhall.functions.times import format_iso_timestamp
from tallyhall.vocabulary import (
    ADJUSTMENT,
    AUDIT_KEYS,
    CREDIT,
    DEBIT,
    EVENT_KEYS,
    REFUND,
    TOPUP,
    TRANSFER,
)

CREDIT_LEG_SUFFIX = "_C"


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Add ``message_key`` and a single-line JSON ``message_value`` that includes null fields."""

    def serialize_json(key_mapping: dict[str, str]) -> Column:
        values = {column: col(column) for column in key_mapping} | {
            "transaction_at": format_iso_timestamp(col("transaction_at"))
        }
        fields = [values[column].alias(key) for column, key in key_mapping.items()]
        return to_json(struct(*fields), {"ignoreNullFields": "false"})

    payload = when(
        is_type(ADJUSTMENT), serialize_json(EVENT_KEYS | AUDIT_KEYS)
    ).otherwise(serialize_json(EVENT_KEYS))
    return transactions.withColumns(
        {"message_key": col("transaction_id"), "message_value": payload}
    )


def fill_directions(transactions: DataFrame) -> DataFrame:
    """Fill null directions with the default for the transaction type and flag those rows with ``was_assigned``."""
    default_direction = when(is_type(TOPUP, REFUND), CREDIT).otherwise(DEBIT)
    return transactions.withColumns(
        {
            "direction": coalesce("direction", default_direction),
            "was_assigned": col("direction").isNull(),
        }
    )


def split_into_legs(instructions: DataFrame) -> DataFrame:
    """Split each transfer instruction into a debit leg for the sender and a credit leg for the receiver."""

    def build_leg(event_id: Column, party: str, direction: str) -> Column:
        return struct(
            event_id.alias("event_id"),
            col(f"{party}_account").alias("account_id"),
            col(f"{party}_customer").alias("customer_id"),
            lit(TRANSFER).alias("txn_type"),
            "amount",
            lit(direction).alias("direction"),
            "transfer_id",
            "event_time",
        )

    debit = build_leg(col("event_id"), "sender", DEBIT)
    credit = build_leg(concat("event_id", lit(CREDIT_LEG_SUFFIX)), "receiver", CREDIT)
    return instructions.select(inline(array(debit, credit)))
