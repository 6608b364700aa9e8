"""Schemas and readers for the input tables, each stored as a Parquet file or directory, ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "topic_messages": (
        "topic_partition bigint, message_offset bigint, message_key string, message_value string, "
        "arrived_at timestamp_ntz"
    ),
    "landed_files": "file_name string, content string, modified_at timestamp_ntz",
    "ingestion_logs": "file_name string, processed_at timestamp_ntz",
    "raw_transactions": "id bigint, file_name string, raw_payload string, loaded_at timestamp_ntz",
    "wallet_transactions": (
        "id bigint, transaction_id string, account_id string, customer_id string, transaction_type string, "
        "amount decimal(18,2), direction string, reference_transaction_id string, transfer_id string, "
        "transaction_at timestamp_ntz, loaded_at timestamp_ntz, admin_id string, audit_reason string"
    ),
    "transfer_instructions": (
        "event_id string, transfer_id string, sender_account string, sender_customer string, "
        "receiver_account string, receiver_customer string, amount decimal(18,2), event_time timestamp_ntz"
    ),
    "wallet_accounts": "account_id string, customer_id string, opened_at timestamp_ntz",
    "wallet_customers": "customer_id string, home_region string, tier string, registered_at timestamp_ntz",
    "bank_statement_lines": (
        "line_id bigint, bank_code string, account_id string, transaction_ref string, "
        "amount decimal(18,2), booked_at timestamp_ntz"
    ),
    "balance_requests": "request_id bigint, account_id string, as_of timestamp_ntz, known_at timestamp_ntz",
    "audit_reviews": "review_id bigint, account_id string, reviewed_at timestamp_ntz, verdict string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
