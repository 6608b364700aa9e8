"""Ingestion queries from the topic to the raw table: landing, loading, archiving and their audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs import loading
from tallyhall.operators import ingestion, parsing
from tallyhall.queries._inputs import (
    RUN_TIME,
    read_history,
    open_landing_area,
    open_warehouse,
    read_raw_transactions,
    open_seeded_warehouse,
)
from tallyhall.queries._statements import parse_payloads_sql
from tallyhall.sources.tables import read_table, table_path
from tallyhall.sources.topic import stream_topic_table
from tallyhall.streaming.landing import LINES_PER_FILE, read_landed_lines, start_landing

_LINES = r"""
lines AS (
    SELECT * FROM (
        SELECT file_name, unnest(pieces) AS raw_payload, generate_subscripts(pieces, 1) AS line_number
        FROM (SELECT file_name, regexp_split_to_array(content, '\r?\n') AS pieces FROM landed_files))
    WHERE trim(raw_payload, ' ') <> '')"""
_IS_TRANSACTION_FILE = (
    "contains(file_name, 'wallet-transactions') AND ends_with(file_name, '.json')"
)


def land_topic_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write topic messages as JSON Lines partitioned by arrival date, and return the landed lines."""
    warehouse = open_warehouse(spark, warehouse_dir)
    landing_dir = str(warehouse.root / "landing")
    messages = stream_topic_table(
        spark, table_path(data_dir, "topic_messages"), files_per_batch
    )
    start_landing(
        messages, landing_dir, warehouse.stream_checkpoint("landing"), lines_per_file
    ).awaitTermination()
    return read_landed_lines(spark, landing_dir)


LAND_TOPIC_MESSAGES_SQL = r"""
SELECT strftime(arrived_at, 'year=%Y/month=%m/day=%d') AS folder,
    regexp_replace(message_value, '[\r\n]', ' ', 'g') AS payload
FROM topic_messages WHERE trim(payload, ' ') <> ''
"""


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's offset gaps, missing or mismatched keys, and last arrival time."""
    return ingestion.audit_partitions(read_table(spark, data_dir, "topic_messages"))


TOPIC_PARTITION_AUDIT_SQL = f"""
SELECT topic_partition, count(*) AS message_count, min(message_offset) AS first_offset,
    max(message_offset) AS last_offset, last_offset - first_offset + 1 - message_count AS missing_offsets,
    count(*) - count(message_key) AS unkeyed_count,
    count(*) FILTER (left(message_key, 50) <> transaction_id) AS miskeyed_count, max(arrived_at) AS last_arrived_at
FROM ({parse_payloads_sql('topic_messages', 'message_value')}) GROUP BY topic_partition
"""


def load_new_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each landed file not yet in the ingestion log exactly once, and return the full raw table."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir)
    loading.load_files(
        warehouse, open_landing_area(spark, data_dir, landing_dir), run_time
    )
    return warehouse.read(loading.RAW)


def pending_files(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Return the landed files that the next load would ingest."""
    files = open_landing_area(spark, data_dir, landing_dir).files()
    return ingestion.unseen_files(files, read_table(spark, data_dir, "ingestion_logs"))


PENDING_FILES_SQL = f"""
SELECT file_name, modified_at, strlen(content) AS size_bytes
FROM landed_files ANTI JOIN ingestion_logs USING (file_name) WHERE {_IS_TRANSACTION_FILE}
"""

LOAD_NEW_FILES_SQL = f"""
WITH {_LINES},
pending AS (SELECT *, sum(size_bytes) OVER (ORDER BY file_name) - size_bytes AS bytes_before FROM ({PENDING_FILES_SQL}))
SELECT id, file_name, raw_payload, loaded_at FROM raw_transactions
UNION ALL
SELECT ((SELECT coalesce(max(id), 0) FROM raw_transactions) + bytes_before + line_number)::BIGINT,
    file_name, raw_payload, TIMESTAMP '2024-04-08'
FROM lines JOIN pending USING (file_name)
"""


def derived_ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-file load records from the raw table, for rebuilding a lost ingestion log."""
    return ingestion.loads_by_file(read_raw_transactions(spark, data_dir))


DERIVED_INGESTION_LOG_SQL = """
SELECT file_name, count(*) AS raw_rows, count(DISTINCT loaded_at) AS load_count, min(loaded_at) AS first_loaded_at
FROM raw_transactions GROUP BY ALL
"""


def ingestion_audit(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Flag files with duplicate, partial or unlogged loads."""
    ingestion_log = read_table(spark, data_dir, "ingestion_logs")
    return ingestion.audit_loads(
        read_raw_transactions(spark, data_dir),
        ingestion_log,
        open_landing_area(spark, data_dir, landing_dir),
    )


INGESTION_AUDIT_SQL = f"""
WITH {_LINES},
landed AS (
    SELECT file_name, count(raw_payload) AS landed_lines FROM landed_files LEFT JOIN lines USING (file_name)
    GROUP BY ALL)
SELECT *, CASE
    WHEN processed_at IS NULL THEN 'UNLOGGED' WHEN load_count > 1 THEN 'LOADED_AGAIN'
    WHEN landed_lines <> raw_rows THEN 'COUNT_MISMATCH' WHEN raw_rows = 0 THEN 'NO_ROWS' ELSE 'OK' END AS finding
FROM (
    SELECT file_name, coalesce(raw_rows, 0) AS raw_rows, coalesce(load_count, 0) AS load_count,
        first_loaded_at, processed_at, landed_lines
    FROM ({DERIVED_INGESTION_LOG_SQL}) FULL JOIN ingestion_logs USING (file_name) LEFT JOIN landed USING (file_name))
"""


def compact_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    lines_per_file: int = loading.ARCHIVE_LINES_PER_FILE,
) -> DataFrame:
    """Compact small landed files into larger files per arrival date, and return the archive."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loading.archive_files(
        warehouse, open_landing_area(spark, data_dir, landing_dir), lines_per_file
    )
    return warehouse.read(loading.ARCHIVE)


COMPACT_LANDED_FILES_SQL = rf"""
WITH {_LINES}
SELECT coalesce(nullif(regexp_extract(file_name, 'year=\d\d\d\d/month=\d\d/day=\d\d'), ''), 'unknown') AS folder,
    file_name, line_number, raw_payload
FROM lines WHERE {_IS_TRANSACTION_FILE}
"""


def parse_transactions(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw payloads into typed columns. Malformed payloads are flagged, or fail the query if ``strict`` is set."""
    return parsing.parse_payloads(
        read_raw_transactions(spark, data_dir), strict=strict
    ).drop("raw_payload")


PARSE_TRANSACTIONS_SQL = f"""
SELECT id, file_name, loaded_at, transaction_id, account_id, customer_id, transaction_type, amount, direction,
    reference_transaction_id, transfer_id, transaction_at, admin_id, audit_reason, is_malformed
FROM ({parse_payloads_sql('raw_transactions', 'raw_payload')})
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload JSON keys and value types, with first and last load times, to detect schema drift."""
    return parsing.profile_payload_keys(read_raw_transactions(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = """
WITH bodies AS (SELECT loaded_at, if(json_valid(raw_payload), raw_payload, NULL) AS body FROM raw_transactions)
SELECT key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    key IN ('event_id', 'account_id', 'customer_id', 'txn_type', 'amount', 'direction', 'ref_txn_id', 'transfer_id',
        'event_time', 'admin_id', 'audit_reason') AS is_known_key
FROM bodies, json_each(body) WHERE json_type(body) = 'OBJECT' GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion latency per event date, to estimate when a day's balances are reliable."""
    return ingestion.arrival_delays(read_history(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT transaction_at::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (delay > 3600) AS over_1_hour, count(*) FILTER (delay > 86400) AS over_1_day,
    count(*) FILTER (delay > 604800) AS over_7_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(transaction_at)) // 1000000 AS delay FROM wallet_transactions)
WHERE transaction_at <= loaded_at GROUP BY 1
"""
