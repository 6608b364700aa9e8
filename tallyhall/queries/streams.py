"""Queries that run a streaming job until it has caught up with the topic, then return its output table.

Rerunning a query with the same ``warehouse_dir`` processes only the topic files added since the last run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.queries._inputs import open_warehouse
from tallyhall.queries._statements import (
    BALANCE_DELTA_SQL,
    validate_rows_sql,
    parse_payloads_sql,
)
from tallyhall.sources.tables import table_path
from tallyhall.sources.topic import MESSAGE_ID, stream_topic_table
from tallyhall.sources.warehouse import Version, Warehouse
from tallyhall.streaming import monitors, originals, transfers, verdicts

_ARRIVAL = "arrived_at, topic_partition, message_offset"
_MESSAGES = f"""
messages AS ({parse_payloads_sql('topic_messages', 'message_value')}),
verdicts AS ({validate_rows_sql('messages', _ARRIVAL)}),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ARRIVAL}) AS copy_number
    FROM messages WHERE transaction_id <> 'BLOCKED')"""


def _run_until_caught_up(
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> Version:
    warehouse = open_warehouse(spark, warehouse_dir)
    start(
        stream_topic_table(spark, table_path(data_dir, "topic_messages")), warehouse
    ).awaitTermination()
    return warehouse.version()


def stream_validate_messages(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate incoming messages, updating a result when a duplicate with an earlier event time arrives."""
    results = _run_until_caught_up(
        verdicts.start_validation, spark, data_dir, warehouse_dir
    ).read(verdicts.VALIDATION_RESULTS)
    output_columns = (
        "transaction_id",
        "account_id",
        "amount",
        "transaction_at",
        "error_code",
        "is_valid",
    )
    return results.select(*MESSAGE_ID, *output_columns)


STREAM_VALIDATE_MESSAGES_SQL = f"""
WITH {_MESSAGES}
SELECT topic_partition, message_offset, transaction_id, account_id, amount, transaction_at, error_code, is_valid
FROM verdicts
"""


def stream_live_balances(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each account's current balance, retracting entries superseded by a late-arriving duplicate."""
    return _run_until_caught_up(
        verdicts.start_live_balances, spark, data_dir, warehouse_dir
    ).read(verdicts.BALANCES)


STREAM_LIVE_BALANCES_SQL = f"""
WITH {_MESSAGES}
SELECT account_id, sum({BALANCE_DELTA_SQL}) AS current_balance, count(*) AS entry_count, max(transaction_at) AS last_event_at
FROM verdicts WHERE is_valid GROUP BY ALL
"""


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain provisional transaction count and value per event hour and type for a live dashboard.

    Messages are deduplicated by transaction id, keeping the first to arrive.
    """
    return _run_until_caught_up(
        originals.start_hourly_volume, spark, data_dir, warehouse_dir
    ).read(originals.HOURLY_VOLUME)


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {_MESSAGES}
SELECT date_trunc('hour', transaction_at) AS hour_start, transaction_type, count(*) AS transaction_count,
    sum(amount) AS total_value, max(amount) AS largest_amount
FROM copies
WHERE copy_number = 1 AND amount > 0 AND account_id IS NOT NULL AND customer_id IS NOT NULL
    AND transaction_at IS NOT NULL
GROUP BY ALL
"""


def stream_transfer_matching(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Match the debit and credit legs of transfers as they arrive, and report legs with no match within an hour."""
    return transfers.read_current_matches(
        _run_until_caught_up(
            transfers.start_transfer_matching, spark, data_dir, warehouse_dir
        )
    )


STREAM_TRANSFER_MATCHING_SQL = f"""
WITH {_MESSAGES},
legs AS (FROM copies WHERE copy_number = 1 AND transaction_type = 'TRANSFER' AND amount > 0 AND transfer_id IS NOT NULL)
SELECT coalesce(d.transfer_id, c.transfer_id) AS transfer_id,
    d.transaction_id AS debit_transaction_id, c.transaction_id AS credit_transaction_id,
    d.amount AS debit_amount, c.amount AS credit_amount,
    CASE WHEN c.amount IS NULL THEN 'MISSING_CREDIT_SIDE' WHEN d.amount IS NULL THEN 'MISSING_DEBIT_SIDE'
        WHEN d.amount = c.amount THEN 'BALANCED' ELSE 'DISCREPANCY' END AS match_status
FROM (FROM legs WHERE direction = 'DEBIT') d FULL JOIN (FROM legs WHERE direction = 'CREDIT') c
    ON c.transfer_id = d.transfer_id AND abs(epoch_us(c.arrived_at) - epoch_us(d.arrived_at)) <= 3600000000
"""


def stream_orphan_alerts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit an immediate alert for each event that is missing an account id or customer id."""
    return _run_until_caught_up(
        monitors.start_orphan_alerts, spark, data_dir, warehouse_dir
    ).read(monitors.ORPHAN_ALERTS)


STREAM_ORPHAN_ALERTS_SQL = f"""
WITH {_MESSAGES}
SELECT topic_partition, message_offset, arrived_at, transaction_id, amount,
    CASE WHEN account_id IS NOT NULL THEN 'CUSTOMER'
    WHEN customer_id IS NOT NULL THEN 'ACCOUNT' ELSE 'BOTH' END AS missing,
    'Critical' AS severity
FROM messages WHERE NOT is_malformed AND (account_id IS NULL OR customer_id IS NULL)
"""


def stream_replay_alerts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each message that reuses a transaction id, distinguishing harmless replays from conflicting duplicates."""
    return _run_until_caught_up(
        originals.start_replay_alerts, spark, data_dir, warehouse_dir
    ).read(originals.REPLAY_ALERTS)


STREAM_REPLAY_ALERTS_SQL = f"""
WITH {_MESSAGES},
events AS (
    SELECT *, (account_id, customer_id, transaction_type, amount, direction, reference_transaction_id, transfer_id,
        transaction_at) AS facts
    FROM copies)
SELECT e.topic_partition, e.message_offset, transaction_id, e.arrived_at, e.copy_number,
    o.arrived_at AS first_arrived_at, e.facts IS DISTINCT FROM o.facts AS is_conflict
FROM events e JOIN events o USING (transaction_id) WHERE o.copy_number = 1 AND e.copy_number > 1
"""


def stream_error_rates(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Monitor the message error rate over a one-hour sliding window on arrival time, to detect a faulty producer."""
    return _run_until_caught_up(
        monitors.start_error_rates, spark, data_dir, warehouse_dir
    ).read(monitors.ERROR_RATES)


STREAM_ERROR_RATES_SQL = f"""
WITH {_MESSAGES},
periods AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS period_start,
        CASE WHEN is_malformed THEN 1 WHEN transaction_id = 'BLOCKED' THEN 2 WHEN amount <= 0 THEN 3
            WHEN account_id IS NULL OR customer_id IS NULL THEN 4 END AS fault
    FROM messages)
SELECT period_start, count(*) AS message_count, count(*) FILTER (fault = 1) AS malformed_count,
    count(*) FILTER (fault = 2) AS blocked_count, count(*) FILTER (fault = 3) AS non_positive_count,
    count(*) FILTER (fault = 4) AS orphan_count, count(fault) / count(*) AS error_rate
FROM periods GROUP BY period_start
"""
