"""Incremental refresh of silver and gold tables. ``changed_in_batch`` records the batch that last changed each row."""

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhall.functions.times import timestamp_literal
from tallyhall.jobs import incremental
from tallyhall.operators.validation import SILVER_COLUMNS
from tallyhall.queries._inputs import (
    BATCH_STARTS,
    open_warehouse,
    read_raw_transactions,
)
from tallyhall.queries._statements import (
    MATCHED_LEGS_SQL,
    SIGNED_AMOUNT_SQL,
    SUMMARY_MEASURES_SQL,
    validate_rows_sql,
    parse_payloads_sql,
)
from tallyhall.sources.warehouse import Warehouse

# Defines the `versions` CTE: a full refresh of the silver table after each of the three batches.
_VERSIONS = f"""
parsed AS ({parse_payloads_sql('raw_transactions', 'raw_payload')}),
known AS (
    SELECT *, unnest(generate_series(own_batch, 3))::INT AS batch
    FROM (SELECT *, 1 + (loaded_at >= '2024-03-12')::INT + (loaded_at >= '2024-03-13')::INT AS own_batch FROM parsed)),
versions AS ({validate_rows_sql('known', copies='batch, transaction_id')})"""


def _last_changed_batch_sql(batch_snapshots_sql: str) -> str:
    """Build SQL that selects the rows as of the third batch, each with the batch in which it last changed."""
    return f"""
    WITH {_VERSIONS}
    SELECT * EXCLUDE (batch), CASE WHEN NOT bool_or(batch = 2) THEN 3 ELSE min(batch) END AS changed_in_batch
    FROM ({batch_snapshots_sql}) GROUP BY ALL HAVING max(batch) = 3"""


def _run_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    batch_starts: Sequence[datetime],
    gold: Collection[str],
) -> Warehouse:
    warehouse = open_warehouse(spark, warehouse_dir)
    for batch_id, (start, end) in enumerate(pairwise([None, *batch_starts, None]), 1):
        batch_df = read_raw_transactions(spark, data_dir)
        if start:
            batch_df = batch_df.filter(col("loaded_at") >= timestamp_literal(start))
        if end:
            batch_df = batch_df.filter(col("loaded_at") < timestamp_literal(end))
        incremental.apply_batch(warehouse, batch_id, batch_df, gold)
    return warehouse


def incremental_silver_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Merge each raw batch into the silver table, flagging existing rows superseded by a late-arriving duplicate."""
    warehouse = _run_batches(spark, data_dir, warehouse_dir, batch_starts, [])
    return warehouse.read(incremental.SILVER).select(
        *SILVER_COLUMNS, "changed_in_batch"
    )


INCREMENTAL_SILVER_MERGE_SQL = _last_changed_batch_sql(
    f"SELECT batch, {', '.join(SILVER_COLUMNS)} FROM versions"
)


def incremental_snapshot_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Refresh the daily balance snapshots after each batch, recomputing only the affected accounts."""
    warehouse = _run_batches(
        spark, data_dir, warehouse_dir, batch_starts, [incremental.SNAPSHOTS]
    )
    snapshots_df = warehouse.read(incremental.SNAPSHOTS)
    return snapshots_df.select(
        "account_id", "snapshot_date", "end_of_day_balance", "changed_in_batch"
    )


INCREMENTAL_SNAPSHOT_REFRESH_SQL = _last_changed_batch_sql(f"""
    SELECT batch, account_id, day AS snapshot_date,
        sum(sum({SIGNED_AMOUNT_SQL})) OVER (PARTITION BY batch, account_id ORDER BY day NULLS LAST) AS end_of_day_balance
    FROM versions WHERE is_valid GROUP BY batch, account_id, day""")


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Refresh the daily summary table after each batch, overwriting only the affected days."""
    warehouse = _run_batches(
        spark, data_dir, warehouse_dir, batch_starts, [incremental.SUMMARY]
    )
    return warehouse.read(incremental.SUMMARY)


INCREMENTAL_SUMMARY_REFRESH_SQL = _last_changed_batch_sql(f"""
    SELECT batch, day AS report_date, transaction_type, direction, {SUMMARY_MEASURES_SQL}
    FROM versions WHERE is_valid GROUP BY ALL""")


def incremental_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batch_starts: Sequence[datetime] = BATCH_STARTS,
) -> DataFrame:
    """Refresh the reconciliation table after each batch. Late legs resolve breaks, and superseded legs reopen them."""
    warehouse = _run_batches(
        spark, data_dir, warehouse_dir, batch_starts, [incremental.RECONCILIATION]
    )
    return warehouse.read(incremental.RECONCILIATION)


INCREMENTAL_RECONCILIATION_SQL = _last_changed_batch_sql(f"""
    WITH legs AS (FROM versions WHERE is_valid AND transaction_type = 'TRANSFER')
    SELECT d.batch, d.id AS debit_id, c.id AS credit_id, {MATCHED_LEGS_SQL}
    FROM legs d LEFT JOIN legs c ON c.batch = d.batch AND c.transfer_id = d.transfer_id AND c.direction = 'CREDIT'
    WHERE d.direction = 'DEBIT'""")
