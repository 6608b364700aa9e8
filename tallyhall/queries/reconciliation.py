"""Queries that reconcile debits with credits, and the ledger with partner bank statements."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhall.functions.rules import is_transfer_leg
from tallyhall.operators import bank, reconciliation
from tallyhall.operators.validation import validate_subset
from tallyhall.queries._inputs import (
    RUN_TIME,
    read_history,
    open_warehouse,
    read_valid_history,
    read_valid_raw_transactions,
)
from tallyhall.queries._statements import HISTORY_CTES, validate_rows_sql
from tallyhall.queries.layers import TRANSFER_RECONCILIATION_SQL
from tallyhall.sources.tables import read_table
from tallyhall.vocabulary import BLOCKED_IDS


def check_transfer_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transfer has exactly one debit and one equal credit, flagging missing and extra legs."""
    return reconciliation.validate_transfers(read_valid_history(spark, data_dir))


CHECK_TRANSFER_INTEGRITY_SQL = f"""
WITH {HISTORY_CTES}
SELECT transfer_id, count(*) AS leg_count,
    count(*) FILTER (direction = 'DEBIT') AS debit_legs, count(*) FILTER (direction = 'CREDIT') AS credit_legs,
    sum(amount) FILTER (direction = 'DEBIT') AS debit_total, sum(amount) FILTER (direction = 'CREDIT') AS credit_total,
    CASE WHEN debit_legs = 0 THEN 'MISSING_DEBIT_SIDE' WHEN credit_legs = 0 THEN 'MISSING_CREDIT_SIDE'
        WHEN leg_count > 2 THEN 'EXTRA_LEGS' WHEN debit_total = credit_total THEN 'BALANCED'
        ELSE 'DISCREPANCY' END AS integrity_status
FROM valid WHERE transaction_type = 'TRANSFER' AND transfer_id IS NOT NULL GROUP BY transfer_id
"""


def transfer_break_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each one-sided transfer by whether its missing leg failed validation or never arrived."""
    return reconciliation.find_break_causes(
        validate_subset(read_history(spark, data_dir), is_transfer_leg())
    )


TRANSFER_BREAK_CAUSES_SQL = f"""
WITH {HISTORY_CTES},
legs AS (
    FROM flagged WHERE transaction_type = 'TRANSFER' AND direction IN ('DEBIT', 'CREDIT') AND transfer_id IS NOT NULL),
breaks AS (
    SELECT transfer_id, if(min(direction) = 'DEBIT', 'CREDIT', 'DEBIT') AS missing_side,
        coalesce(sum(amount), 0) AS open_amount, min(transaction_at) AS open_since
    FROM legs WHERE is_valid GROUP BY transfer_id HAVING count(DISTINCT direction) = 1)
SELECT b.*, count(l.id) AS rejected_legs,
    first(CASE WHEN l.id IS NULL THEN 'NEVER_ARRIVED' WHEN is_duplicate THEN 'DUP_TXN'
        WHEN is_non_positive THEN 'NEG_AMOUNT' ELSE 'ORPHANED_TXN' END ORDER BY loaded_at, id) AS cause
FROM breaks b LEFT JOIN legs l ON l.transfer_id = b.transfer_id AND l.direction = b.missing_side GROUP BY ALL
"""


def transfer_break_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of one-sided transfers after each load date on which the backlog changed."""
    return reconciliation.compute_break_backlog(read_history(spark, data_dir))


# Validation is rerun for each load date, using only the rows loaded on or before that date.
TRANSFER_BREAK_BACKLOG_SQL = f"""
WITH days AS (
    SELECT DISTINCT loaded_at::DATE AS load_date, dense_rank() OVER (ORDER BY loaded_at::DATE) AS step
    FROM wallet_transactions),
known AS (SELECT *, false AS is_malformed FROM wallet_transactions JOIN days ON loaded_at::DATE <= load_date),
breaks AS (
    SELECT step, transfer_id, coalesce(sum(amount), 0) AS amount FROM ({validate_rows_sql('known', copies='step, transaction_id')})
    WHERE is_valid AND transaction_type = 'TRANSFER' AND direction IN ('DEBIT', 'CREDIT') AND transfer_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT direction) = 1),
former AS (SELECT step + 1 AS step, transfer_id, amount AS former_amount FROM breaks)
SELECT load_date, count(*) - count(former_amount) AS opened, count(*) - count(amount) AS closed,
    count(amount) AS open_transfers, coalesce(sum(amount), 0) AS open_amount
FROM breaks FULL JOIN former USING (step, transfer_id) JOIN days USING (step)
GROUP BY load_date HAVING bool_or(amount IS DISTINCT FROM former_amount)
"""


def reverse_broken_transfers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    loaded_before: datetime = datetime(2024, 4, 1),
    run_time: datetime = RUN_TIME,
    admin_id: str = "ADM_RECON",
    blocked_ids: Collection[str] = BLOCKED_IDS,
) -> DataFrame:
    """Write draft reversals, for review, of unbalanced transfers whose legs all loaded before ``loaded_before``."""
    valid_history = read_valid_history(spark, data_dir, blocked_ids=blocked_ids)
    reversals = reconciliation.build_reversals(
        read_history(spark, data_dir), valid_history, loaded_before, run_time, admin_id
    )
    return open_warehouse(spark, warehouse_dir).replace("drafted_reversals", reversals)


REVERSE_BROKEN_TRANSFERS_SQL = f"""
WITH {HISTORY_CTES},
legs AS (
    FROM valid
    WHERE transaction_type = 'TRANSFER' AND direction IN ('DEBIT', 'CREDIT') AND amount > 0 AND transfer_id IS NOT NULL
    WINDOW transfer AS (PARTITION BY transfer_id)
    QUALIFY sum(effect) OVER transfer <> 0 AND max(loaded_at) OVER transfer < '2024-04-01')
SELECT id AS source_id, 'REV_' || id AS transaction_id, account_id, customer_id, 'ADJUSTMENT' AS transaction_type,
    amount, if(direction = 'DEBIT', 'CREDIT', 'DEBIT') AS direction, legs.transaction_id AS reference_transaction_id,
    transfer_id, TIMESTAMP '2024-04-08' AS transaction_at, 'ADM_RECON' AS admin_id,
    '{reconciliation.REVERSAL_REASON}' AS audit_reason
FROM legs ANTI JOIN wallet_transactions booked ON booked.transaction_id = 'REV_' || legs.id
"""


def daily_reconciliation(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write daily control totals of debits, credits and rejected rows, for all transactions and for transfers only."""
    totals = reconciliation.compute_daily_control_totals(
        read_history(spark, data_dir), read_valid_history(spark, data_dir)
    )
    return open_warehouse(spark, warehouse_dir).replace(
        "reconciliation_results", totals
    )


DAILY_RECONCILIATION_SQL = f"""
WITH {HISTORY_CTES}
SELECT scope, day AS recon_date,
    coalesce(sum(amount) FILTER (is_valid AND direction = 'DEBIT'), 0) AS total_debit,
    coalesce(sum(amount) FILTER (is_valid AND direction = 'CREDIT'), 0) AS total_credit,
    total_credit - total_debit AS unresolved_difference, count(*) FILTER (NOT is_valid) AS invalid_txns_count,
    if(unresolved_difference = 0, 'PASS', 'FAILED') AS recon_status
FROM (
    SELECT 'all' AS scope, * FROM flagged
    UNION ALL SELECT 'transfers', * FROM flagged WHERE transaction_type = 'TRANSFER')
GROUP BY scope, day
"""


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, value and balance difference of reconciled transfers by day and audit status."""
    return reconciliation.summarize_reconciliation(
        reconciliation.extract_transfer_legs(
            read_valid_raw_transactions(spark, data_dir)
        )
    )


RECONCILIATION_SUMMARY_SQL = f"""
SELECT transfer_at::DATE AS report_date, audit_status, count(*) AS row_count,
    coalesce(sum(debit_amount), 0) AS total_debit, coalesce(sum(credit_amount), 0) AS total_credit,
    coalesce(sum(balance_difference), 0) AS net_difference,
    coalesce(sum(abs(balance_difference)), 0) AS absolute_difference
FROM ({TRANSFER_RECONCILIATION_SQL}) GROUP BY ALL
"""


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile top-ups with partner bank statements by payment reference, flagging unmatched items on either side."""
    return bank.reconcile_with_bank(
        read_valid_history(spark, data_dir),
        read_table(spark, data_dir, "bank_statement_lines"),
    )


_BANK_SIDES = f"""
{HISTORY_CTES},
top_ups AS (
    SELECT *, nullif(lower(trim(transaction_id, ' ')), '') AS reference FROM valid WHERE transaction_type = 'TOPUP'),
lines AS (SELECT DISTINCT *, nullif(lower(trim(transaction_ref, ' ')), '') AS reference FROM bank_statement_lines)"""

BANK_RECONCILIATION_SQL = f"""
WITH {_BANK_SIDES},
l AS (SELECT reference, count(*) AS n, sum(amount) AS amount FROM top_ups GROUP BY ALL),
b AS (SELECT reference, count(*) AS n, sum(amount) AS amount FROM lines GROUP BY ALL)
SELECT reference, coalesce(l.n, 0) AS ledger_count, coalesce(b.n, 0) AS bank_count,
    coalesce(l.amount, 0) AS ledger_amount, coalesce(b.amount, 0) AS bank_amount,
    bank_amount - ledger_amount AS difference,
    CASE WHEN l.n IS NULL THEN 'BANK_ONLY' WHEN b.n IS NULL THEN 'LEDGER_ONLY' WHEN l.n + b.n > 2 THEN 'MULTIPLE'
        WHEN l.amount = b.amount THEN 'MATCHED' ELSE 'AMOUNT_MISMATCH' END AS match_status
FROM l FULL JOIN b USING (reference) WHERE reference IS NOT NULL
"""


def bank_match_suggestions(
    spark: SparkSession, data_dir: str, *, booking_hours: int = 96
) -> DataFrame:
    """Suggest a matching top-up, by account, amount and time, for each statement line without a payment reference."""
    statement_lines = read_table(spark, data_dir, "bank_statement_lines")
    return bank.suggest_matches(
        read_valid_history(spark, data_dir), statement_lines, booking_hours
    )


BANK_MATCH_SUGGESTIONS_SQL = f"""
WITH {_BANK_SIDES}, unclaimed AS (FROM top_ups ANTI JOIN lines USING (reference))
SELECT line_id, count(id) AS candidate_count, first(id ORDER BY transaction_at DESC, id) AS suggested_id,
    first(transaction_id ORDER BY transaction_at DESC, id) AS suggested_transaction_id
FROM lines l LEFT JOIN unclaimed t ON t.account_id = l.account_id AND t.amount = l.amount
    AND transaction_at BETWEEN booked_at - INTERVAL 96 HOURS AND booked_at
WHERE l.reference IS NULL GROUP BY line_id
"""
