"""Validation rules and additional data quality audits on the typed history."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import audits, refunds, timelines, validation
from tallyhall.queries._inputs import read_history, read_valid_history
from tallyhall.queries._statements import HISTORY_CTES
from tallyhall.queries.reconciliation import CHECK_TRANSFER_INTEGRITY_SQL
from tallyhall.sources.tables import read_table


def _read_dimension_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wallet_accounts"), read_table(
        spark, data_dir, "wallet_customers"
    )


def transaction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with its deduplication rank, occurrence count and one flag per validation rule."""
    return validation.flag_each_rule(read_history(spark, data_dir))


TRANSACTION_FLAGS_SQL = f"""
WITH {HISTORY_CTES}
SELECT id, transaction_id, occurrence_rank, count(*) OVER (PARTITION BY transaction_id) AS occurrence_count,
    is_duplicate, is_non_positive, is_orphan, is_valid, if(is_valid, 'SUCCESS', 'FAILED') AS status
FROM flagged
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, classified as exact replays or conflicting versions."""
    return validation.find_duplicate_ids(read_history(spark, data_dir))


DUPLICATE_ID_REPORT_SQL = """
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (account_id, customer_id, transaction_type, amount, direction, reference_transaction_id,
        transfer_id, transaction_at)) AS versions,
    if(versions = 1, 'REPLAY', 'CONFLICT') AS kind, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM wallet_transactions GROUP BY transaction_id HAVING count(transaction_id) > 1
"""


def recoverable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find otherwise valid transactions that deduplication dropped because an invalid duplicate ranked first."""
    return validation.find_shadowed_duplicates(read_history(spark, data_dir))


RECOVERABLE_TRANSACTIONS_SQL = f"""
WITH {HISTORY_CTES}
SELECT s.id, transaction_id, s.account_id, s.customer_id, s.transaction_type, s.amount, s.direction,
    s.reference_transaction_id, s.transfer_id, s.transaction_at,
    f.id AS faulty_id, if(f.is_non_positive, 'NEG_AMOUNT', 'ORPHANED_TXN') AS fault
FROM flagged f JOIN flagged s USING (transaction_id)
WHERE NOT (f.is_duplicate OR f.is_valid OR s.is_non_positive OR s.is_orphan)
QUALIFY s.occurrence_rank = min(s.occurrence_rank) OVER (PARTITION BY transaction_id)
"""


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each null in a required field and whether its row still passes validation."""
    return audits.find_missing_fields(
        validation.validate_subset(
            read_history(spark, data_dir), audits.has_missing_field()
        )
    )


CHECK_REQUIRED_FIELDS_SQL = f"WITH {HISTORY_CTES} " + " UNION ALL ".join(
    f"SELECT id, transaction_id, '{field}' AS field_name, is_valid FROM flagged WHERE {field} IS NULL"
    for field in audits.REQUIRED_FIELDS
)


def check_type_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with an unknown type, an unknown direction, or an invalid direction for their type."""
    return audits.find_type_direction_violations(read_history(spark, data_dir))


CHECK_TYPE_DIRECTION_SQL = """
SELECT id, transaction_id, transaction_type, direction, CASE
    WHEN coalesce(transaction_type, '') NOT IN ('TOPUP', 'PURCHASE', 'REFUND', 'TRANSFER', 'ADJUSTMENT')
        THEN 'UNKNOWN_TYPE'
    WHEN coalesce(direction, '') NOT IN ('CREDIT', 'DEBIT') THEN 'UNKNOWN_DIRECTION'
    WHEN transaction_type || ' ' || direction IN ('TOPUP DEBIT', 'REFUND DEBIT', 'PURCHASE CREDIT')
        THEN 'WRONG_DIRECTION'
    END AS finding
FROM wallet_transactions WHERE finding IS NOT NULL
"""


def check_temporal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose load time precedes their event time, which suggests clock skew."""
    return audits.find_early_loads(read_history(spark, data_dir))


CHECK_TEMPORAL_ORDER_SQL = """
SELECT id, transaction_id, transaction_at, loaded_at,
    epoch_us(transaction_at) - epoch_us(loaded_at) AS microseconds_ahead
FROM wallet_transactions WHERE loaded_at < transaction_at
"""


def check_account_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that do not reference a registered, already opened account and its registered customer."""
    return audits.find_referential_violations(
        read_history(spark, data_dir), *_read_dimension_tables(spark, data_dir)
    )


CHECK_ACCOUNT_REFERENCES_SQL = """
SELECT id, transaction_id, t.account_id, t.customer_id, CASE
    WHEN t.account_id IS NULL OR t.customer_id IS NULL THEN 'MISSING_OWNER'
    WHEN a.account_id IS NULL THEN 'UNKNOWN_ACCOUNT' WHEN c.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
    WHEN a.customer_id <> t.customer_id THEN 'WRONG_OWNER' WHEN transaction_at < opened_at THEN 'BEFORE_OPENING'
    END AS finding
FROM wallet_transactions t
LEFT JOIN wallet_accounts a ON a.account_id = t.account_id
LEFT JOIN wallet_customers c ON c.customer_id = t.customer_id
WHERE finding IS NOT NULL
"""


def check_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each refund references an earlier valid purchase and does not exceed its amount."""
    return refunds.validate_refund_references(read_valid_history(spark, data_dir))


CHECK_REFUNDS_SQL = f"""
WITH {HISTORY_CTES}
SELECT r.id, r.transaction_id, r.reference_transaction_id, r.amount AS refund_amount, o.amount AS original_amount, CASE
    WHEN r.reference_transaction_id IS NULL THEN 'MISSING_REF' WHEN o.id IS NULL THEN 'UNKNOWN_REF'
    WHEN o.transaction_type IS DISTINCT FROM 'PURCHASE' THEN 'NOT_A_PURCHASE'
    WHEN o.transaction_at > r.transaction_at THEN 'REF_IN_FUTURE'
    WHEN r.amount > o.amount THEN 'EXCEEDS'
    WHEN r.amount <= o.amount THEN 'OK' ELSE 'AMOUNT_UNKNOWN' END AS refund_status
FROM valid r LEFT JOIN valid o ON o.transaction_id = r.reference_transaction_id WHERE r.transaction_type = 'REFUND'
"""


def cumulative_refund_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose total refunds exceed the purchase amount, even if no single refund does."""
    return refunds.find_refund_overruns(read_valid_history(spark, data_dir))


CUMULATIVE_REFUND_OVERRUNS_SQL = f"""
WITH {HISTORY_CTES},
refunds AS (
    SELECT *, sum(amount) OVER (PARTITION BY reference_transaction_id ORDER BY transaction_at NULLS LAST, id) AS so_far
    FROM valid WHERE transaction_type = 'REFUND' AND amount IS NOT NULL)
SELECT p.transaction_id, p.account_id, p.amount AS purchase_amount, count(*) AS refund_count,
    sum(r.amount) AS refunded_total, sum(r.amount) - p.amount AS excess,
    arg_min(r.id, so_far) FILTER (so_far > p.amount) AS first_excess_id
FROM valid p JOIN refunds r ON r.reference_transaction_id = p.transaction_id
WHERE p.transaction_type = 'PURCHASE' GROUP BY 1, 2, 3 HAVING sum(r.amount) > p.amount
"""


def correction_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve refunds and correcting entries to the root transaction of their reference chain."""
    return refunds.resolve_chain_roots(read_valid_history(spark, data_dir))


CORRECTION_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE {HISTORY_CTES},
descent AS (
    SELECT id, transaction_id, reference_transaction_id IS NULL AS is_rooted, transaction_id AS top,
        transaction_type AS top_type, 0 AS links
    FROM valid v WHERE NOT EXISTS (FROM valid p WHERE p.transaction_id = v.reference_transaction_id)
    UNION ALL
    SELECT v.id, v.transaction_id, is_rooted, top, top_type, links + 1
    FROM descent d JOIN valid v ON v.reference_transaction_id = d.transaction_id)
SELECT id, v.transaction_id,
    CASE is_rooted WHEN true THEN 'ROOTED' WHEN false THEN 'DANGLING' ELSE 'CYCLE' END AS chain_status,
    if(is_rooted, top, NULL) AS root_transaction_id, if(is_rooted, top_type, NULL) AS root_type,
    if(is_rooted, links, NULL) AS depth
FROM valid v LEFT JOIN descent USING (id) WHERE reference_transaction_id IS NOT NULL
"""


def check_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manual adjustments missing the required admin ID or audit reason."""
    return audits.find_undocumented_adjustments(read_history(spark, data_dir))


CHECK_ADJUSTMENTS_SQL = """
SELECT id, transaction_id, account_id, amount,
    trim(coalesce(admin_id, ''), ' ') = '' AS lacks_admin, trim(coalesce(audit_reason, ''), ' ') = '' AS lacks_reason
FROM wallet_transactions WHERE transaction_type = 'ADJUSTMENT' AND (lacks_admin OR lacks_reason)
"""


def check_account_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who transact on multiple accounts, violating the one-account-per-customer rule."""
    return audits.find_multi_account_customers(read_valid_history(spark, data_dir))


CHECK_ACCOUNT_OWNERSHIP_SQL = f"""
WITH {HISTORY_CTES}
SELECT customer_id, count(DISTINCT account_id) AS account_count, min(account_id) AS smallest_account_id,
    max(account_id) AS largest_account_id, count(*) AS transaction_count
FROM valid GROUP BY ALL HAVING account_count > 1
"""


def suspected_double_charges(
    spark: SparkSession, data_dir: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find purchases repeated within ``within_seconds`` under a new transaction ID, which deduplication by ID misses."""
    return timelines.find_double_charges(
        read_valid_history(spark, data_dir), within_seconds
    )


SUSPECTED_DOUBLE_CHARGES_SQL = f"""
WITH {HISTORY_CTES}
SELECT id, transaction_id, account_id, amount, transaction_at, lag(id) OVER alike AS previous_id,
    epoch_us(transaction_at) - lag(epoch_us(transaction_at)) OVER alike AS gap_microseconds
FROM valid WHERE transaction_type = 'PURCHASE' AND amount IS NOT NULL AND transaction_at IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, amount ORDER BY transaction_at, id)
QUALIFY gap_microseconds <= 60000000
"""


def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every transaction against all row-level and referential rules and list its violations."""
    return audits.find_all_violations(
        read_history(spark, data_dir), *_read_dimension_tables(spark, data_dir)
    )


STRICT_VALIDATION_SQL = f"""
WITH {HISTORY_CTES}
SELECT *, if(violations = '', 'SUCCESS', 'FAILED') AS status FROM (
    SELECT id, transaction_id, concat_ws(',',
        if(is_duplicate, 'DUP_TXN', NULL), if(is_non_positive, 'NEG_AMOUNT', NULL), if(is_orphan, 'ORPHANED_TXN', NULL),
        if(id IN (SELECT id FROM ({CHECK_REQUIRED_FIELDS_SQL})), 'MISSING_FIELD', NULL),
        if(id IN (SELECT id FROM ({CHECK_TYPE_DIRECTION_SQL})), 'TYPE_DIRECTION', NULL),
        if(id IN (SELECT id FROM ({CHECK_TEMPORAL_ORDER_SQL})), 'LOADED_EARLY', NULL),
        if(id IN (SELECT id FROM ({CHECK_ACCOUNT_REFERENCES_SQL})), 'ACCOUNT_REFERENCE', NULL),
        if(id IN (SELECT id FROM ({CHECK_ADJUSTMENTS_SQL})), 'ADJUSTMENT_AUDIT', NULL),
        if(id IN (SELECT id FROM ({CHECK_REFUNDS_SQL}) WHERE refund_status <> 'OK'), 'REFUND_LINK', NULL),
        if(is_valid AND transaction_type = 'TRANSFER' AND (transfer_id IS NULL OR transfer_id IN (
            SELECT transfer_id FROM ({CHECK_TRANSFER_INTEGRITY_SQL}) WHERE integrity_status <> 'BALANCED'
        )), 'TRANSFER_INTEGRITY', NULL)) AS violations
    FROM flagged)
"""
