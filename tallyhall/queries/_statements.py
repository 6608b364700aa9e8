"""Shared CTEs and SQL fragments for the reference queries."""

# A row's balance contribution. Null amounts stay null in SIGNED_AMOUNT_SQL and count as zero in BALANCE_DELTA_SQL.
SIGNED_AMOUNT_SQL = (
    "CASE direction WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END"
)
BALANCE_DELTA_SQL = f"coalesce({SIGNED_AMOUNT_SQL}, 0)"


def flag_rules_sql(source: str) -> str:
    """Build SQL that adds the deduplication rank and one flag per validation rule to typed rows."""
    return f"""
    SELECT *, NOT (is_duplicate OR is_non_positive OR is_orphan) AS is_valid
    FROM (
        SELECT *, {BALANCE_DELTA_SQL} AS effect, transaction_at::DATE AS day,
            row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_at NULLS LAST, loaded_at, id)
                AS occurrence_rank,
            occurrence_rank > 1 OR transaction_id IS NOT DISTINCT FROM 'BLOCKED' AS is_duplicate,
            coalesce(amount <= 0, false) AS is_non_positive,
            account_id IS NULL OR customer_id IS NULL AS is_orphan
        FROM {source})"""


def parse_payloads_sql(source: str, payload_col: str) -> str:
    """Build SQL that parses a JSON payload into typed columns. Amounts are quoted first to preserve precision."""
    return rf"""
    SELECT * EXCLUDE (body, event, exact_amount, exact_time),
        left(event ->> 'event_id', 50) AS transaction_id,
        left(event ->> 'account_id', 50) AS account_id,
        left(event ->> 'customer_id', 50) AS customer_id,
        left(event ->> 'txn_type', 20) AS transaction_type,
        if(is_malformed, NULL, exact_amount) AS amount,
        left(event ->> 'direction', 10) AS direction,
        left(event ->> 'ref_txn_id', 50) AS reference_transaction_id,
        left(event ->> 'transfer_id', 50) AS transfer_id,
        if(is_malformed, NULL, exact_time) AS transaction_at,
        event ->> 'admin_id' AS admin_id,
        event ->> 'audit_reason' AS audit_reason
    FROM (
        SELECT *,
            try_cast(body ->> 'amount' AS DECIMAL(18, 2)) AS exact_amount,
            try_cast(regexp_replace(body ->> 'event_time', '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS exact_time,
            body IS NULL
                OR ((body ->> 'amount') IS NOT NULL AND exact_amount IS NULL)
                OR ((body ->> 'event_time') IS NOT NULL AND exact_time IS NULL) AS is_malformed,
            if(is_malformed, NULL, body) AS event
        FROM (
            SELECT *, CASE WHEN json_valid({payload_col})
                THEN regexp_replace({payload_col}, '("amount"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END AS body
            FROM {source}))"""


def validate_rows_sql(
    source: str, arrival_order: str = "loaded_at, id", copies: str = "transaction_id"
) -> str:
    """Build SQL that adds ``error_code`` and ``is_valid`` to parsed rows. ``copies`` is the deduplication key."""
    return f"""
    SELECT *, error_code = 'CLEAN' AS is_valid
    FROM (
        SELECT *, transaction_at::DATE AS day, CASE
            WHEN is_malformed THEN 'MALFORMED'
            WHEN transaction_id = 'BLOCKED' OR 1 < row_number() OVER (
                PARTITION BY is_malformed, {copies} ORDER BY transaction_at NULLS LAST, {arrival_order}
            ) THEN 'DUP_TXN'
            WHEN amount <= 0 THEN 'NEG_AMOUNT'
            WHEN account_id IS NULL OR customer_id IS NULL THEN 'ORPHANED_TXN'
            ELSE 'CLEAN' END AS error_code
        FROM {source})"""


# Defines the `flagged` and `valid` CTEs over the typed history.
HISTORY_CTES = f"flagged AS ({flag_rules_sql('wallet_transactions')}), valid AS (FROM flagged WHERE is_valid)"

# Defines the `formerly_valid` CTE: the valid rows as of the previous close, by load time.
PREVIOUS_HISTORY_CTES = f"""
formerly_valid AS (FROM ({flag_rules_sql("(FROM wallet_transactions WHERE loaded_at < '2024-03-01')")}) WHERE is_valid)"""

# Defines the `payments` CTE. Must follow HISTORY_CTES.
PAYMENTS_CTES = """
legs AS (FROM valid WHERE transaction_type = 'TRANSFER' QUALIFY count(*) OVER (PARTITION BY transfer_id) = 2),
payments AS (
    SELECT transfer_id, d.account_id AS sender, c.account_id AS receiver, amount, d.transaction_at AS paid_at
    FROM legs d JOIN legs c USING (transfer_id, amount)
    WHERE d.direction = 'DEBIT' AND c.direction = 'CREDIT' AND d.account_id <> c.account_id)"""

# Defines the `parsed`, `silver` and `valid` CTEs over the raw table.
SILVER = f"""
parsed AS ({parse_payloads_sql('raw_transactions', 'raw_payload')}),
silver AS ({validate_rows_sql('parsed')}),
valid AS (FROM silver WHERE is_valid)"""

# The four measures of the financial summary.
SUMMARY_MEASURES_SQL = """
    count(transaction_id) AS total_transactions,
    sum(amount) AS total_financial_volume,
    ((((200 * sum(amount))::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))::DECIMAL(30) * 0.01)::DECIMAL(18,
    2)
        AS avg_transaction_value,
    count(DISTINCT customer_id) AS unique_active_customers"""

# Transfer reconciliation columns. Expects the debit leg aliased as `d` and the credit leg as `c`.
MATCHED_LEGS_SQL = """
    d.transfer_id, d.account_id AS sender_account, d.customer_id AS sender_customer,
    c.account_id AS receiver_account, c.customer_id AS receiver_customer,
    d.amount AS debit_amount, c.amount AS credit_amount, d.amount::DECIMAL(19, 2) - c.amount AS balance_difference,
    if(c.id IS NULL, 'MISSING_CREDIT_SIDE', if(balance_difference = 0, 'BALANCED', 'DISCREPANCY')) AS audit_status,
    d.transaction_at AS transfer_at"""
