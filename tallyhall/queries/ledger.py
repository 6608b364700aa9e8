"""Ledger audit queries: accounting entries, the append-only journal, checksums and sampling."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs.journal import JOURNAL, append_to_journal
from tallyhall.operators import closing, ledger, selection
from tallyhall.queries._inputs import (
    PREVIOUS_CLOSE,
    read_history,
    open_warehouse,
    read_valid_history,
)
from tallyhall.queries._statements import (
    PREVIOUS_HISTORY_CTES,
    HISTORY_CTES,
    SIGNED_AMOUNT_SQL,
)


def accounting_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounting entries with a positive amount, a direction and a derived signed amount."""
    return ledger.build_accounting_entries(read_valid_history(spark, data_dir))


ACCOUNTING_LEDGER_SQL = f"""
WITH {HISTORY_CTES}
SELECT id AS entry_id, transaction_id, account_id, amount, direction, {SIGNED_AMOUNT_SQL} AS signed_amount, transfer_id,
    transaction_at AS event_time
FROM valid
"""


def append_only_journal(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the ledger as an append-only journal, posting a reversal for each superseded entry."""
    warehouse = open_warehouse(spark, warehouse_dir)
    append_to_journal(warehouse, read_history(spark, data_dir))
    return warehouse.read(JOURNAL)


APPEND_ONLY_JOURNAL_SQL = f"""
WITH {HISTORY_CTES},
tenures AS (
    SELECT *, min(loaded_at) OVER (
        PARTITION BY transaction_id ORDER BY occurrence_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS outranked_at
    FROM flagged WHERE transaction_id IS DISTINCT FROM 'BLOCKED'
    QUALIFY coalesce(outranked_at > loaded_at, true) AND NOT is_non_positive AND NOT is_orphan)
SELECT id AS source_id, 'POST' AS entry_kind, transaction_id, account_id, effect AS amount,
    transaction_at AS event_time, loaded_at AS posted_at
FROM tenures
UNION ALL
SELECT id, 'REVERSAL', transaction_id, account_id, -effect, transaction_at, outranked_at
FROM tenures WHERE outranked_at IS NOT NULL
"""


def closed_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and superseded entries changed each closed month, to decide whether to restate it."""
    return closing.restatements(ledger.build_journal(read_history(spark, data_dir)))


CLOSED_MONTH_RESTATEMENTS_SQL = f"""
SELECT date_trunc('month', event_time)::DATE AS restated_month, date_trunc('month', posted_at)::DATE AS posted_month,
    count(*) FILTER (entry_kind = 'POST') AS late_entries,
    count(*) FILTER (entry_kind = 'REVERSAL') AS reversed_entries,
    count(DISTINCT account_id) AS account_count, sum(amount) AS net_change, sum(abs(amount)) AS gross_change
FROM ({APPEND_ONLY_JOURNAL_SQL}) WHERE posted_month > restated_month GROUP BY ALL
"""


def monthly_trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trial balance of wallets and contra accounts, including in-transit and suspense balances."""
    return closing.trial_balance(read_valid_history(spark, data_dir))


MONTHLY_TRIAL_BALANCE_SQL = f"""
WITH {HISTORY_CTES},
postings AS (
    SELECT date_trunc('month', day)::DATE AS month, unnest([effect, -effect]) AS posted,
        unnest(['CUSTOMER_WALLETS', CASE transaction_type
            WHEN 'TOPUP' THEN 'BANK_CLEARING' WHEN 'PURCHASE' THEN 'MERCHANT_SETTLEMENT'
            WHEN 'REFUND' THEN 'MERCHANT_SETTLEMENT' WHEN 'TRANSFER' THEN 'TRANSFERS_IN_TRANSIT'
            WHEN 'ADJUSTMENT' THEN 'MANUAL_ADJUSTMENTS' ELSE 'SUSPENSE' END]) AS book
    FROM valid),
books AS (
    SELECT month AS book_month, unnest(['CUSTOMER_WALLETS', 'BANK_CLEARING', 'MERCHANT_SETTLEMENT',
        'TRANSFERS_IN_TRANSIT', 'MANUAL_ADJUSTMENTS', 'SUSPENSE']) AS book_account
    FROM (SELECT DISTINCT month FROM postings))
SELECT book_month, book_account, sum(greatest(-posted, 0)) AS total_debit, sum(greatest(posted, 0)) AS total_credit,
    sum(coalesce(sum(posted), 0)) OVER (PARTITION BY book_account ORDER BY book_month NULLS LAST) AS closing_balance
FROM books LEFT JOIN postings ON month IS NOT DISTINCT FROM book_month AND book = book_account GROUP BY 1, 2
"""


def check_append_only(
    spark: SparkSession,
    data_dir: str,
    *,
    closed_at: datetime = PREVIOUS_CLOSE,
    old: DataFrame | None = None,
    new: DataFrame | None = None,
) -> DataFrame:
    """Find ledger entries as of ``closed_at`` that late-arriving duplicates have since changed or removed.

    Pass ``old`` and ``new`` to compare any two ledger versions instead, such as stored snapshots.
    """
    old = read_valid_history(spark, data_dir, closed_at) if old is None else old
    return ledger.find_modified_entries(
        old, read_valid_history(spark, data_dir) if new is None else new
    )


CHECK_APPEND_ONLY_SQL = f"""
WITH {HISTORY_CTES}, {PREVIOUS_HISTORY_CTES}
SELECT o.transaction_id, if(n.id IS NULL, 'REMOVED', 'CHANGED') AS change_kind,
    o.id AS old_id, o.account_id AS old_account_id, o.amount AS old_amount, o.transaction_at AS old_event_time,
    n.id AS new_id, n.account_id AS new_account_id, n.amount AS new_amount, n.transaction_at AS new_event_time
FROM formerly_valid o LEFT JOIN valid n ON n.transaction_id IS NOT DISTINCT FROM o.transaction_id
WHERE (o.account_id, o.amount, o.direction, o.transfer_id, o.transaction_at)
    IS DISTINCT FROM (n.account_id, n.amount, n.direction, n.transfer_id, n.transaction_at)
"""


def ledger_daily_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ledger checksums so that a later copy can be verified without a row-by-row comparison."""
    return ledger.compute_daily_checksums(read_valid_history(spark, data_dir))


LEDGER_DAILY_CHECKSUMS_SQL = f"""
WITH {HISTORY_CTES},
prints AS (
    SELECT day, ('0x' || sha256(concat(transaction_id, '|', account_id, '|', (amount::DECIMAL(30, 2) * 100)::BIGINT,
        '|',
        direction, '|', transfer_id, '|', epoch_us(transaction_at)))[:15])::BIGINT::DECIMAL(38, 0) AS fingerprint
    FROM valid)
SELECT day AS ledger_date, count(*) AS entry_count, sum(fingerprint) AS checksum,
    sum(sum(fingerprint)) OVER (ORDER BY day NULLS LAST) AS running_checksum
FROM prints GROUP BY day
"""


def monetary_unit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    start: Decimal = Decimal("2500.00"),
    interval: Decimal = Decimal("10000.00"),
) -> DataFrame:
    """Draw a deterministic audit sample weighted by amount. Entries of ``interval`` or more are always selected."""
    return selection.sample_monetary_units(
        read_valid_history(spark, data_dir), start, interval
    )


MONETARY_UNIT_SAMPLE_SQL = f"""
WITH {HISTORY_CTES},
lined_up AS (
    SELECT id, transaction_id, account_id, amount,
        sum(amount) OVER (ORDER BY transaction_at NULLS LAST, id) AS cumulative_amount
    FROM valid WHERE amount IS NOT NULL)
SELECT *, (floor(cumulative_amount + 7500)::HUGEINT // 10000
    - floor(cumulative_amount - amount + 7500)::HUGEINT // 10000)::BIGINT AS hits
FROM lined_up WHERE hits > 0
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually large transactions per account and type, using the median absolute deviation (MAD)."""
    return selection.find_amount_outliers(read_valid_history(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
WITH {HISTORY_CTES},
centered AS (
    SELECT id, account_id, transaction_type, amount, quantile_disc(amount, 0.5) OVER alike AS median_amount
    FROM valid WHERE amount IS NOT NULL AND transaction_type IS NOT NULL
    WINDOW alike AS (PARTITION BY account_id, transaction_type) QUALIFY count(*) OVER alike >= 10)
SELECT *, quantile_disc(abs(amount - median_amount), 0.5) OVER (PARTITION BY account_id, transaction_type)
    AS median_deviation
FROM centered QUALIFY median_deviation > 0 AND amount - median_amount > 10 * median_deviation::DECIMAL(30, 2)
"""
