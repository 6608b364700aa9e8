"""Point-in-time, daily and monthly balances derived from the typed history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhall.operators import balances, ledger, timelines
from tallyhall.queries._inputs import (
    PREVIOUS_CLOSE,
    QUARTER_END,
    read_history,
    read_valid_history,
)
from tallyhall.queries._statements import (
    PREVIOUS_HISTORY_CTES,
    HISTORY_CTES,
    SIGNED_AMOUNT_SQL,
)
from tallyhall.queries.ledger import APPEND_ONLY_JOURNAL_SQL
from tallyhall.sources.tables import read_table

_CLOSING = "sum(sum(effect)) OVER (PARTITION BY account_id ORDER BY day NULLS LAST)"


def _daily_movement_sql(end_date_sql: str) -> str:
    """Build the ``movement`` CTE: one row per account and day, from its first entry through ``end_date_sql``."""
    return f"""
    calendar AS (
        SELECT account_id, unnest(generate_series(min(day), {end_date_sql}, INTERVAL 1 DAY))::DATE AS day
        FROM valid GROUP BY account_id),
    movement AS (
        SELECT account_id, day, coalesce(sum(effect), 0) AS net_change, count(id) AS entry_count, {_CLOSING} AS closing,
            coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0) AS credit,
            coalesce(sum(amount) FILTER (direction = 'DEBIT'), 0) AS debit
        FROM calendar LEFT JOIN valid USING (account_id, day) GROUP BY account_id, day)"""


def balance_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2024, 2, 29, 23, 59, 59),
) -> DataFrame:
    """Compute each account's balance as of ``moment`` by replaying the ledger."""
    return balances.balances_as_of(
        ledger.build_signed_entries(read_valid_history(spark, data_dir)), moment
    )


BALANCE_AS_OF_SQL = f"""
WITH {HISTORY_CTES}
SELECT account_id, sum({SIGNED_AMOUNT_SQL}) AS current_balance FROM valid WHERE transaction_at <= '2024-02-29 23:59:59'
GROUP BY ALL
"""


def account_running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's audit trail: every ledger entry with its sequence number and running balance."""
    return timelines.compute_running_balances(read_valid_history(spark, data_dir))


ACCOUNT_RUNNING_BALANCES_SQL = f"""
WITH {HISTORY_CTES}
SELECT id, account_id, row_number() OVER trail AS entry_number, transaction_id, transaction_at, effect AS signed_amount,
    sum(effect) OVER trail AS balance_after
FROM valid WINDOW trail AS (PARTITION BY account_id ORDER BY transaction_at NULLS LAST, id)
"""


def balances_at_requested_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time balance for each requested account and timestamp."""
    return timelines.get_point_in_time_balances(
        read_table(spark, data_dir, "balance_requests"),
        read_valid_history(spark, data_dir),
    )


BALANCES_AT_REQUESTED_TIMES_SQL = f"""
WITH {HISTORY_CTES}
SELECT request_id, r.account_id, as_of, coalesce(sum(effect), 0) AS balance, count(id) AS entry_count,
    max(transaction_at) AS last_entry_at
FROM balance_requests r LEFT JOIN valid v ON v.account_id = r.account_id AND transaction_at <= as_of GROUP BY ALL
"""


def balances_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's bitemporal balance at its ``known_at`` load time and the restatement due to late data."""
    requests_df = read_table(spark, data_dir, "balance_requests")
    return timelines.get_bitemporal_balances(
        requests_df, ledger.build_journal(read_history(spark, data_dir))
    )


BALANCES_AS_KNOWN_SQL = f"""
SELECT request_id, r.account_id, as_of, known_at,
    coalesce(sum(amount) FILTER (known_at IS NULL OR posted_at <= known_at), 0) AS known_balance,
    coalesce(sum(amount), 0) AS final_balance, final_balance - known_balance AS restatement
FROM balance_requests r LEFT JOIN ({APPEND_ONLY_JOURNAL_SQL}) j ON j.account_id = r.account_id AND event_time <= as_of
GROUP BY 1, 2, 3, 4
"""


def negative_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's active days with a negative closing balance, which violates the no-overdraft rule."""
    return balances.find_overdrawn_days(read_valid_history(spark, data_dir))


NEGATIVE_CLOSING_BALANCES_SQL = f"""
WITH {HISTORY_CTES}
SELECT account_id, day AS snapshot_date, {_CLOSING} AS end_of_day_balance, 'BAL_NEGATIVE' AS error_code,
    'High' AS severity
FROM valid GROUP BY account_id, day QUALIFY end_of_day_balance < 0
"""


def negative_balance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every interval in which an account was overdrawn, including intraday overdrafts."""
    return timelines.find_overdraft_episodes(read_valid_history(spark, data_dir))


NEGATIVE_BALANCE_EPISODES_SQL = f"""
WITH {HISTORY_CTES},
instants AS (
    SELECT account_id, transaction_at AS moment, count(*) AS entries,
        sum(sum(effect)) OVER (PARTITION BY account_id ORDER BY transaction_at) AS balance
    FROM valid WHERE transaction_at IS NOT NULL GROUP BY account_id, transaction_at),
healed AS (
    SELECT *, min(moment) FILTER (balance >= 0) OVER (PARTITION BY account_id ORDER BY moment DESC) AS ended_at
    FROM instants)
SELECT account_id, min(moment) AS started_at, ended_at, min(balance) AS lowest_balance,
    sum(entries)::BIGINT AS entry_count
FROM healed WHERE balance < 0 GROUP BY ALL
"""


def verify_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    stored: DataFrame | None = None,
    closed_at: datetime = PREVIOUS_CLOSE,
) -> DataFrame:
    """Reconcile daily balance snapshots before ``closed_at`` against a full ledger replay and return the mismatches.

    ``stored`` is the snapshot table to check. It defaults to snapshots built from rows loaded before ``closed_at``.
    """
    if stored is None:
        stored = balances.active_day_balances(
            read_valid_history(spark, data_dir, closed_at)
        )
    return balances.reconcile_snapshots(
        stored, read_valid_history(spark, data_dir), closed_at.date()
    )


VERIFY_SNAPSHOTS_SQL = f"""
WITH {HISTORY_CTES}, {PREVIOUS_HISTORY_CTES},
stored AS (SELECT account_id, day, {_CLOSING} AS stored_balance FROM formerly_valid GROUP BY account_id, day),
replayed AS (SELECT account_id, day, {_CLOSING} AS replayed_balance FROM valid GROUP BY account_id, day)
SELECT account_id, day AS snapshot_date, stored_balance, replayed_balance,
    CASE WHEN stored_balance IS NULL THEN 'MISSING' WHEN replayed_balance IS NULL THEN 'UNEXPECTED'
        ELSE 'WRONG_BALANCE' END AS finding
FROM stored FULL JOIN replayed USING (account_id, day)
WHERE day < '2024-03-01' AND stored_balance IS DISTINCT FROM replayed_balance
"""


def balance_movement(
    spark: SparkSession, data_dir: str, *, end_date: date = QUARTER_END
) -> DataFrame:
    """Compute each account's daily opening balance, net change and closing balance, including inactive days."""
    return balances.daily_movement(read_valid_history(spark, data_dir), end_date)


BALANCE_MOVEMENT_SQL = f"""
WITH {HISTORY_CTES}, {_daily_movement_sql("DATE '2024-03-31'")}
SELECT account_id, day AS balance_date, closing - net_change AS opening_balance, net_change, closing AS closing_balance,
    entry_count
FROM movement
"""


def monthly_account_statements(
    spark: SparkSession, data_dir: str, *, last_month: date = QUARTER_END
) -> DataFrame:
    """Build monthly account statements with opening and closing balances, credits, debits and average daily balance."""
    return balances.monthly_statements(read_valid_history(spark, data_dir), last_month)


MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""
WITH {HISTORY_CTES}, {_daily_movement_sql("DATE '2024-03-31'")},
months AS (
    SELECT account_id, date_trunc('month', day)::DATE AS statement_month,
        arg_min(closing - net_change, day) AS opening_balance, sum(credit) AS total_credit, sum(debit) AS total_debit,
        arg_max(closing, day) AS closing_balance, sum(entry_count)::BIGINT AS entry_count,
        (sum(closing) * 100)::HUGEINT AS cents, max(dayofmonth(day)) AS days
    FROM movement GROUP BY ALL)
SELECT * EXCLUDE (cents, days),
    ((sign(cents) * ((2 * abs(cents) + days) // (2 * days)))::DECIMAL(30) * 0.01)::DECIMAL(38, 2)
        AS average_daily_balance
FROM months
"""


def daily_wallet_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total end-of-day balance across all wallets, split into funded and overdrawn accounts."""
    return balances.wallet_float(read_valid_history(spark, data_dir))


DAILY_WALLET_FLOAT_SQL = f"""
WITH {HISTORY_CTES}, {_daily_movement_sql("(SELECT max(day) FROM valid)")}
SELECT day AS balance_date, count(*) AS account_count,
    count(*) FILTER (closing > 0) AS funded_accounts, count(*) FILTER (closing < 0) AS overdrawn_accounts,
    sum(greatest(closing, 0)) AS funded_total, sum(least(closing, 0)) AS overdrawn_total, sum(closing) AS total_balance
FROM movement GROUP BY day
"""


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = QUARTER_END,
    idle_days: int = 30,
) -> DataFrame:
    """Return registered accounts with no ledger activity for at least ``idle_days``, and their remaining balances."""
    accounts_df = read_table(spark, data_dir, "wallet_accounts")
    return balances.find_dormant_accounts(
        accounts_df, read_valid_history(spark, data_dir), report_date, idle_days
    )


DORMANT_ACCOUNTS_SQL = f"""
WITH {HISTORY_CTES}
SELECT a.account_id, a.customer_id, max(transaction_at) AS last_entry_at,
    (DATE '2024-03-31' - coalesce(last_entry_at, opened_at)::DATE)::INTEGER AS idle_days,
    coalesce(sum(effect), 0) AS balance
FROM wallet_accounts a LEFT JOIN valid v ON v.account_id = a.account_id AND day <= '2024-03-31'
GROUP BY a.account_id, a.customer_id, opened_at HAVING idle_days >= 30
"""


def debit_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's peak rolling 1-hour debit count and peak rolling 24-hour debit amount."""
    return timelines.compute_peak_spending(read_valid_history(spark, data_dir))


DEBIT_VELOCITY_SQL = f"""
WITH {HISTORY_CTES},
debits AS (FROM valid WHERE direction = 'DEBIT' AND amount IS NOT NULL AND transaction_at IS NOT NULL),
periods AS (
    SELECT e.id, e.account_id, e.transaction_at AS ends_at, sum(d.amount) AS in_day,
        count(*) FILTER (d.transaction_at > e.transaction_at - INTERVAL 1 HOUR) AS in_hour
    FROM debits e JOIN debits d ON d.account_id = e.account_id
        AND d.transaction_at <= e.transaction_at AND d.transaction_at > e.transaction_at - INTERVAL 24 HOURS
    GROUP BY 1, 2, 3)
SELECT account_id, count(*) AS debit_count,
    max(in_hour) AS peak_hour_count, first(ends_at ORDER BY in_hour DESC, ends_at) AS peak_hour_end,
    max(in_day) AS peak_day_amount, first(ends_at ORDER BY in_day DESC, ends_at) AS peak_day_end
FROM periods GROUP BY account_id
"""
