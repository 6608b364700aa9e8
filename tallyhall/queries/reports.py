"""Dashboard queries for volume, customers, data quality and manual adjustments."""

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs.refresh import silver_of
from tallyhall.operators import reports
from tallyhall.operators.validation import filter_valid
from tallyhall.queries._inputs import (
    read_history,
    read_raw_transactions,
    read_valid_history,
)
from tallyhall.queries._statements import HISTORY_CTES, SILVER
from tallyhall.sources.tables import read_table

_DEBIT_TOTAL = "coalesce(sum(amount) FILTER (direction = 'DEBIT'), 0) AS total_debit"
_CREDIT_TOTAL = "coalesce(sum(amount) FILTER (direction = 'CREDIT'), 0) AS total_credit"


def volume_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction count and value with a grand total, splitting out transfers to avoid double counting."""
    return reports.aggregate_volume_by_day(read_valid_history(spark, data_dir))


VOLUME_OVERVIEW_SQL = f"""
WITH {HISTORY_CTES}
SELECT grouping(day) = 1 AS is_total, day AS report_date, count(*) AS transaction_count,
    coalesce(sum(amount), 0) AS total_value,
    coalesce(sum(amount) FILTER (transaction_type = 'TRANSFER' AND direction = 'DEBIT'), 0) AS transfer_value,
    coalesce(sum(amount) FILTER (transaction_type IS DISTINCT FROM 'TRANSFER'), 0) AS non_transfer_value
FROM valid GROUP BY ROLLUP (day) HAVING count(*) > 0
"""


def counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, value and share of valid transactions per type."""
    return reports.aggregate_volume_by_type(read_valid_history(spark, data_dir))


COUNTS_BY_TYPE_SQL = f"""
WITH {HISTORY_CTES}
SELECT transaction_type, count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_value,
    count(*) / (SELECT count(*) FROM valid) AS share
FROM valid GROUP BY transaction_type
"""


def daily_debit_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger debits, credits and net movement by day."""
    return reports.aggregate_debits_and_credits(read_valid_history(spark, data_dir))


DAILY_DEBIT_CREDIT_SQL = f"""
WITH {HISTORY_CTES}
SELECT day AS report_date, count(*) FILTER (direction = 'DEBIT') AS debit_count,
    count(*) FILTER (direction = 'CREDIT') AS credit_count, {_DEBIT_TOTAL}, {_CREDIT_TOTAL}, sum(effect) AS net_movement
FROM valid GROUP BY day
"""


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of valid and rejected raw events by day and error code."""
    return reports.summarize_validation_by_day(
        silver_of(read_raw_transactions(spark, data_dir))
    )


QUALITY_SUMMARY_SQL = f"""
WITH {SILVER}
SELECT day AS report_date, error_code, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM silver GROUP BY day, error_code
"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct active customers per day and over trailing 7- and 30-day windows."""
    return reports.count_active_customers(read_valid_history(spark, data_dir))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH {HISTORY_CTES},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date FROM valid)
SELECT report_date, count(DISTINCT customer_id) FILTER (day = report_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > report_date - 7) AS active_7d, count(DISTINCT customer_id) AS active_30d
FROM calendar LEFT JOIN valid ON day BETWEEN report_date - 29 AND report_date GROUP BY report_date
"""


def top_accounts_by_volume(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` accounts per day by transaction value, with their share of the daily total."""
    return reports.get_top_accounts(read_valid_history(spark, data_dir), count)


TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
WITH {HISTORY_CTES}
SELECT day AS report_date,
    row_number() OVER (PARTITION BY day ORDER BY sum(amount) DESC, account_id)::INTEGER AS volume_rank,
    account_id, sum(amount) AS volume, count(*) AS transaction_count,
    sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY day)::DOUBLE AS share
FROM valid WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY day, account_id QUALIFY volume_rank <= 10
"""


def volume_by_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a volume cube over customer region, tier and transaction type, with all subtotals for drill-down."""
    return reports.build_profile_cube(
        read_valid_history(spark, data_dir),
        read_table(spark, data_dir, "wallet_customers"),
    )


VOLUME_BY_CUSTOMER_PROFILE_SQL = f"""
WITH {HISTORY_CTES}
SELECT grouping(home_region, tier, transaction_type)::INTEGER AS rolled_up, home_region, tier, transaction_type,
    count(*) AS transaction_count, coalesce(sum(amount), 0) AS total_value,
    count(DISTINCT customer_id) AS customer_count
FROM valid LEFT JOIN wallet_customers USING (customer_id)
GROUP BY CUBE (home_region, tier, transaction_type) HAVING count(*) > 0
"""


def admin_adjustment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize manual adjustments by administrator and month: amounts, accounts affected and missing audit reasons."""
    return reports.aggregate_adjustments_by_admin(
        filter_valid(reports.flag_missing_reasons(read_history(spark, data_dir)))
    )


ADMIN_ADJUSTMENT_ACTIVITY_SQL = f"""
WITH {HISTORY_CTES}
SELECT admin_id, date_trunc('month', day)::DATE AS activity_month, count(*) AS adjustment_count,
    count(DISTINCT account_id) AS account_count, {_CREDIT_TOTAL}, {_DEBIT_TOTAL}, max(amount) AS largest_amount,
    count(*) FILTER (trim(coalesce(audit_reason, ''), ' ') = '') AS without_reason
FROM valid WHERE transaction_type = 'ADJUSTMENT' GROUP BY ALL
"""
