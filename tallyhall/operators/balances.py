"""Daily and monthly account balances.

Entries are pre-aggregated by account and period, so each account's window partition holds one row
per period regardless of data skew.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    lag,
    last_day,
    lead,
    lit,
    sequence,
    when,
    year,
)

from tallyhall.functions.money import (
    TOTAL_TYPE,
    balance_effect,
    mean_to_cents,
    zero_if_null,
    sum_amount,
)
from tallyhall.functions.rules import first_match, is_credit, is_debit
from tallyhall.functions.times import (
    truncate_to_day,
    days_until,
    timestamp_literal,
    truncate_to_month,
)


def account_history_window(period_col: str) -> WindowSpec:
    """Return a window partitioned by account and ordered by period, with null periods last."""
    return Window.partitionBy("account_id").orderBy(asc_nulls_last(period_col))


def net_change_by_day(ledger: DataFrame) -> DataFrame:
    """Sum signed ledger amounts by account and event date. The sum is null if all of a day's amounts are null."""
    return ledger.groupBy(
        "account_id", truncate_to_day("event_time").alias("snapshot_date")
    ).agg(F.sum("amount").cast(TOTAL_TYPE).alias("net_change"))


def compute_balance_snapshots(ledger: DataFrame, computed_at: datetime) -> DataFrame:
    """Compute each account's end-of-day balance for every day it has an entry in the signed ledger."""
    return net_change_by_day(ledger).select(
        concat_ws(
            "", "account_id", lit("_"), col("snapshot_date").cast("string")
        ).alias("snapshot_id"),
        "account_id",
        "snapshot_date",
        F.sum("net_change")
        .over(account_history_window("snapshot_date"))
        .alias("end_of_day_balance"),
        timestamp_literal(computed_at).alias("computed_at"),
    )


def balances_as_of(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Compute point-in-time balances from the signed ledger, up to and including ``as_of``."""
    return (
        ledger.filter(col("event_time") <= timestamp_literal(as_of))
        .groupBy("account_id")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("current_balance"))
    )


def active_day_balances(valid_df: DataFrame) -> DataFrame:
    """Compute net change, entry count and closing balance per account and active day. Null amounts count as zero."""
    daily_totals = valid_df.groupBy(
        "account_id", truncate_to_day().alias("snapshot_date")
    ).agg(
        sum_amount(balance_effect()).alias("net_change"),
        count("*").alias("entry_count"),
    )
    return daily_totals.withColumn(
        "end_of_day_balance",
        F.sum("net_change").over(account_history_window("snapshot_date")),
    )


def find_overdrawn_days(valid_df: DataFrame) -> DataFrame:
    """Return the active days on which an account closes with a negative balance."""
    return find_negative_snapshots(active_day_balances(valid_df))


def find_negative_snapshots(balances: DataFrame) -> DataFrame:
    """Return negative end-of-day balances with an error code and severity."""
    return (
        balances.filter(col("end_of_day_balance") < 0)
        .select("account_id", "snapshot_date", "end_of_day_balance")
        .withColumns({"error_code": lit("BAL_NEGATIVE"), "severity": lit("High")})
    )


def reconcile_snapshots(
    stored_df: DataFrame, valid_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return mismatches before ``cutoff_date`` between stored snapshots and balances recomputed from valid rows."""

    def prepare_for_join(balances: DataFrame, source: str) -> DataFrame:
        return balances.filter(col("snapshot_date") < cutoff_date).select(
            "account_id",
            "snapshot_date",
            col("end_of_day_balance").cast(TOTAL_TYPE).alias(f"{source}_balance"),
            lit(True).alias(source),
        )

    finding = first_match(
        ("MISSING", col("stored").isNull()),
        ("UNEXPECTED", col("replayed").isNull()),
        ("WRONG_BALANCE", zero_if_null("stored_balance") != col("replayed_balance")),
    )
    replayed_df = active_day_balances(valid_df.filter(truncate_to_day() < cutoff_date))
    return (
        prepare_for_join(stored_df, "stored")
        .join(
            prepare_for_join(replayed_df, "replayed"),
            ["account_id", "snapshot_date"],
            "full",
        )
        .select(
            "account_id",
            "snapshot_date",
            "stored_balance",
            "replayed_balance",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def daily_movement(valid_df: DataFrame, end_date: date) -> DataFrame:
    """Compute daily opening balance, net change and closing balance from each account's first entry to ``end_date``."""
    active_day = col("snapshot_date")
    next_active_day = lead(active_day).over(account_history_window("snapshot_date"))
    gap_filled_df = (
        active_day_balances(valid_df.filter(truncate_to_day() <= end_date))
        .withColumn("next_active_day", next_active_day)
        .withColumn(
            "balance_date",
            explode(days_until(active_day, col("next_active_day"), lit(end_date))),
        )
    )
    is_active = col("balance_date") == active_day
    net_change = zero_if_null(when(is_active, col("net_change")))
    return gap_filled_df.select(
        "account_id",
        "balance_date",
        (col("end_of_day_balance") - net_change).alias("opening_balance"),
        net_change.alias("net_change"),
        col("end_of_day_balance").alias("closing_balance"),
        when(is_active, col("entry_count")).otherwise(0).alias("entry_count"),
    )


def monthly_statements(valid_df: DataFrame, end_date: date) -> DataFrame:
    """Build monthly statements for each account, from its first entry through the month containing ``end_date``."""
    end_month = end_date.replace(day=1)
    # An entry contributes to every end-of-day balance from its transaction date through month end.
    days_held = datediff(last_day(truncate_to_day()), truncate_to_day()) + 1
    monthly_totals = (
        valid_df.filter(truncate_to_month() <= end_month)
        .groupBy("account_id", truncate_to_month().alias("active_month"))
        .agg(
            sum_amount(where=is_credit()).alias("credit"),
            sum_amount(where=is_debit()).alias("debit"),
            count("*").alias("entries"),
            sum_amount(balance_effect() * days_held).alias("dollar_days"),
        )
    )
    account_window = account_history_window("active_month")
    monthly_balances = monthly_totals.withColumns(
        {
            "closing_balance": F.sum(col("credit") - col("debit")).over(account_window),
            "next_month": coalesce(
                lead("active_month").over(account_window), add_months(lit(end_month), 1)
            ),
        }
    )
    months_covered = _month_number("next_month") - _month_number("active_month")
    gap_filled_df = monthly_balances.withColumn(
        "idle_months", explode(sequence(lit(0), months_covered - 1))
    )

    def zero_if_idle(column: str) -> Column:
        return when(col("idle_months") == 0, col(column)).otherwise(0)

    month = add_months("active_month", "idle_months")
    days_in_month = dayofmonth(last_day(month))
    opening_balance = (
        col("closing_balance") - zero_if_idle("credit") + zero_if_idle("debit")
    )
    return gap_filled_df.select(
        "account_id",
        month.alias("statement_month"),
        opening_balance.alias("opening_balance"),
        zero_if_idle("credit").alias("total_credit"),
        zero_if_idle("debit").alias("total_debit"),
        "closing_balance",
        zero_if_idle("entries").alias("entry_count"),
        mean_to_cents(
            opening_balance * days_in_month + zero_if_idle("dollar_days"), days_in_month
        )
        .cast(TOTAL_TYPE)
        .alias("average_daily_balance"),
    )


def wallet_float(valid_df: DataFrame) -> DataFrame:
    """Compute the total end-of-day wallet balance per calendar day, split into funded and overdrawn accounts.

    Totals are running sums of the deltas from each account's active days, so idle accounts add no work.
    """
    closing_balance = col("end_of_day_balance")
    opening_balance = col("previous_balance")

    def compute_delta(agg_fn) -> Column:
        return agg_fn(closing_balance) - agg_fn(opening_balance)

    delta_exprs = {
        "account_count": count_if(opening_balance.isNull()),
        "funded_accounts": compute_delta(lambda balance: count_if(balance > 0)),
        "overdrawn_accounts": compute_delta(lambda balance: count_if(balance < 0)),
        "funded_total": compute_delta(
            lambda balance: sum_amount(balance, where=balance > 0)
        ),
        "overdrawn_total": compute_delta(
            lambda balance: sum_amount(balance, where=balance < 0)
        ),
        "total_balance": sum_amount("net_change"),
    }
    daily_deltas = (
        active_day_balances(valid_df.filter(col("transaction_at").isNotNull()))
        .withColumn(
            "previous_balance",
            lag(closing_balance).over(account_history_window("snapshot_date")),
        )
        .groupBy("snapshot_date")
        .agg(*[expr.alias(name) for name, expr in delta_exprs.items()])
    )
    day = col("snapshot_date")
    date_window = Window.orderBy(day)
    running_totals = daily_deltas.select(
        days_until(day, lead(day).over(date_window), day).alias("dates"),
        *[F.sum(name).over(date_window).alias(name) for name in delta_exprs],
    )
    return running_totals.select(explode("dates").alias("balance_date"), *delta_exprs)


def find_dormant_accounts(
    accounts: DataFrame, valid_df: DataFrame, report_date: date, idle_days: int = 30
) -> DataFrame:
    """Return registered accounts with no entries for at least ``idle_days``, along with their balances."""
    activity = (
        valid_df.filter(truncate_to_day() <= report_date)
        .groupBy("account_id")
        .agg(
            F.max("transaction_at").alias("last_entry_at"),
            sum_amount(balance_effect()).alias("balance"),
        )
    )
    days_since_activity = datediff(
        lit(report_date), coalesce("last_entry_at", "opened_at").cast("date")
    )
    return (
        accounts.join(activity, "account_id", "left")
        .filter(days_since_activity >= idle_days)
        .withColumns(
            {"idle_days": days_since_activity, "balance": zero_if_null("balance")}
        )
        .select("account_id", "customer_id", "last_entry_at", "idle_days", "balance")
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + F.month(date_col)
