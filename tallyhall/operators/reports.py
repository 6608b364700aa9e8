"""Reporting tables for the finance dashboards.

Unpartitioned windows are used only on aggregates with one row per day or per transaction type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    grouping,
    grouping_id,
    inline,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tallyhall.functions.money import AMOUNT, TOTAL_TYPE, mean_to_cents, sum_amount
from tallyhall.functions.rules import (
    false_if_null,
    is_blank,
    is_credit,
    is_debit,
    is_type,
)
from tallyhall.functions.times import truncate_to_day, days_until, truncate_to_month
from tallyhall.plans.firsts import top_n_per_group
from tallyhall.plans.scratch import materialize
from tallyhall.vocabulary import ADJUSTMENT, TRANSFER

SUMMARY_KEY = ("report_date", "transaction_type", "direction")


def build_financial_summary(valid_df: DataFrame) -> DataFrame:
    """Compute the count, unsigned volume, exact mean and distinct customers per day, type and direction."""
    volume = F.sum("amount").cast(TOTAL_TYPE)
    return (
        valid_df.withColumn("report_date", truncate_to_day())
        .groupBy(*SUMMARY_KEY)
        .agg(
            count("transaction_id").alias("total_transactions"),
            volume.alias("total_financial_volume"),
            mean_to_cents(volume, count("amount"))
            .cast(AMOUNT)
            .alias("avg_transaction_value"),
            count_distinct("customer_id").alias("unique_active_customers"),
        )
    )


def sort_summary(summary_df: DataFrame) -> DataFrame:
    """Sort the financial summary by date, then volume, both descending."""
    return summary_df.orderBy(
        desc_nulls_first("report_date"), desc_nulls_first("total_financial_volume")
    )


def aggregate_volume_by_day(valid_df: DataFrame) -> DataFrame:
    """Aggregate count and value per day, with a grand total. Transfer value sums only debits to avoid double counting."""
    return (
        valid_df.groupBy(truncate_to_day().alias("report_date"))
        .agg(
            count("*").alias("rows"),
            sum_amount().alias("value"),
            sum_amount(where=is_type(TRANSFER) & is_debit()).alias("transferred"),
            sum_amount(where=~false_if_null(is_type(TRANSFER))).alias("other"),
        )
        .rollup("report_date")
        .agg(
            (grouping("report_date") == 1).alias("is_total"),
            F.sum("rows").alias("transaction_count"),
            sum_amount("value").alias("total_value"),
            sum_amount("transferred").alias("transfer_value"),
            sum_amount("other").alias("non_transfer_value"),
        )
        .select(
            "is_total",
            "report_date",
            "transaction_count",
            "total_value",
            "transfer_value",
            "non_transfer_value",
        )
    )


def aggregate_volume_by_type(valid_df: DataFrame) -> DataFrame:
    """Aggregate count, value and share of all rows per transaction type."""
    type_totals_df = valid_df.groupBy("transaction_type").agg(
        count("*").alias("transaction_count"), sum_amount().alias("total_value")
    )
    return type_totals_df.withColumn("share", _share_of("transaction_count"))


def aggregate_debits_and_credits(valid_df: DataFrame) -> DataFrame:
    """Aggregate debits, credits and net movement per day."""
    return (
        valid_df.groupBy(truncate_to_day().alias("report_date"))
        .agg(
            count_if(is_debit()).alias("debit_count"),
            count_if(is_credit()).alias("credit_count"),
            sum_amount(where=is_debit()).alias("total_debit"),
            sum_amount(where=is_credit()).alias("total_credit"),
        )
        .withColumn("net_movement", col("total_credit") - col("total_debit"))
    )


def summarize_validation_by_day(silver_df: DataFrame) -> DataFrame:
    """Count rows per day and error code, with each code's share of the daily total."""
    counts_df = silver_df.groupBy(
        truncate_to_day().alias("report_date"), "error_code"
    ).agg(count("*").alias("row_count"))
    return counts_df.withColumn("share", _share_of("row_count", "report_date"))


def count_active_customers(
    valid_df: DataFrame, period_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct customer counts over trailing periods for every calendar day.

    Each active day opens an interval that ends when the period expires or the customer is next active.
    A customer's intervals never overlap, so the distinct count is a running sum of +1 per start and -1 per end.
    """
    day = col("day")
    gap_days = datediff(
        lead(day).over(Window.partitionBy("customer_id").orderBy(day)), day
    )
    activity_df = (
        valid_df.filter(col("transaction_at").isNotNull())
        .select("customer_id", truncate_to_day().alias("day"))
        .distinct()
        .withColumn("gap", least(gap_days, lit(max(period_days))))
        .groupBy("day", "gap")
        .count()
    )

    def build_delta(period: int, effective_date: Column, sign: int) -> Column:
        return struct(
            lit(period).alias("period"),
            effective_date.alias("day"),
            (col("count") * sign).alias("step"),
        )

    start_deltas = [build_delta(period, day, 1) for period in period_days]
    end_deltas = [
        build_delta(period, date_add(day, least("gap", lit(period))), -1)
        for period in period_days
    ]
    period_cols = {period: f"active_{period}d" for period in period_days}
    deltas_df = (
        activity_df.select(inline(array(*start_deltas, *end_deltas)))
        .groupBy(day)
        .agg(
            bool_or(col("step") > 0).alias("has_activity"),
            *[
                F.sum(when(col("period") == period, col("step"))).alias(name)
                for period, name in period_cols.items()
            ],
        )
    )
    date_window = Window.orderBy(day)
    active_counts_df = deltas_df.select(
        days_until(day, lead(day).over(date_window), day).alias("dates"),
        F.max(when(col("has_activity"), day))
        .over(Window.partitionBy())
        .alias("last_day"),
        *[F.sum(name).over(date_window).alias(name) for name in period_cols.values()],
    )
    return (
        active_counts_df.withColumn("report_date", explode("dates"))
        .filter(col("report_date") <= col("last_day"))
        .select("report_date", *period_cols.values())
    )


def get_top_accounts(valid_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top accounts by volume, with their share of the daily total."""
    account_volumes_df = materialize(
        valid_df.dropna(subset=["transaction_at", "amount"])
        .groupBy(truncate_to_day().alias("report_date"), "account_id")
        .agg(sum_amount().alias("volume"), count("*").alias("transaction_count"))
    )
    daily_totals_df = account_volumes_df.groupBy("report_date").agg(
        F.sum("volume").alias("day_volume")
    )
    share = col("volume").cast("double") / col("day_volume").cast("double")
    return (
        top_n_per_group(
            account_volumes_df,
            ["report_date"],
            [desc("volume"), "account_id"],
            top_n,
            "volume_rank",
        )
        .join(daily_totals_df, "report_date")
        .select(
            "report_date",
            "volume_rank",
            "account_id",
            "volume",
            "transaction_count",
            share.alias("share"),
        )
    )


def build_profile_cube(valid_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Build a cube of volume and distinct customers by region, tier and transaction type.

    Each customer has one region and tier, so customer counts are additive across both. Counting only a customer's
    first type makes them additive across types too, so the cube runs on a small pre-aggregate, not per-customer rows.
    """
    dimensions = ("home_region", "tier", "transaction_type")
    is_first_type = (
        row_number().over(Window.partitionBy("customer_id").orderBy("transaction_type"))
        == 1
    )
    preaggregated_df = (
        valid_df.groupBy("customer_id", "transaction_type")
        .agg(count("*").alias("rows"), sum_amount().alias("value"))
        .withColumn("is_first_type", is_first_type)
        .join(
            customers_df.select("customer_id", "home_region", "tier"),
            "customer_id",
            "left",
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("rows").alias("rows"),
            sum_amount("value").alias("value"),
            count("*").alias("customers"),
            count_if("is_first_type").alias("new_customers"),
        )
    )
    customer_count = when(
        grouping("transaction_type") == 1, F.sum("new_customers")
    ).otherwise(F.sum("customers"))
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("transaction_count"),
            sum_amount("value").alias("total_value"),
            customer_count.alias("customer_count"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "transaction_count",
            "total_value",
            "customer_count",
        )
    )


def aggregate_adjustments_by_admin(valid_df: DataFrame) -> DataFrame:
    """Aggregate adjustments per administrator and month. Requires ``lacks_reason`` from `flag_missing_reasons`."""
    return (
        valid_df.filter(is_type(ADJUSTMENT))
        .groupBy("admin_id", truncate_to_month().alias("activity_month"))
        .agg(
            count("*").alias("adjustment_count"),
            count_distinct("account_id").alias("account_count"),
            sum_amount(where=is_credit()).alias("total_credit"),
            sum_amount(where=is_debit()).alias("total_debit"),
            F.max("amount").alias("largest_amount"),
            count_if("lacks_reason").alias("without_reason"),
        )
    )


def flag_missing_reasons(transactions_df: DataFrame) -> DataFrame:
    """Replace ``audit_reason`` with a ``lacks_reason`` flag to avoid shuffling long strings during validation."""
    return transactions_df.withColumn("lacks_reason", is_blank("audit_reason")).drop(
        "audit_reason"
    )


def _share_of(count_col: str, *partition_cols: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))
