"""Exact sampling and outlier detection for selecting ledger entries to audit."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    lit,
    shiftright,
    when,
)

from tallyhall.functions.money import AMOUNT, TOTAL_TYPE
from tallyhall.plans.running import (
    WindowGroups,
    group_sum,
    per_group,
    running_count,
    running_sum,
    single_group,
)


def sample_monetary_units(
    valid_df: DataFrame, start: Decimal, interval: Decimal
) -> DataFrame:
    """Select entries by systematic monetary unit sampling.

    Amounts are accumulated in time order. An entry is selected if its range of the cumulative total contains
    a sampling point: ``start``, ``start + interval`` and so on.
    """
    if start <= 0 or interval <= 0:
        raise ValueError("The start and the interval of a sample must be positive.")
    output_cols = ("id", "transaction_id", "account_id", "amount")
    population_df = valid_df.filter(col("amount").isNotNull()).select(
        *output_cols, "transaction_at"
    )
    running_totals_df = single_group(valid_df.sparkSession).accumulate(
        population_df,
        [asc_nulls_last("transaction_at"), "id"],
        reached=running_sum("amount"),
    )

    def count_points_up_to(position: Column) -> Column:
        whole_intervals = call_function("div", position - lit(start), lit(interval))
        return when(position >= lit(start), whole_intervals + 1).otherwise(0)

    running_total = col("reached")
    hit_count = count_points_up_to(running_total) - count_points_up_to(
        running_total - col("amount")
    )
    hits_df = running_totals_df.select(
        *output_cols,
        running_total.cast(TOTAL_TYPE).alias("cumulative_amount"),
        hit_count.alias("hits")
    )
    return hits_df.filter(col("hits") > 0)


def find_amount_outliers(
    valid_df: DataFrame, mad_threshold: int = 10, min_group_size: int = 10
) -> DataFrame:
    """Find entries more than ``mad_threshold`` median absolute deviations (MAD) above their account and type's median."""
    group_keys = ["account_id", "transaction_type"]
    deviation = col("amount") - col("median_amount")
    mad = col("median_deviation")

    def detect_outliers(df: DataFrame, groups: WindowGroups) -> DataFrame:
        with_median_df = _with_lower_median(
            df, groups, "amount", "median_amount"
        ).filter(col("size") >= min_group_size)
        deviations_df = with_median_df.withColumn(
            "distance", F.abs(deviation).cast(AMOUNT)
        )
        with_mad_df = _with_lower_median(
            deviations_df, groups, "distance", "median_deviation"
        )
        return with_mad_df.filter((mad > 0) & (deviation > mad_threshold * mad))

    amounts_df = valid_df.dropna(subset=["amount", "transaction_type"]).select(
        "id", *group_keys, "amount"
    )
    return per_group(amounts_df, group_keys, detect_outliers).select(
        *amounts_df.columns, "median_amount", "median_deviation"
    )


def _with_lower_median(
    df: DataFrame, groups: WindowGroups, value_col: str, output_col: str
) -> DataFrame:
    """Add each group's ``size`` and median, using the lower middle value for even-sized groups."""
    ranked_df = groups.accumulate(
        df, [value_col, "id"], position=running_count(), size=group_sum(lit(1))
    )
    is_median = col("position") == shiftright(col("size") + 1, 1)
    return groups.attach(ranked_df, output_col, F.max(when(is_median, col(value_col))))
