"""Transaction count forecasting with weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    try_divide,
    weekday,
)

from tallyhall.functions.rules import is_type
from tallyhall.functions.times import truncate_to_day
from tallyhall.plans.scratch import materialize
from tallyhall.vocabulary import TRANSACTION_TYPES

# Exponential decay factors: the fraction of weight an observation retains per week of age.
LEVEL_DECAY = 0.4
SEASONALITY_DECAY = 0.8


def forecast_counts(
    valid_df: DataFrame, start_date: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily counts per type from the history before ``start_date``, alongside the actual counts.

    Each forecast is the type's weekly level times the weekday's seasonal share. The level tracks the last
    few weeks, while the shares, which are noisier and change slowly, are averaged over a longer history.
    """
    daily_counts = materialize(
        valid_df.filter(is_type(*TRANSACTION_TYPES))
        .groupBy("transaction_type", truncate_to_day().alias("day"))
        .count()
    )
    weeks_ago = floor((datediff(lit(start_date), "day") - 1) / 7)

    def sum_with_decay(decay: float) -> Column:
        return F.sum(col("count") * F.pow(lit(decay), weeks_ago))

    weekday_stats = (
        daily_counts.filter(col("day") < start_date)
        .groupBy("transaction_type", weekday("day").alias("weekday"))
        .agg(
            sum_with_decay(LEVEL_DECAY).alias("level"),
            sum_with_decay(SEASONALITY_DECAY).alias("pattern"),
            F.max(weeks_ago).alias("oldest"),
        )
    )
    type_window = Window.partitionBy("transaction_type")
    total_weight = (
        1 - F.pow(lit(LEVEL_DECAY), F.max("oldest").over(type_window) + 1)
    ) / (1 - LEVEL_DECAY)
    prediction = (
        F.sum("level").over(type_window)
        / total_weight
        * try_divide("pattern", F.sum("pattern").over(type_window))
    )
    weekday_forecasts = weekday_stats.select(
        "transaction_type", "weekday", prediction.alias("forecast_count")
    )

    date_spine = valid_df.sparkSession.range(horizon_days, numPartitions=1).select(
        explode(lit(list(TRANSACTION_TYPES))).alias("transaction_type"),
        date_add(lit(start_date), col("id").cast("int")).alias("day"),
    )
    return (
        date_spine.withColumn("weekday", weekday("day"))
        .join(weekday_forecasts, ["transaction_type", "weekday"], "left")
        .join(daily_counts, ["transaction_type", "day"], "left")
        .withColumnsRenamed({"day": "forecast_date", "count": "actual_count"})
        .select("transaction_type", "forecast_date", "actual_count", "forecast_count")
        .fillna(0)
    )
