"""Tests for exact decimal arithmetic and timezone-naive timestamp helpers."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhall.functions import money, times
from tests.building import make_dataframe
from tests.comparing import collect_sorted_rows

HIGH_PRECISION_CONTEXT = Context(prec=80)
CENT = Decimal("0.01")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(1, 10**12)),
        min_size=1,
        max_size=50,
    )
)
@example([(2_010_100, 20_001), (201, 2), (-201, 2), (1, 3), (0, 7)])
def test_mean_rounds_half_away_from_zero_without_double_rounding(
    spark, cents_and_counts
):
    rows = [
        (HIGH_PRECISION_CONTEXT.multiply(Decimal(cents), CENT), count)
        for cents, count in cents_and_counts
    ]
    totals_df = spark.createDataFrame(rows, "summed decimal(38,2), count bigint")
    for total, count, mean in totals_df.withColumn(
        "mean", money.mean_to_cents(col("summed"), col("count"))
    ).collect():
        assert mean == HIGH_PRECISION_CONTEXT.divide(total, count).quantize(
            CENT, ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
        )


def test_mean_is_null_for_zero_count(spark):
    assert (
        spark.range(1).select(money.mean_to_cents(lit(CENT), lit(0))).first()[0] is None
    )


def test_max_amount_round_trips_through_cents(spark):
    max_amount = Decimal("9999999999999999.99")
    assert (
        spark.range(1)
        .select(money.from_cents(money.to_cents(lit(max_amount))))
        .first()[0]
        == max_amount
    )


def test_timestamps_are_not_shifted_in_dst_gap_or_before_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 5), datetime(2024, 3, 10, 2, 30)]
    timestamp_col = col("at")
    result_df = make_dataframe(
        spark, "at timestamp_ntz", [{"at": timestamp} for timestamp in timestamps]
    ).select(
        times.from_epoch_micros(times.epoch_micros(timestamp_col)).alias("again"),
        times.truncate_to_hour("at").alias("hour"),
        times.format_iso_timestamp(timestamp_col).alias("text"),
    )
    assert collect_sorted_rows(result_df) == [
        (timestamps[0], datetime(1969, 12, 31, 23), "1969-12-31T23:59:59.000005Z"),
        (timestamps[1], datetime(2024, 3, 10, 2), "2024-03-10T02:30:00.000000Z"),
    ]


def test_timezone_aware_literal_is_converted_to_utc(spark):
    timestamp = datetime(2024, 3, 1, 1, tzinfo=timezone(timedelta(hours=7)))
    assert collect_sorted_rows(
        spark.range(1).select(times.timestamp_literal(timestamp))
    ) == [(datetime(2024, 2, 29, 18),)]
