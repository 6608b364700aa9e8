"""Supervised detection of abusive accounts from ledger behaviour, using auditor verdicts as labels."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    hour,
    least,
    lit,
    rint,
    when,
)

from tallyhall.functions.rules import first_match, is_credit, is_debit, is_type
from tallyhall.functions.times import (
    truncate_to_day,
    truncate_to_hour,
    timestamp_literal,
)
from tallyhall.plans.firsts import first_per_group
from tallyhall.plans.scratch import materialize, stage
from tallyhall.vocabulary import (
    ABUSE,
    ADJUSTMENT,
    CLEARED,
    PURCHASE,
    REFUND,
    TOPUP,
    TRANSFER,
)

SMALL_PURCHASE = 10
LARGE_TRANSFER = 200
NIGHT_END_HOUR = 6
BURST_PURCHASES = 3
PASS_THROUGH_SHARE = 0.9
TRAINING_ROWS_PER_TASK = 100_000


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest closed review for each account, breaking ties by highest ``review_id``."""
    closed_reviews = reviews.filter(col("verdict").isin(ABUSE, CLEARED)).dropna(
        subset=["account_id", "reviewed_at"]
    )
    latest_reviews = first_per_group(
        closed_reviews, ["account_id"], [desc("reviewed_at"), desc("review_id")]
    )
    return latest_reviews.select("account_id", "verdict", "reviewed_at")


def build_behavior_features(valid_df: DataFrame) -> DataFrame:
    """Build a ``features`` array per account: type mix, refund rate, purchase bursts and pass-through activity."""
    activity = _aggregate_account_activity(valid_df)

    def smoothed_ratio(numerator_col: str, *denominator_cols: str) -> Column:
        return col(numerator_col) / sum(map(col, denominator_cols), lit(1.0))

    ratios = [
        *[
            smoothed_ratio(name, "entries")
            for name in ("top_ups", "refunds", "adjustments", "at_night")
        ],
        *[
            smoothed_ratio(name, "purchases")
            for name in ("refunds", "small_purchases", "bursts", "spent")
        ],
        *[
            smoothed_ratio(name, "payments", "receipts")
            for name in ("large_transfers", "pass_through_days")
        ],
        smoothed_ratio("refunded", "spent"),
        smoothed_ratio("sent", "payments"),
        smoothed_ratio("received", "receipts"),
        smoothed_ratio("passed_on", "sent", "received"),
    ]
    raw_features = [col(name).cast("double") for name in activity.columns[1:]]
    return activity.select(
        "account_id", array(*raw_features, *ratios).alias("features")
    )


def score_accounts(
    valid_df: DataFrame, reviews: DataFrame, test_from: datetime
) -> DataFrame:
    """Score every account with a random forest trained on verdicts issued before ``test_from``.

    Later verdicts are held out as the ``TEST`` split for evaluation. If the training set does not contain
    both classes, no model is trained and every account gets the training set's smoothed abuse rate.
    """
    is_before_cutoff = col("reviewed_at") < timestamp_literal(test_from)
    split = first_match(
        ("UNLABELLED", col("verdict").isNull()),
        ("TRAIN", is_before_cutoff),
        otherwise="TEST",
    )
    features_with_reviews = build_behavior_features(valid_df).join(
        get_latest_reviews(reviews), "account_id", "left"
    )
    accounts = stage(features_with_reviews.withColumn("split", split))
    is_training = col("split") == "TRAIN"
    is_abuse = col("verdict") == ABUSE
    train_count, abuse_count = (
        accounts.filter(is_training).agg(count("*"), count_if(is_abuse)).first()
    )
    if abuse_count in (0, train_count):
        smoothed_rate = lit((abuse_count + 1) / (train_count + 2))
        return accounts.select(
            "account_id", "split", "verdict", smoothed_rate.alias("abuse_score")
        )

    features_df = accounts.withColumn("features", array_to_vector("features"))
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducible scores.
    train_df = materialize(
        features_df.filter(is_training)
        .repartition(train_count // TRAINING_ROWS_PER_TASK + 1, "account_id")
        .sortWithinPartitions("account_id")
        .select("features", is_abuse.cast("double").alias("label"))
    )
    model = RandomForestClassifier(
        numTrees=60, maxDepth=6, minInstancesPerNode=3, seed=0
    ).fit(train_df)
    score = vector_to_array("probability")[1]
    return model.transform(features_df).select(
        "account_id", "split", "verdict", score.alias("abuse_score")
    )


def _aggregate_account_activity(valid_df: DataFrame) -> DataFrame:
    """Aggregate counts and sums per account. Amounts are rounded to whole dollars so sums are exact in any row order."""
    is_incoming = is_type(TRANSFER) & is_credit()
    is_outgoing = is_type(TRANSFER) & is_debit()
    count_conditions = {
        "entries": lit(True),
        "top_ups": is_type(TOPUP),
        "purchases": is_type(PURCHASE),
        "refunds": is_type(REFUND),
        "adjustments": is_type(ADJUSTMENT),
        "receipts": is_incoming,
        "payments": is_outgoing,
        "small_purchases": is_type(PURCHASE) & (col("amount") < SMALL_PURCHASE),
        "large_transfers": is_type(TRANSFER) & (col("amount") >= LARGE_TRANSFER),
        "at_night": hour("transaction_at") < NIGHT_END_HOUR,
    }
    sum_conditions = {
        "topped_up": is_type(TOPUP),
        "spent": is_type(PURCHASE),
        "refunded": is_type(REFUND),
        "received": is_incoming,
        "sent": is_outgoing,
    }
    dollars = coalesce(rint("amount"), lit(0.0))

    # Pre-aggregate purchases by hour to detect bursts, and transfers by day to detect pass-through activity.
    period = when(is_type(PURCHASE), truncate_to_hour()).when(
        is_type(TRANSFER), truncate_to_day().cast("timestamp_ntz")
    )
    period_totals = valid_df.groupBy("account_id", period).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
        *[
            F.sum(when(condition, dollars).otherwise(0)).alias(name)
            for name, condition in sum_conditions.items()
        ],
    )
    pass_through_amount = least("received", "sent")
    return period_totals.groupBy("account_id").agg(
        *[F.sum(name).alias(name) for name in (*count_conditions, *sum_conditions)],
        F.max("purchases").alias("peak_purchases"),
        count_if(col("purchases") >= BURST_PURCHASES).alias("bursts"),
        F.sum(pass_through_amount).alias("passed_on"),
        count_if(
            pass_through_amount > PASS_THROUGH_SHARE * greatest("received", "sent")
        ).alias("pass_through_days"),
    )
