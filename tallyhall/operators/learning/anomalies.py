"""Unsupervised anomaly ranking of ledger entries against per-account baselines.

Each score component is a surprisal: roughly the negative log-likelihood of the entry given the
account's other entries. The components are summed. Baselines are leave-one-out and smoothed toward
a population prior for accounts with few entries, so neither a large outlier nor a short history
distorts the scale.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    rint,
    try_divide,
)

from tallyhall.functions.rules import first_match, false_if_null, is_transfer_leg
from tallyhall.functions.times import truncate_to_hour
from tallyhall.operators.network.payments import symmetrize_edges, extract_payments
from tallyhall.plans.joins import lookup_join, salted_lookup_join
from tallyhall.plans.running import running_count, single_group
from tallyhall.plans.scratch import materialize, stage
from tallyhall.plans.skew import HotKeys, detect_hot_keys
from tallyhall.session import run_concurrently

# Weight of the population prior, as a pseudo-count of account entries.
PRIOR_ENTRIES = 3
MIN_LOG_VARIANCE = 0.01
TAIL_DEGREES_OF_FREEDOM = 8
HOURS_PER_BUCKET = 4
SCORE_SCALE = 1_000_000

ENTRY_COLUMNS = (
    "id",
    "transaction_id",
    "account_id",
    "transaction_type",
    "direction",
    "amount",
    "transaction_at",
)
SCORE_COLUMNS_BY_REASON = {
    "AMOUNT": "amount_score",
    "TIMING": "timing_score",
    "COUNTERPARTY": "counterparty_score",
}


def rank_anomalies(valid_df: DataFrame) -> DataFrame:
    """Rank entries from 1 by the sum of their three component scores, reporting the largest as ``main_reason``."""
    entries = materialize(valid_df, *ENTRY_COLUMNS, "transfer_id").withColumns(
        {
            "size": log("amount"),
            "hour": truncate_to_hour(),
            "band": floor(hour("transaction_at") / HOURS_PER_BUCKET),
        }
    )
    baselines = {
        ("account_id", "transaction_type"): _compute_amount_stats(entries),
        ("account_id", "band"): _compute_time_bucket_rarity(entries),
        ("account_id", "hour"): _find_burst_hours(entries),
    }

    def prepare_baseline(join_keys: tuple[str, str]) -> tuple[DataFrame, HotKeys]:
        """Stage a baseline so it can be broadcast if its actual size allows, and detect hot join keys."""
        return stage(baselines[join_keys]), detect_hot_keys(entries, *join_keys)

    tasks = [
        partial(_with_counterparty_score, entries),
        *[partial(prepare_baseline, join_keys) for join_keys in baselines],
    ]
    enriched_df, *staged_baselines = run_concurrently(valid_df.sparkSession, tasks)
    for baseline, hot_keys in staged_baselines:
        enriched_df = salted_lookup_join(
            enriched_df, baseline, hot_keys, match_nulls=True
        )
    scored_df = enriched_df.select(
        *ENTRY_COLUMNS,
        "counterparty_account",
        _clip_and_round_score(_amount_anomaly_score()).alias("amount_score"),
        (_clip_and_round_score("rarity") + _clip_and_round_score("crowding")).alias(
            "timing_score"
        ),
        _clip_and_round_score("counterparty_score").alias("counterparty_score"),
    )

    max_score = greatest(*SCORE_COLUMNS_BY_REASON.values())
    reason_conditions = [
        (label, col(name) == max_score)
        for label, name in SCORE_COLUMNS_BY_REASON.items()
    ]
    total_scores = materialize(scored_df).withColumn(
        "anomaly_score", sum(map(col, SCORE_COLUMNS_BY_REASON.values()))
    )
    ranked_df = single_group(valid_df.sparkSession).accumulate(
        total_scores, [desc("anomaly_score"), "id"], anomaly_rank=running_count()
    )
    reason = first_match(("NONE", max_score == 0), *reason_conditions)
    return ranked_df.select(
        "anomaly_rank", *total_scores.columns, reason.alias("main_reason")
    )


def _clip_and_round_score(score: Column | str) -> Column:
    """Replace null and negative scores with zero, then round so that summation order does not affect ranks."""
    return rint(greatest(score, lit(0.0)) * SCORE_SCALE) / SCORE_SCALE


def _compute_amount_stats(entries: DataFrame) -> DataFrame:
    """Compute count, sum and sum of squares of log amounts per account and type, plus population means per type."""
    log_amount = col("size")
    account_stats = entries.groupBy("account_id", "transaction_type").agg(
        count(log_amount).alias("n"),
        F.sum(log_amount).alias("sizes"),
        F.sum(log_amount * log_amount).alias("squares"),
    )
    population_stats = account_stats.groupBy("transaction_type").agg(
        try_divide(F.sum("sizes"), F.sum("n")).alias("usual"),
        try_divide(F.sum("squares"), F.sum("n")).alias("usual_square"),
    )
    return lookup_join(
        account_stats, population_stats, ["transaction_type"], match_nulls=True
    )


def _amount_anomaly_score() -> Column:
    """Score the log amount's deviation from its `_compute_amount_stats` baseline using a Student's t-distribution."""

    def leave_one_out_mean(sum_col: str, value: Column, prior_col: str) -> Column:
        return (col(sum_col) - value + PRIOR_ENTRIES * col(prior_col)) / (
            col("n") - 1 + PRIOR_ENTRIES
        )

    log_amount = col("size")
    mean = leave_one_out_mean("sizes", log_amount, "usual")
    variance = greatest(
        leave_one_out_mean("squares", log_amount * log_amount, "usual_square")
        - mean * mean,
        lit(MIN_LOG_VARIANCE),
    )
    return (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((log_amount - mean) ** 2 / variance / TAIL_DEGREES_OF_FREEDOM)
    )


def _compute_time_bucket_rarity(entries: DataFrame) -> DataFrame:
    """Compute the rarity of each time-of-day bucket per account, relative to a uniform distribution."""
    bucket_counts = entries.dropna(subset="band").groupBy("account_id", "band").count()
    population_share = F.sum("count") / F.sum(F.sum("count")).over(Window.partitionBy())
    population_stats = bucket_counts.groupBy("band").agg(
        population_share.alias("usual_share")
    )
    other_entry_count = F.sum("count").over(Window.partitionBy("account_id")) - 1
    smoothed_share = (col("count") - 1 + PRIOR_ENTRIES * col("usual_share")) / (
        other_entry_count + PRIOR_ENTRIES
    )
    rarity = -log(smoothed_share * 24 / HOURS_PER_BUCKET)
    # Safe to broadcast: the population stats have one row per time-of-day bucket.
    return bucket_counts.join(broadcast(population_stats), "band").select(
        "account_id", "band", rarity.alias("rarity")
    )


def _find_burst_hours(entries: DataFrame) -> DataFrame:
    """Return clock hours where an account's entry count exceeds its baseline for other active hours, with the log ratio."""
    hourly_counts = entries.dropna(subset="hour").groupBy("account_id", "hour").count()
    account_window = Window.partitionBy("account_id")
    other_entry_count = F.sum("count").over(account_window) - col("count")
    expected_count = (other_entry_count + PRIOR_ENTRIES) / (
        count("*").over(account_window) - 1 + PRIOR_ENTRIES
    )
    burst_score = log(col("count") / expected_count)
    return hourly_counts.select(
        "account_id", "hour", burst_score.alias("crowding")
    ).filter(col("crowding") > 0)


def _with_counterparty_score(entries: DataFrame) -> DataFrame:
    """Score transfers with a one-off counterparty by how rare such transfers are for the account."""
    payments = stage(
        extract_payments(entries).select("transfer_id", "sender", "receiver")
    )
    edges = symmetrize_edges(payments, "sender", "receiver").toDF(
        "account_id", "counterparty_account", "transfer_id"
    )
    pair_counts = edges.groupBy("account_id", "counterparty_account").agg(
        count("*").alias("count"), F.max("transfer_id").alias("transfer_id")
    )
    is_one_off = col("count") == 1
    score = log((F.sum("count") + 1) / (count_if(is_one_off) + 1))
    account_scores = pair_counts.groupBy("account_id").agg(
        score.alias("counterparty_score")
    )
    one_offs = salted_lookup_join(
        pair_counts.filter(is_one_off),
        account_scores,
        detect_hot_keys(edges, "account_id"),
        row_id="transfer_id",
    )

    join_keys = ["transfer_id", "account_id"]
    scored_edges = edges.join(
        one_offs.select(*join_keys, "counterparty_score"), join_keys, "left"
    )
    legs = entries.filter(is_transfer_leg())
    other_entries = entries.filter(~false_if_null(is_transfer_leg()))
    return salted_lookup_join(
        legs, scored_edges, detect_hot_keys(legs, *join_keys)
    ).unionByName(other_entries, allowMissingColumns=True)
