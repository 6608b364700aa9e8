"""Tests for model quality on held-out data and for data leakage."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhall.functions.times import truncate_to_day
from tallyhall.operators.learning import abuse, anomalies, forecast, segments
from tallyhall.queries import learning
from tallyhall.queries._inputs import read_valid_history
from tallyhall.queries._statements import HISTORY_CTES
from tallyhall.sources.tables import read_table
from tallyhall.vocabulary import TRANSACTION_TYPES
from tests.building import make_dataframe, march_datetime, numbered, transaction
from tests.comparing import run_sql, collect_sorted_rows


def make_transactions_df(spark, rows):
    return make_dataframe(spark, "wallet_transactions", numbered(rows))


def squared_distances(points, centroids):
    return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)


def best_kmeans_cost(points, restarts=30):
    costs = []
    for seed in range(restarts):
        distances = squared_distances(
            points, np.random.default_rng(seed).choice(points, 4, replace=False)
        )
        for _ in range(40):
            labels = distances.argmin(axis=1)
            distances = squared_distances(
                points,
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)],
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize(
    ("tables", "options"),
    [("medium_sample", {}), ("large_sample", {}), ("large_sample", {"trial_steps": 0})],
)
def test_segmentation_converges_near_best_kmeans_cost(spark, request, tables, options):
    data_dir = request.getfixturevalue(tables)
    count_exprs = ", ".join(
        f"count(*) FILTER (transaction_type = '{txn_type}')"
        for txn_type in TRANSACTION_TYPES
    )
    query = f"WITH {HISTORY_CTES} SELECT {count_exprs}, coalesce(avg(amount), 0) FROM valid GROUP BY account_id"
    features = np.log1p(
        run_sql(f"{query} ORDER BY account_id", data_dir).to_pandas().to_numpy(float)
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array(
        [
            row[-1]
            for row in collect_sorted_rows(
                segments.segment_accounts(
                    read_valid_history(spark, data_dir), **options
                )
            )
        ]
    )
    assert set(labels) == {0, 1, 2, 3}
    distances = squared_distances(
        points, [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[range(len(points)), labels].sum() <= 1.2 * best_kmeans_cost(points)


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_segment_count_matches_distinct_account_profiles(spark, kinds):
    common_rows = [
        transaction(f"t{i}", account_id=f"A{i}", amount=None) for i in range(200)
    ]
    rare_rows = [
        transaction(txn_type, account_id=txn_type, transaction_type=txn_type)
        for txn_type in TRANSACTION_TYPES[1:kinds]
    ]
    assert (
        len(
            set(
                collect_sorted_rows(
                    segments.segment_accounts(
                        make_transactions_df(spark, common_rows + rare_rows)
                    ),
                    "segment",
                )
            )
        )
        == kinds
    )


@pytest.mark.parametrize("tables", ["small_sample", "large_sample"])
def test_forecast_error_is_comparable_to_seasonal_naive_baseline(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    table = run_sql(
        f"WITH {HISTORY_CTES} SELECT transaction_type, day, count(*) AS n FROM valid GROUP BY ALL",
        data_dir,
    )
    counts = {
        (row["transaction_type"], row["day"]): row["n"] for row in table.to_pylist()
    }
    rows = collect_sorted_rows(learning.daily_volume_forecast(spark, data_dir))
    assert len(rows) == 70 and all(
        actual == counts.get((txn_type, day), 0) for txn_type, day, actual, _ in rows
    )
    baseline = [
        counts.get((txn_type, date(2024, 3, 11 + day.weekday())), 0)
        for txn_type, day, *_ in rows
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert (
        abs(predicted - actual).sum()
        <= 1.2 * abs(baseline - actual).sum() + 0.05 * actual.sum()
    )


def test_forecast_does_not_leak_future_data(spark, awkward):
    valid_df = read_valid_history(spark, awkward)
    forecast_start = date(2024, 3, 11)
    with_future, without_future = (
        [
            row[-1]
            for row in collect_sorted_rows(forecast.forecast_counts(df, forecast_start))
        ]
        for df in (valid_df, valid_df.where(truncate_to_day() < forecast_start))
    )
    assert with_future == pytest.approx(without_future) and min(with_future) >= 0 < max(
        with_future
    )


def test_forecast_is_zero_without_history(spark, empty):
    assert (
        collect_sorted_rows(
            learning.daily_volume_forecast(spark, empty),
            "actual_count",
            "forecast_count",
        )
        == [(0, 0.0)] * 70
    )


def test_abuse_scores_meet_auc_threshold_on_test_split(spark, large_sample):
    rows = collect_sorted_rows(
        learning.account_abuse_scores(spark, large_sample),
        "split",
        "verdict",
        "abuse_score",
    )
    abuse_scores = np.array([row[2] for row in rows if row[:2] == ("TEST", "ABUSE")])
    cleared_scores = np.array(
        [row[2] for row in rows if row[:2] == ("TEST", "CLEARED")]
    )
    assert min(len(abuse_scores), len(cleared_scores)) >= 30 and all(
        0 <= row[2] <= 1 for row in rows
    )
    assert (np.sign(abuse_scores[:, None] - cleared_scores[None]).mean() + 1) / 2 >= 0.8


def test_held_out_labels_do_not_affect_scores(spark, medium_sample):
    valid_df = read_valid_history(spark, medium_sample)
    reviews_df = read_table(spark, medium_sample, "audit_reviews")
    should_relabel = (truncate_to_day("reviewed_at") >= date(2024, 4, 20)) & (
        col("verdict") == "CLEARED"
    )
    relabeled_df = reviews_df.withColumn(
        "verdict", when(should_relabel, "ABUSE").otherwise(col("verdict"))
    )
    original_scores, relabeled_scores = (
        dict(
            collect_sorted_rows(
                abuse.score_accounts(valid_df, labels_df, datetime(2024, 4, 20)),
                "account_id",
                "abuse_score",
            )
        )
        for labels_df in (reviews_df, relabeled_df)
    )
    assert relabeled_scores == pytest.approx(original_scores, abs=1e-9)


def test_latest_closed_review_determines_verdict(spark):
    closed_reviews = [
        (march_datetime(2), "CLEARED"),
        (march_datetime(2), "ABUSE"),
        (march_datetime(1), "CLEARED"),
    ]
    reviews = [*closed_reviews, (march_datetime(3), "abuse"), (None, "CLEARED")]
    rows = numbered(
        [
            {"account_id": "A", "reviewed_at": reviewed_at, "verdict": verdict}
            for reviewed_at, verdict in reviews
        ],
        "review_id",
    )
    assert collect_sorted_rows(
        abuse.get_latest_reviews(make_dataframe(spark, "audit_reviews", rows))
    ) == [("A", "ABUSE", march_datetime(2))]


def test_edge_case_rows_are_all_segmented_scored_and_ranked(spark, awkward):
    valid_df = read_valid_history(spark, awkward)
    accounts = collect_sorted_rows(valid_df.select("account_id").distinct())
    assert (
        collect_sorted_rows(
            learning.account_segments(spark, awkward).dropna(), "account_id"
        )
        == accounts
    )
    assert (
        collect_sorted_rows(
            learning.account_abuse_scores(spark, awkward).dropna(subset="abuse_score"),
            "account_id",
        )
        == accounts
    )
    ranks, scores = zip(
        *collect_sorted_rows(
            learning.transaction_anomaly_ranking(spark, awkward),
            "anomaly_rank",
            "anomaly_score",
        )
    )
    assert list(ranks) == list(range(1, valid_df.count() + 1))
    assert np.isfinite(scores).all() and list(scores) == sorted(scores, reverse=True)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng, rows = Random(0), []

    def add_transfer(transfer_id, sender, receiver, timestamp):
        for account, direction in ((sender, "DEBIT"), (receiver, "CREDIT")):
            leg = {
                "transaction_type": "TRANSFER",
                "transfer_id": transfer_id,
                "direction": direction,
            }
            rows.append(
                transaction(
                    f"{transfer_id} {direction}",
                    account_id=account,
                    transaction_at=timestamp,
                    **leg,
                )
            )

    for day in range(1, 31):
        for account, base_amount in (
            ("modest", 10),
            ("wealthy", 5_000),
            ("friend", 100),
        ):
            baseline_fields = {
                "amount": Decimal(base_amount + rng.randrange(base_amount // 3)),
                "transaction_at": march_datetime(day, 13),
            }
            rows.append(
                transaction(f"{account}{day}", account_id=account, **baseline_fields)
            )
        add_transfer(f"daily{day}", "wealthy", "friend", march_datetime(day, 14))
    rows.append(
        transaction(
            "large",
            account_id="modest",
            amount=Decimal(5_000),
            transaction_at=march_datetime(31, 13),
        )
    )
    rows.append(
        transaction(
            "at night",
            account_id="friend",
            amount=Decimal(110),
            transaction_at=march_datetime(31, 2),
        )
    )
    add_transfer("stranger", "wealthy", "unknown", march_datetime(31, 14))
    top_anomalies_df = anomalies.rank_anomalies(
        make_transactions_df(spark, rows)
    ).where("anomaly_rank <= 3")
    assert collect_sorted_rows(top_anomalies_df, "transaction_id", "main_reason") == [
        ("at night", "TIMING"),
        ("large", "AMOUNT"),
        ("stranger DEBIT", "COUNTERPARTY"),
    ]
