"""Account segmentation by wallet usage."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhall.functions.rules import is_type
from tallyhall.plans.scratch import stage
from tallyhall.session import run_concurrently
from tallyhall.vocabulary import TRANSACTION_TYPES

CONVERGENCE_THRESHOLD = 0.99


def build_usage_features(valid_df: DataFrame) -> DataFrame:
    """Compute each account's ``entry_count``, plus ``log1p`` of its per-type counts and of its mean amount."""
    mean_amount = coalesce(avg("amount").cast("double"), lit(0.0))
    return valid_df.groupBy("account_id").agg(
        count("*").alias("entry_count"),
        *[
            log1p(count_if(is_type(name))).alias(name.lower())
            for name in TRANSACTION_TYPES
        ],
        log1p(mean_amount).alias("mean_amount"),
    )


def segment_accounts(
    valid_df: DataFrame,
    num_segments: int = 4,
    num_trials: int = 3,
    trial_steps: int = 20,
) -> DataFrame:
    """Cluster accounts with k-means on the standardised output of `build_usage_features`.

    Each trial runs for up to ``trial_steps`` iterations. The lowest-cost trial is then refined, with no iteration limit,
    until the fraction of accounts nearest to their own segment's centroid reaches `CONVERGENCE_THRESHOLD`.
    """
    features_df = stage(build_usage_features(valid_df))
    if features_df.isEmpty():
        return features_df.select("account_id", "entry_count", lit(0).alias("segment"))
    feature_cols = features_df.columns[2:]
    feature_stats = features_df.agg(
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in feature_cols]
    ).first()

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (col(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)

    scaled_df = features_df.withColumns(
        {name: standardize(name) for name in feature_cols}
    )
    vectors = scaled_df.select(array_to_vector(array(*feature_cols)).alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.02, maxIter=trial_steps, initSteps=3)
        for seed in range(num_trials)
    ]
    models = run_concurrently(
        valid_df.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    while True:
        assignments = scaled_df.withColumn(
            "segment", _nearest_centroid(feature_cols, centroids)
        )
        for segment, *mean in (
            assignments.groupBy("segment").avg(*feature_cols).collect()
        ):
            centroids[segment] = mean
        if (
            assignments.agg(
                avg(
                    (_nearest_centroid(feature_cols, centroids) == col("segment")).cast(
                        "int"
                    )
                )
            ).first()[0]
            >= CONVERGENCE_THRESHOLD
        ):
            return assignments.select("account_id", "entry_count", "segment")


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *[
            sum(
                (col(name) - float(coord)) ** 2
                for name, coord in zip(feature_cols, centroid)
            )
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
