"""Classify document quality per language by perplexity under a model trained on trusted text.

A plain quantile cutoff rejects a fixed fraction of even a clean corpus. Instead, the cutoff is a Tukey-style fence
above the tertiles of each language's log-perplexity. It rejects only outliers, and is robust as long as less than a
third of a language is low quality. Near-duplicates share one unit of weight, since a large cluster would otherwise
shrink or widen the range between the tertiles.
"""

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    percentile,
    when,
)

from tallyhall.llm.kneser_ney import KneserNeyModel, score_perplexity
from tallyhall.plans.joins import broadcast_if_small, lookup_join, salted_lookup_join
from tallyhall.plans.scratch import stage
from tallyhall.plans.skew import detect_hot_keys

BINS_PER_NAT = 256
WEIGHT_SCALE = 1 << 16


def classify_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    quantiles: tuple[float, float] = (1 / 3, 2 / 3),
    fence_multiplier: float = 4.0,
    margins: tuple[float, float] = (3.0, 10.0),
    prior_tokens: int = 30,
) -> DataFrame:
    """Return `score_perplexity` results by ``doc_id`` and ``lang``, adding ``cutoff``, ``bucket`` and ``keep``.

    The ``quantiles`` split each language into head, middle and tail buckets. On a log scale, the language's cutoff is
    ``fence_multiplier`` times the interquantile range above the upper quantile. Its ratio to that quantile is clamped
    to ``margins``, because the range can be too narrow by chance in a language with few texts, and too wide when many
    quote the trusted text. With ``margins=(1, 1)`` the cutoff equals the upper quantile. Scores of short texts are
    noisy, so each score is smoothed with ``prior_tokens`` tokens of median perplexity before applying the cutoff.

    Quantiles are computed over distinct non-blank texts, excluding the model's training texts, and each family of
    near-duplicates has the total weight of one text. A null language forms its own group. Texts at the cutoff are
    kept, as are texts in a language without quantiles. Null or blank texts are rejected. Duplicate rows yield one
    output row.
    """
    scored = stage(score_perplexity(documents, model, keep=["doc_id", "lang"]))
    has_words = col("n_tokens") > 1
    training_hashes = broadcast_if_small(model.training, model.training.count())
    distinct = (
        scored.filter(has_words)
        .select("lang", "text_hash", "family", "perplexity")
        .distinct()
    )
    stats = stage(
        _approx_quantiles(
            lookup_join(distinct, training_hashes, ["text_hash"], "left_anti"),
            *quantiles
        )
    )
    stats = broadcast_if_small(stats, stats.count())
    joined = salted_lookup_join(
        scored,
        stats,
        detect_hot_keys(scored, "lang"),
        match_nulls=True,
        row_id="doc_id",
    )

    low = col("low")
    high = col("high")
    log_ppl = F.log("perplexity")
    min_margin, max_margin = (lit(log(factor)) for factor in margins)
    cutoff = high + least(
        greatest(fence_multiplier * (high - low), min_margin), max_margin
    )
    smoothed_log_ppl = (prior_tokens * col("median") - col("log_prob")) / (
        prior_tokens + col("n_tokens")
    )
    bucket = (
        when(log_ppl <= low, "head")
        .when(log_ppl <= high, "middle")
        .when(log_ppl > high, "tail")
    )
    keep = has_words & coalesce(smoothed_log_ppl <= cutoff, lit(True))
    quality_columns = (
        exp(cutoff).alias("cutoff"),
        bucket.alias("bucket"),
        keep.alias("keep"),
    )
    return joined.select(*scored.drop("family").columns, *quality_columns)


def _approx_quantiles(scored: DataFrame, low: float, high: float) -> DataFrame:
    """Compute log-perplexity quantiles, rounded up to a bin. Each task shuffles one bounded histogram per language."""
    edge = ceil(F.log("perplexity") * BINS_PER_NAT) / BINS_PER_NAT
    bins = scored.groupBy("lang", "family", edge.alias("edge")).count()
    weight = ceil(
        WEIGHT_SCALE
        * col("count")
        / F.sum("count").over(Window.partitionBy("lang", "family"))
    )
    quantiles = percentile("edge", [low, 0.5, high], col("vote")).alias("at")
    stats = bins.withColumn("vote", weight).groupBy("lang").agg(quantiles)
    return stats.selectExpr("lang", "at[0] AS low", "at[1] AS median", "at[2] AS high")
