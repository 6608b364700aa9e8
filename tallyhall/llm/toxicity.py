"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017).

No text is assumed to be non-toxic. The negative-class risk is estimated as the risk on unlabelled text minus the part
that the class prior attributes to toxic text. A flexible model can drive that estimate below zero by overfitting, so
training switches to gradient ascent on it whenever it is negative.

Feature selection runs in Spark and picks the cues: words and word stems that are significantly more frequent in the
toxic sample. Only their counts in the two bounded samples are collected for training. Rare kinds of abuse, such as
abuse in a low-resource language, become detectable only once the common kinds are excluded. So after each fit, more
cues are selected from the false negatives ("missed") and from all predicted positives ("caught"). Scoring is a single
pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, try_divide, when, xxhash64

from tallyhall.llm.arrays import (
    GOLDEN_RATIO_64,
    from_lists,
    offsets_to_segment_ids,
    sigmoid,
    segment_sums,
    to_lists,
)
from tallyhall.llm.sampling import MAX_TEXTS, bounded_sample
from tallyhall.llm.tasks import map_partitions, map_texts, slice_batches
from tallyhall.llm.words import PUNCTUATION, WHITESPACE, Words
from tallyhall.plans.joins import broadcast_if_small

STEM_BYTES = (4, 5, 6, 7, 8)

# Feature selection thresholds: document frequency, G statistic (p of about 1e-4) and purity, the fraction of texts with
# the feature that are toxic. The G threshold is higher for features supported only by the model's own predictions.
MIN_DOC_FREQUENCY = 3
MIN_G_STATISTIC = 15.0
MIN_PURITY = 0.3
MIN_UNLABELLED_G_STATISTIC = 25.0

# Feature selection repeats while both the last fit's gain in recall and its false negative rate exceed this value.
MIN_GAIN = 0.01

# Counts are also normalized to this many words, because long texts contain some cues by chance.
TYPICAL_WORD_COUNT = 300

TRAINING_STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with two weights for each cue: one for its count and one for its density."""

    cues: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        cue_idx, counts, offsets, n_words = _count_features(texts, self.cues)
        return sigmoid(
            _margins(
                self.weights,
                self.bias,
                cue_idx,
                _values(counts, offsets, n_words),
                offsets,
            )
        )


class _PredictionCounts(NamedTuple):
    """Counts of distinct sampled texts: predicted positives (``caught``), false negatives (``missed``) and the rest."""

    caught: int
    missed: int
    rest: int


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_texts: int = MAX_TEXTS,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train a model on the ``text`` of confirmed ``toxic`` rows and ``unlabelled`` rows.

    ``prior`` is the fraction of unlabelled rows that are toxic. Each input is downsampled to at most ``max_texts``
    distinct texts and ``max_bytes``. Null and empty texts are ignored. Every sampled word or stem that meets the
    selection thresholds becomes a cue, with no limit on their number. If there are no examples or no cues, the model
    predicts the prior for every text.
    """
    positives, unlabelled_sample = (
        bounded_sample(df, max_texts, max_bytes).withColumns(
            {"ticket": xxhash64("text"), "confirmed": label}
        )
        for df, label in ((toxic, lit(True)), (unlabelled, lit(False)))
    )
    num_positives = positives.count()
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    unconfirmed = unlabelled_sample.join(
        broadcast_if_small(positives.select("ticket"), num_positives),
        "ticket",
        "left_anti",
    )
    model = ToxicityModel(
        pd.Index([], dtype=np.int64), np.zeros((2, 0)), _log_odds(prior)
    )
    caught = np.empty(0, np.int64)
    counts = _PredictionCounts(0, num_positives, unconfirmed.count())
    gain = num_positives
    while counts.rest and min(gain, counts.missed) > MIN_GAIN * num_positives:
        selected = _select_features(
            positives.unionByName(unconfirmed), caught, counts, num_positives, prior
        )
        cues = model.cues.append(selected.difference(model.cues, sort=False))
        if len(cues) == len(model.cues):
            break
        rows = _collect_feature_rows(positives.union(unlabelled_sample), cues)
        model, margins = _fit(
            rows,
            cues,
            _prior_upper_bound(prior, num_positives, len(rows) - num_positives),
        )
        text_hashes = rows["ticket"].to_numpy()
        confirmed = rows["confirmed"].to_numpy()
        caught = np.unique(text_hashes[margins >= 0])
        num_missed = int(confirmed[margins < 0].sum())
        gain = counts.missed - num_missed
        counts = _PredictionCounts(
            len(caught), num_missed, sum(counts) - len(caught) - num_missed
        )
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a toxicity ``score`` from 0 to 1, computed solely from each row's full ``text``.

    Each input row produces one output row, including duplicates and rows with a null id. Null and empty texts are
    scored as texts without cues.
    """
    return map_texts(
        documents,
        lambda texts, fitted: [fitted.scores(texts)],
        "score double",
        model,
        keep=keep,
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each row."""
    words = Words.of(texts, WHITESPACE + PUNCTUATION)
    word_rows = offsets_to_segment_ids(words.bounds)
    stems = [words.stems(size) for size in STEM_BYTES]
    row_idx = np.concatenate(
        [word_rows, *(word_rows[word_idx] for word_idx, _ in stems)]
    )
    hashes = np.concatenate(
        [words.hashes(), *(stem_hashes for _, stem_hashes in stems)]
    )
    return row_idx, hashes.view(np.int64), np.diff(words.bounds)


def _feature_frequencies(
    batches: Iterator[pa.RecordBatch], caught: np.ndarray
) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        row_idx, hashes, _ = _extract_features(batch["text"])
        is_first = ~pd.Index(
            hashes.view(np.uint64) + row_idx.view(np.uint64) * GOLDEN_RATIO_64
        ).duplicated()
        codes, features = pd.factorize(hashes[is_first])
        is_caught = np.isin(batch["ticket"].to_numpy(), caught)
        confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)
        group_masks = is_caught, ~is_caught & confirmed, ~is_caught & ~confirmed
        yield features, *(
            np.bincount(codes[mask[row_idx[is_first]]], minlength=len(features))
            for mask in group_masks
        )


def _select_features(
    texts: DataFrame,
    caught: np.ndarray,
    counts: _PredictionCounts,
    num_positives: int,
    prior: float,
) -> pd.Index:
    """Select the features that distinguish missed or caught texts from the rest, ordered by descending G statistic."""
    schema = ", ".join(
        f"{name} bigint" for name in ("feature", *_PredictionCounts._fields)
    )
    partial_freqs = map_partitions(texts, _feature_frequencies, schema, caught)
    doc_freqs = partial_freqs.groupBy("feature").agg(
        *(F.sum(group).alias(group) for group in _PredictionCounts._fields)
    )

    def score_feature(
        group: str, weight_per_text: float, min_purity: float, min_statistic: float
    ) -> Column:
        statistic = _g_statistic(
            (col(group), getattr(counts, group)), (col("rest"), counts.rest)
        )
        is_pure = (
            col(group) * weight_per_text
            > max(min_purity, prior) * col("rest") / counts.rest
        )
        return when(
            (col(group) >= MIN_DOC_FREQUENCY) & is_pure & (statistic >= min_statistic),
            statistic,
        )

    best_score = greatest(
        score_feature("missed", prior / num_positives, MIN_PURITY, MIN_G_STATISTIC),
        score_feature(
            "caught",
            prior / max(1, counts.caught),
            1 - prior,
            MIN_UNLABELLED_G_STATISTIC,
        ),
    )
    selected = (
        doc_freqs.select("feature", best_score.alias("evidence")).dropna().toArrow()
    )
    return pd.Index(
        selected.sort_by([("evidence", "descending"), ("feature", "ascending")])[
            "feature"
        ].to_numpy()
    )


def _g_statistic(*groups: tuple[Column, int]) -> Column:
    """Compute a feature's G-test statistic from one (document frequency, group size) pair per group."""
    pooled_rate = sum(freq for freq, _ in groups) / sum(size for _, size in groups)

    def term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, 2 * observed * log(try_divide(observed, expected))
        ).otherwise(0.0)

    return sum(
        term(freq, size * pooled_rate) + term(size - freq, size * (1 - pooled_rate))
        for freq, size in groups
    )


def _count_features(
    texts: pa.Array, cues: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text cue counts in CSR form (cue indices, counts, offsets), and the word count of each text."""
    row_idx, hashes, n_words = _extract_features(texts)
    cue_idx = cues.get_indexer(hashes)
    matched = np.flatnonzero(cue_idx >= 0)
    pairs, counts = np.unique(
        row_idx[matched] << 32 | cue_idx[matched], return_counts=True
    )
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        n_words,
    )


def _build_feature_columns(texts: pa.Array, cues: pd.Index) -> Sequence:
    cue_idx, counts, offsets, n_words = _count_features(texts, cues)
    return to_lists(cue_idx, offsets), to_lists(counts, offsets), n_words


def _collect_feature_rows(sample: DataFrame, cues: pd.Index) -> pa.Table:
    schema = "cue array<int>, counts array<int>, n_words bigint"
    rows = map_texts(
        sample, _build_feature_columns, schema, cues, keep=["confirmed", "ticket"]
    ).toArrow()
    return rows.sort_by([("confirmed", "ascending"), ("ticket", "ascending")])


def _values(counts: np.ndarray, offsets: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    length_norm = np.maximum(1, n_words / TYPICAL_WORD_COUNT)[
        offsets_to_segment_ids(offsets)
    ]
    return np.log1p([counts, counts / length_norm])


def _margins(
    weights: np.ndarray,
    bias: float,
    cue_idx: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    return bias + segment_sums(
        (weights.take(cue_idx, axis=1) * values).sum(axis=0), offsets
    )


def _prior_upper_bound(prior: float, num_positives: int, num_unlabelled: int) -> float:
    """Return the prior plus two standard errors, since underestimating it causes false negatives."""
    return min(
        1.0,
        prior
        + 2
        * np.sqrt(prior * (1 - prior) * (prior / num_positives + 1 / num_unlabelled)),
    )


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def risk_gradient(
    margins: np.ndarray, confirmed: np.ndarray, prior: float
) -> np.ndarray:
    """Return the training gradient for each margin under the non-negative PU risk estimator.

    Uses the sigmoid loss, which is bounded and therefore robust to a slightly overestimated prior.
    """
    pos_weights = confirmed * prior / confirmed.sum()
    neg_weights = ~confirmed / (~confirmed).sum() - pos_weights
    scores = sigmoid(margins)
    return (
        (neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights)
        * scores
        * (1 - scores)
    )


def _fit(
    rows: pa.Table, cues: pd.Index, prior: float
) -> tuple[ToxicityModel, np.ndarray]:
    """Fit with full-batch Adam and linear learning rate decay, returning the model and its training margins.

    Weights are constrained to be non-negative, so a cue can never lower a score.
    """
    (cue_idx, offsets), (counts, _) = from_lists(rows["cue"]), from_lists(
        rows["counts"]
    )
    values = _values(counts, offsets, rows["n_words"].to_numpy())
    row_idx = offsets_to_segment_ids(offsets)
    confirmed = rows["confirmed"].to_numpy()
    params = np.append(np.zeros(2 * len(cues)), _log_odds(prior))
    weights = params[:-1].reshape(2, -1)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, TRAINING_STEPS + 1):
        margin_grad = risk_gradient(
            _margins(weights, params[-1], cue_idx, values, offsets), confirmed, prior
        )
        weight_grad = np.array(
            [
                np.bincount(cue_idx, terms, len(cues))
                for terms in values * margin_grad[row_idx]
            ]
        )
        gradient = np.append(
            weight_grad + WEIGHT_DECAY * weights / confirmed.sum(), margin_grad.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step, 100)
        params -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityModel(cues, weights, float(params[-1])), _margins(
        weights, params[-1], cue_idx, values, offsets
    )
