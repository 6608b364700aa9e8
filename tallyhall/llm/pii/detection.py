"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Strict patterns produce base spans, which are always accepted. Loose patterns produce additional, overlapping
candidates. These are scored on format and context, and accepted if their calibrated probability meets the threshold
for their kind. A scan is a single pass with no shuffle, and only lines that pass the prefilter are handled in Python.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhall.llm.arrays import (
    sizes_to_offsets,
    decode_utf8,
    from_lists,
    sigmoid,
    to_lists,
)
from tallyhall.llm.pii.boosting import BoostedTrees, fit_platt_scaling
from tallyhall.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_base_spans,
    find_candidate_spans,
)
from tallyhall.llm.pii.examples import SPAN_ARRAY_TYPE
from tallyhall.llm.pii.features import FEATURE_COUNT, extract_features
from tallyhall.llm.tasks import map_partitions, map_texts, slice_batches

# Decision thresholds to evaluate. Ties go to the earliest entry.
THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted ``trees`` with Platt scaling coefficients and a probability threshold for each PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        return sigmoid(self.slope * self.trees.margins(features) + self.intercept)

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the base spans and all spans of each text, both sorted in `KINDS` order and then by start."""
        base_spans = [[] for _ in texts]
        all_spans = [[] for _ in texts]
        lines = [
            (row, offset, line, find_candidate_spans(line))
            for row, offset, line in _iter_candidate_lines(texts)
        ]
        if not lines:
            return base_spans, all_spans
        probs = self.probabilities(
            np.vstack(
                [extract_features(line, candidates) for *_, line, candidates in lines]
            )
        )
        probs_by_line = np.split(
            probs, sizes_to_offsets([len(candidates) for *_, candidates in lines])[1:-1]
        )
        for (row, offset, line, candidates), line_probs in zip(lines, probs_by_line):
            line_base_spans = find_base_spans(line)
            selected = self._select(len(line), line_base_spans, candidates, line_probs)
            doc_spans = [
                Span(kind, offset + start, offset + end)
                for kind, start, end in line_base_spans + selected
            ]
            base_spans[row] += doc_spans[: len(line_base_spans)]
            all_spans[row] += doc_spans
        for spans in (*base_spans, *all_spans):
            spans.sort(key=lambda span: (KINDS.index(span.kind), span.start, span.end))
        return base_spans, all_spans

    def _select(
        self,
        length: int,
        base_spans: list[Span],
        candidates: list[Span],
        probs: np.ndarray,
    ) -> list[Span]:
        """Select accepted candidates that cover new characters, longest first, so none is left partly unredacted."""
        covered, selected = np.zeros(length, bool), []
        for _, start, end in base_spans:
            covered[start:end] = True
        accepted = [
            span
            for span, prob in zip(candidates, probs)
            if prob >= self.thresholds[span.kind]
        ]
        for span in sorted(accepted, key=lambda span: span.start - span.end):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                selected.append(span)
        return selected


def train_detector(
    annotated: DataFrame, false_negative_cost: float = 2.0, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on ``text`` and its annotated PII ``spans``, sampling at most ``max_candidates`` candidates.

    A third of the texts is held out to calibrate the trees and choose the lowest-cost threshold for each kind, with
    ``false_negative_cost`` relative to a false positive. Texts without candidates are ignored. Raises ``ValueError``
    if the training or holdout set is empty.
    """
    texts = annotated.select(
        "text", "spans", (xxhash64("text") % 3 == 0).alias("held_back")
    )
    schema = (
        "kind string, is_personal boolean, held_back boolean, features array<float>"
    )
    candidates = map_partitions(texts, _label_candidates, schema)
    sample = (
        candidates.orderBy(xxhash64(*candidates.columns))
        .limit(max_candidates)
        .toArrow()
    )
    kinds, labels, is_holdout = (
        sample[name].to_numpy() for name in ("kind", "is_personal", "held_back")
    )
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "There are too few annotated candidates to train and calibrate a detector."
        )
    features = from_lists(sample["features"])[0].reshape(-1, FEATURE_COUNT)
    trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    is_accepted = sigmoid(slope * margins + intercept) >= np.array(THRESHOLDS)[:, None]
    costs = np.where(labels, false_negative_cost * ~is_accepted, is_accepted)
    thresholds = {
        kind: THRESHOLDS[costs[:, kinds == kind].sum(axis=1).argmin()] for kind in KINDS
    }
    return PiiDetector(trees, slope, intercept, thresholds)


def detect_pii(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id``, ``base_spans`` and all ``spans``, as code point offsets into the full ``text``.

    Spans may overlap, but a candidate fully covered by longer or earlier spans is dropped.
    Each input row yields one output row, including duplicates and null ids. A null or empty text has no spans.
    """
    schema = f"base_spans {SPAN_ARRAY_TYPE}, spans {SPAN_ARRAY_TYPE}"
    return map_texts(
        documents, lambda texts, model: model.find(texts), schema, detector
    )


def redact(
    documents: DataFrame, detector: PiiDetector, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, with each `detect_pii` span replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    return map_texts(documents, _redact_slice, "text string", detector, keep=keep)


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Iterate over (row index, offset in text, line) for lines that pass the prefilter. Spans never cross lines."""
    split = pc.split_pattern(decode_utf8(texts), "\n")
    lines = split.flatten()
    row = split.value_parent_indices().to_numpy()
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    offsets = starts[:-1] - starts[split.offsets.to_numpy()[row]]
    matched = np.flatnonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    )
    return zip(
        row[matched].tolist(),
        offsets[matched].tolist(),
        lines.take(matched).to_pylist(),
    )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in slice_batches(batches):
        true_spans = [
            {Span(**span) for span in spans or ()}
            for spans in batch["spans"].to_pylist()
        ]
        is_holdout = batch["held_back"].to_pylist()
        labelled, features = [], []
        for row, offset, line in _iter_candidate_lines(batch["text"]):
            candidates = find_candidate_spans(line)
            features.append(extract_features(line, candidates))
            for kind, start, end in candidates:
                labelled.append(
                    (
                        kind,
                        Span(kind, offset + start, offset + end) in true_spans[row],
                        is_holdout[row],
                    )
                )
        if labelled:
            feature_offsets = FEATURE_COUNT * np.arange(len(labelled) + 1)
            yield *map(list, zip(*labelled)), to_lists(
                np.vstack(features).ravel(), feature_offsets
            )


def _redact_slice(texts: pa.Array, detector: PiiDetector) -> Sequence:
    _, all_spans = detector.find(texts)
    has_spans = pa.array(map(bool, all_spans), pa.bool_())
    redacted = map(
        _replace_spans,
        decode_utf8(texts.filter(has_spans)).to_pylist(),
        filter(None, all_spans),
    )
    return [pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))]


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
