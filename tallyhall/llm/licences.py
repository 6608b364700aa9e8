"""Detect licence notices with a positional index of their rarest words, using only built-in DataFrame functions.

For each template, the index stores the positions of the few words with the highest inverse document frequency in
the corpus. When a document contains one of these words, each of its postings implies a template start position.
Postings with the same start form a candidate, which is accepted if the template's key phrases appear there. Full texts
are never shuffled, only one row per document and the context around rare words.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_remove,
    array_sort,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode_outer,
    expr,
    forall,
    from_json,
    greatest,
    least,
    length,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhall.llm.licence_templates import TEMPLATES, Template
from tallyhall.plans.joins import broadcast_if_small
from tallyhall.plans.scratch import stage

# All non-alphanumeric ASCII. Java uses a lookup table for listed characters, but tests ranges one by one.
SEPARATORS = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

RARE_WORDS_PER_TEMPLATE = 4
MIN_MATCHING_WORDS = 2

# A notice may extend this many words past either end of its template, and must cover this fraction of its IDF weight.
SLACK_WORDS = 8
MIN_COVERAGE = 0.6

_TEMPLATE_ARRAY_TYPE = "array<struct<label: string, text: string, key_phrases: array<string>, is_base: boolean>>"


@dataclass(frozen=True)
class LicenceIndex:
    """Inverted index of rare-word ``postings``, plus the ``templates`` with their key phrases and weighted terms."""

    postings: DataFrame
    templates: DataFrame


def tokenize_words(text: Column) -> Column:
    """Lowercase A-Z and split on non-alphanumeric ASCII characters. Null text yields an empty array."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, SEPARATORS), "")


def build_index(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenceIndex:
    """Index each template by its words with the lowest document frequency in ``documents``; ties go to longer words."""
    template_array = from_json(
        lit(json.dumps([asdict(template) for template in templates])),
        _TEMPLATE_ARRAY_TYPE,
    )
    template_rows = documents.sparkSession.range(0, 1, 1, 1).select(
        posexplode(template_array).alias("template", "given")
    )
    terms = template_rows.select(
        "template",
        "given.label",
        "given.is_base",
        transform(
            "given.key_phrases", lambda phrase: _join_padded(tokenize_words(phrase))
        ).alias("key_phrases"),
        size(tokenize_words(col("given.text"))).alias("length"),
        posexplode(tokenize_words(col("given.text"))).alias("offset", "word"),
    )
    vocabulary = split(
        lit(" ".join(row["word"] for row in terms.select("word").distinct().collect())),
        " ",
    )
    doc_terms = documents.select(
        explode_outer(array_intersect(tokenize_words(col("text")), vocabulary)).alias(
            "word"
        )
    )
    idf = log1p((documents.count() + 1) / (coalesce("count", lit(0)) + 1))
    terms = stage(
        terms.join(doc_terms.groupBy("word").count(), "word", "left").withColumn(
            "idf", idf
        )
    )

    idf_window = Window.partitionBy("template").orderBy(
        desc("idf"), length("word").desc(), "offset"
    )
    rank_cutoff = greatest(ceil(col("length") / 2), lit(MIN_MATCHING_WORDS))
    postings = (
        terms.withColumn("slack", when(col("is_base"), 0).otherwise(SLACK_WORDS))
        .select(
            "word",
            "template",
            "offset",
            "length",
            "slack",
            row_number().over(idf_window).alias("rank"),
        )
        .filter(col("rank") <= least(rank_cutoff, lit(RARE_WORDS_PER_TEMPLATE)))
    )
    weighted_templates = terms.groupBy(
        "template", "label", "is_base", "key_phrases", "length"
    ).agg(array_sort(collect_set(struct("word", "idf"))).alias("terms"))
    return LicenceIndex(
        broadcast_if_small(stage(postings), RARE_WORDS_PER_TEMPLATE * len(templates)),
        broadcast_if_small(stage(weighted_templates), terms.count()),
    )


def scan_licences(documents: DataFrame, index: LicenceIndex) -> DataFrame:
    """Detect licence notices in the full ``text`` of each document.

    ``n_base`` counts exact matches of base templates, including overlapping ones. ``first_word`` and ``last_word``
    are the zero-based start positions of the first and last of these matches, and ``base_labels`` lists their labels.
    ``labels`` also includes fuzzy matches. ``score`` is the highest IDF-weighted coverage of any accepted template.
    A text without a notice, including a null or empty one, has null positions, empty labels and a score of 0. Rows
    are deduplicated on ``doc_id`` and ``text`` (null-safe).
    """
    doc_keys = "doc_id", "text_hash", "n_words"
    tokenized = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        tokenize_words(col("text")).alias("words"),
    )
    tokens = tokenized.select(
        "*", size("words").cast("long").alias("n_words"), posexplode_outer("words")
    )
    # Always keep each document's first row so that documents without a notice still appear in the output.
    hits = tokens.join(index.postings, col("col") == col("word"), "left").filter(
        col("template").isNotNull() | (coalesce("pos", lit(0)) == 0)
    )
    match_start = col("pos") - col("offset")
    passage_start = greatest(match_start - col("slack"), lit(0))
    passage = _join_padded(
        F.slice(
            "words",
            passage_start + 1,
            match_start + col("length") + col("slack") - passage_start,
        )
    )
    candidates = hits.groupBy(
        *doc_keys,
        "template",
        match_start.cast("long").alias("start"),
        passage.alias("passage"),
    ).agg(bit_count(bit_or(expr("shiftleft(1, rank)"))).alias("agreeing"))

    def sum_idf(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term["idf"])

    matched_terms = F.filter(
        "terms", lambda term: col("passage").contains(_join_padded(term["word"]))
    )
    scored_candidates = candidates.join(index.templates, "template", "left").withColumn(
        "coverage", sum_idf(matched_terms) / sum_idf(col("terms"))
    )
    is_accepted = (
        (col("agreeing") >= least("length", lit(MIN_MATCHING_WORDS)))
        & forall("key_phrases", lambda phrase: col("passage").contains(phrase))
        & (col("coverage") >= MIN_COVERAGE)
    )
    base_start = when(is_accepted & col("is_base"), col("start"))

    def collect_labels(condition: Column) -> Column:
        return concat_ws(",", array_sort(collect_set(when(condition, col("label")))))

    summary = scored_candidates.groupBy(*doc_keys).agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        collect_labels(base_start.isNotNull()).alias("base_labels"),
        collect_labels(is_accepted).alias("labels"),
        coalesce(F.max(when(is_accepted, col("coverage"))), lit(0.0)).alias("score"),
    )
    return summary.drop("text_hash")


def _join_padded(words: Column) -> Column:
    """Join words with spaces and pad both ends, so that substring checks match only whole words."""
    return concat(lit(" "), concat_ws(" ", words), lit(" "))
