"""Queries that run each corpus operator on its full table in a data directory, using production settings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from tallyhall.llm import bpe, corpus, licences, packing, quality, toxicity
from tallyhall.llm.jaccard.join import cluster_near_duplicates
from tallyhall.llm.masked.scoring import score_pseudo_likelihood, train_masked_model
from tallyhall.llm.pii.candidates import BASE_KINDS
from tallyhall.llm.pii.detection import detect_pii
from tallyhall.llm.search import exact, hnsw
from tallyhall.llm.token_cache import read_tokenizer_definition

BYTE_TOKENIZER = "byte_bpe_50k.json"


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 85% Jaccard similarity of their four-word shingles."""
    clusters = cluster_near_duplicates(
        corpus.read(spark, data_dir, "documents"), width=4, percent=85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


JACCARD_CLASSES_SQL = rf"""
WITH RECURSIVE cut AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \t-\r]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 3] for i in generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM cut WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(one) AS component_id
FROM reached r GROUP BY doc_id
"""


def masked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the corpus."""
    documents = corpus.read(spark, data_dir, "documents")
    return score_pseudo_likelihood(documents, train_masked_model(documents))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of every chunk."""
    documents = corpus.read(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        documents, corpus.load_packing_tokenizer(tokenizer_dir), short_ids=True
    )
    packed_chunks = packing.pack_pieces(
        chunks, packing.estimate_num_groups(documents, with_ids=True)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings with HNSW for the 20 approximate nearest neighbours of each id divisible by 20."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return hnsw.search_index(
        hnsw.build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings, quantized to 1/256, for the 5 exact nearest neighbours of each id divisible by 50."""
    embeddings = corpus.read(spark, data_dir, "embeddings")
    return exact.exact_top_k(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) for x in embedding] AS steps FROM embeddings
    WHERE len([x for x in embedding if isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.steps) = len(c.steps) AND q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a digest of its base spans, and all its PII spans."""
    detections = detect_pii(
        corpus.read(spark, data_dir, "documents"), corpus.build_pii_detector(spark)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return concat_ws(
            ",",
            transform(
                column, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    documents = corpus.read(spark, data_dir, "documents")
    return licences.scan_licences(documents, licences.build_index(documents))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(read_tokenizer_definition(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.encode_documents(
        corpus.read(spark, data_dir, "documents"), codec, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    documents = corpus.read(spark, data_dir, "documents")
    model = corpus.build_toxicity_model(
        documents, corpus.read(spark, data_dir, "labels")
    )
    predicted = (
        (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether to keep it."""
    documents = corpus.read(spark, data_dir, "documents")
    model = corpus.build_quality_model(
        documents, corpus.read(spark, data_dir, "labels")
    )
    return quality.classify_quality(documents, model).drop("text_hash")
