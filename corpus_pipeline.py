"""Five-stage pipeline from raw documents to packed training sequences. Each stage's output is written as Parquet.

Each stage takes a Spark session, the previous stage's output, and the corpus directory that contains the labels.
All stages except the last return the ``documents`` columns and drop any extra columns, regardless of name. Empty
input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when, xxhash64

from tallyhall.llm import corpus
from tallyhall.llm.corpus import DOCUMENT_COLUMNS
from tallyhall.llm.jaccard.join import cluster_near_duplicates
from tallyhall.llm.packing import chunk_documents, estimate_num_groups, pack_pieces
from tallyhall.llm.pii.detection import redact
from tallyhall.llm.quality import classify_quality
from tallyhall.llm.toxicity import score_toxicity
from tallyhall.plans.joins import broadcast_if_small, lookup_join
from tallyhall.plans.scratch import stage
from tallyhall.session import build_session
from tallyhall.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts have no features and are kept. Does not deduplicate."""
    model = corpus.build_toxicity_model(docs, corpus.read(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
        .filter(col("score") < corpus.TOXICITY_THRESHOLD)
        .drop("score")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and texts with unusually high perplexity for their language.

    Duplicate rows are kept or dropped together. If no document is labelled high quality, all texts with words are kept.
    """
    classified_df = classify_quality(
        docs, corpus.build_quality_model(docs, corpus.read(spark, sf_dir, "labels"))
    )
    return _filter_by_keys(
        docs,
        stage(classified_df.filter(~col("keep")).select("doc_id", "lang", "text_hash")),
        "left_anti",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Exact duplicate rows are reduced to one. Null and blank texts are not clustered and are always kept. A row with a
    null id is kept unless its cluster contains a non-null id.
    """
    is_representative = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    counts_df = (
        cluster_near_duplicates(docs, width=5, percent=80)
        .groupBy("doc_id", "text_hash", is_representative)
        .count()
    )
    duplicates_df = stage(counts_df.filter(~col("is_first") | (col("count") > 1)))
    unique_df = _filter_by_keys(
        docs, duplicates_df.select("doc_id", "text_hash"), "left_anti"
    )
    exact_duplicate_keys_df = duplicates_df.filter("is_first").select(
        "doc_id", "text_hash"
    )
    if exact_duplicate_keys_df.isEmpty():
        return unique_df
    duplicate_groups = _filter_by_keys(
        docs, exact_duplicate_keys_df, "left_semi"
    ).groupBy("doc_id", "text")
    return unique_df.union(
        duplicate_groups.agg(F.min(struct(*DOCUMENT_COLUMNS)).alias("first")).select(
            "first.*"
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified texts. No rows are dropped."""
    passthrough_columns = [name for name in DOCUMENT_COLUMNS if name != "text"]
    hashed_df = docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("text_hash"))
    redacted_df = redact(
        hashed_df,
        corpus.build_pii_detector(spark),
        keep=[*passthrough_columns, "text_hash"],
    )
    n_chars = when(xxhash64("text") == col("text_hash"), col("n_chars")).otherwise(
        length("text")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 4,096 tokens. A null or empty text becomes a single EOS token.

    Returns one row per chunk with its token ``ids``. The chunks of a sequence are contiguous within a file.
    """
    chunks_df = chunk_documents(docs, corpus.load_packing_tokenizer(), short_ids=True)
    return pack_pieces(chunks_df, estimate_num_groups(docs, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, writing each output to the session's shared checkpoint directory."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(warehouse: Warehouse, corpus_dir: str) -> DataFrame:
    """Like `run`, but save each output as a table named after its stage, so that an interrupted job can resume.

    Stages whose table already exists are skipped, so each corpus, and each version of it, needs its own warehouse.
    """
    docs = corpus.read(warehouse.spark, corpus_dir, "documents")
    for name, transform in STAGES:
        if not warehouse.version().has(name):
            warehouse.replace(name, transform(warehouse.spark, docs, corpus_dir))
        docs = warehouse.read(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus, or resume doing so."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args(argv)
    warehouse = Warehouse(build_session(), options.warehouse)
    run_with_checkpoints(warehouse, options.corpus)
    for name, _ in STAGES:
        print(f"{name}: {warehouse.read(name).count()} rows")


def _filter_by_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join against materialized keys. Texts are shuffled only if there are too many keys to broadcast."""
    hashed_df = docs.select(*DOCUMENT_COLUMNS, xxhash64("text").alias("text_hash"))
    return lookup_join(
        hashed_df,
        broadcast_if_small(keys_df, keys_df.count()),
        keys_df.columns,
        how,
        match_nulls=True,
    ).drop("text_hash")


if __name__ == "__main__":
    main()
