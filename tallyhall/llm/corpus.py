"""Access to corpus tables, plus the models and settings used by the built-in jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from tallyhall.llm import packing, toxicity
from tallyhall.llm.kneser_ney import KneserNeyModel, train_kneser_ney
from tallyhall.llm.pii.detection import PiiDetector, train_detector
from tallyhall.llm.pii.examples import generate_synthetic_examples
from tallyhall.llm.sampling import MAX_TEXTS, bottom_k_sample
from tallyhall.llm.tasks import apply_memory_defaults
from tallyhall.llm.token_cache import read_tokenizer_definition
from tallyhall.plans.membership import KeySet
from tallyhall.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` after calling `apply_memory_defaults` on the session."""
    apply_memory_defaults(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Check whether the document is in the held-out fold, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, max_labels: int = MAX_TEXTS
) -> DataFrame:
    """Sample up to ``max_labels`` labels by id hash and return their documents, without shuffling any text."""
    sample = bottom_k_sample(
        labels_df.select(xxhash64("doc_id").alias("ticket"), "doc_id"), max_labels
    )
    sampled_ids_df = broadcast(
        docs.sparkSession.createDataFrame(sample.select(["doc_id"]))
    )
    return docs.select("doc_id", "text").join(sampled_ids_df, "doc_id", "left_semi")


def build_toxicity_model(
    docs: DataFrame, labels_df: DataFrame
) -> toxicity.ToxicityModel:
    """Train with texts labelled toxic outside the held-out fold as positives. Other labels only set the class prior."""
    train_labels_df = labels_df.filter(~is_held_out())
    train_docs = docs.filter(~is_held_out())
    prior = train_labels_df.agg(avg("toxic")).first()[0] or 0.0
    return toxicity.train_toxicity(
        sample_labelled_documents(
            train_docs, train_labels_df.filter(col("toxic") == 1)
        ),
        train_docs,
        prior,
    )


def build_quality_model(docs: DataFrame, labels_df: DataFrame) -> KneserNeyModel:
    """Train a Kneser-Ney trigram model on all texts labelled high quality."""
    high_quality_ids = KeySet(
        labels_df.filter((col("quality") == 1) & col("doc_id").isNotNull()), "doc_id"
    )
    return train_kneser_ney(high_quality_ids.select_from(docs.select("doc_id", "text")))


def build_pii_detector(spark: SparkSession) -> PiiDetector:
    """Train a PII detector on synthetic examples, since the corpus has no annotated spans."""
    return train_detector(generate_synthetic_examples(spark))


def load_packing_tokenizer(
    tokenizer_dir: str | None = None,
) -> packing.DocumentTokenizer:
    """Load the tokenizer used to pack training sequences."""
    return packing.DocumentTokenizer(
        read_tokenizer_definition(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
