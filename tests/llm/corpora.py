"""Helpers for building small test corpora. All prose is synthetic, generated from random syllables."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

SYLLABLES = {
    "xa": "ka to mi ne su ra lo ve di pa".split(),
    "xb": "ég üb óz ix ån qué ør yw".split(),
}

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "score count ids start length spans words labels rank key owner shard set_id component_id text_hash keep part "
    "weight perplexity sequence_id offset ticket confirmed n_tokens col pos"
).split()


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate words of one to three syllables. Syllables earlier in the list are more frequent."""
    rng, syllables = Random(seed), SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, blank, very long and unusual texts, a duplicate row, an id with two texts and a null id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ÉCOLE Straße İK 𝒳😀 中文\x00nul x y",
        generate_text(1, 60_000),
        "a" * 300_000,
        "again " * 5_000,
        generate_text(2, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(3, 30)),
        (None, generate_text(4, 30)),
    ]


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a document table from `(doc_id, text[, lang])` rows, leaving `source` null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    documents = [
        row | {"n_chars": len(row["text"]) if row["text"] else None} for row in records
    ]
    return pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)


def make_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows whose values follow the schema's column order."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with conflicting columns and at most `num_partitions` partitions."""
    return with_conflicting_columns(
        spark.createDataFrame(make_document_table(rows)).coalesce(num_partitions)
    )


def vectors(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `(vec_id, embedding)` rows and add conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(make_table(VECTOR_SCHEMA, rows))
    )


def write_corpus(
    data_dir: Path, rows: Iterable[Sequence] = (), labels: Iterable[Sequence] = ()
) -> str:
    """Write the documents, labels and an empty embeddings table as Parquet and return the directory."""
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(make_table(LABEL_SCHEMA, labels), data_dir / "labels.parquet")
    pq.write_table(VECTOR_SCHEMA.empty_table(), data_dir / "embeddings.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
