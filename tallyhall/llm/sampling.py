"""Bounded sampling of large tables. Filtering by a threshold avoids merging every partition's top rows in one task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit, octet_length, xxhash64

from tallyhall.plans.scratch import stage

MAX_TEXTS = 20_000


def bottom_k_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` distinct narrow rows, sorted by ``ticket``, which must be a 64-bit hash."""
    distinct = stage(df.distinct())
    # Hashes are uniform, so this fraction of the hash range holds about twice as many rows as needed.
    fraction = 2 * (max_rows + 20) / max(1, distinct.count())
    return (
        distinct.filter(col("ticket") <= 2.0**64 * (fraction - 0.5))
        .toArrow()
        .sort_by("ticket")[:max_rows]
    )


def bounded_sample(documents: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Return a materialized sample of distinct, non-empty ``text`` values within ``max_texts`` and ``max_bytes``.

    Whole texts are sampled in hash order, so the sample does not depend on ids, duplicates or
    partitioning. Texts larger than a tenth of ``max_bytes`` are skipped.
    """
    text_hash = xxhash64("text")
    size = octet_length("text")
    eligible = documents.select("text").filter(size.between(1, max_bytes // 10))
    sample = bottom_k_sample(
        eligible.select(text_hash.alias("ticket"), size.alias("size")), max_texts
    )
    hashes = sample["ticket"].to_numpy()[
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return stage(
        eligible.filter(
            text_hash <= int(hashes[-1]) if len(hashes) else lit(False)
        ).distinct()
    )


def is_among_most_frequent(counts: DataFrame, column: str, max_rows: int) -> Column:
    """Return a predicate for up to ``max_rows`` rows with the highest counts. Ties are all kept or all dropped."""
    histogram = (
        counts.groupBy(column)
        .agg(count("*").alias("rows"))
        .orderBy(desc(column))
        .limit(max_rows)
        .toArrow()
    )
    top_counts = histogram[column].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) <= max_rows
    ]
    return col(column) >= int(top_counts[-1]) if len(top_counts) else lit(False)
