"""Blocked vector search, run on one pair of vector shard and query block at a time.

Each shard or block is a single row of flat arrays. Both are hash-partitioned by id, so duplicate vectors cannot
cause skew. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tallyhall.llm.arrays import from_lists, concat_ranges, run_offsets, to_lists
from tallyhall.llm.tasks import per_group

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096

# Large enough to amortize numpy call overhead, and small enough for the vectors to fit in the CPU cache.
_PAIR_BATCH_SIZE = 512

Arrays = dict[str, np.ndarray]
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class VectorBlocks:
    """A table of packed vectors with one row per ``dimension`` and ``part``, and the number of parts."""

    table: DataFrame
    parts: int


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping rows with any null or non-finite value."""
    cast_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return cast_df.filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < float("inf"))
    )


def pack(
    vectors: DataFrame,
    part_size: int,
    build: Callable[[np.ndarray, np.ndarray], Sequence] | None = None,
    extra_schema: str = "",
) -> VectorBlocks:
    """Hash-partition vectors into parts of about ``part_size``, each with ``ids`` and ``vectors`` arrays sorted by id.

    Rows are deduplicated by id, keeping the smallest vector. If given, ``build(ids, vectors)`` returns replacements
    for the two arrays, followed by the arrays declared in ``extra_schema``.
    """

    def pack_group(group: pa.Table) -> Sequence:
        group = group.sort_by("vec_id")
        arrays = group["vec_id"].to_numpy(), from_lists(group["embedding"])[0].reshape(
            len(group), -1
        )
        lists = (
            to_lists(array.ravel(), np.array([0, array.size]))
            for array in (build(*arrays) if build else arrays)
        )
        return group["dimension"][:1], group["part"][:1], *lists

    num_parts = max(1, ceil(vectors.count() / part_size))
    partitioned_df = (
        vectors.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumns(
            {
                "dimension": size("embedding"),
                "part": pmod(F.hash("vec_id"), lit(num_parts)),
            }
        )
    )
    columns = [
        "dimension int, part int, ids array<bigint>",
        f"vectors {dict(vectors.dtypes)['embedding']}",
        extra_schema,
    ]
    schema = ", ".join(filter(None, columns))
    return VectorBlocks(
        per_group(
            partitioned_df, ["dimension", "part"], pack_group, schema, col("part")
        ),
        num_parts,
    )


def search_all_shards(
    shards: VectorBlocks,
    queries: VectorBlocks,
    search: Callable[[Arrays, Arrays], Matches],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run ``search(shard, block)`` on all pairs and return each query's top ``k`` as ``query_id, rank, vec_id, score``."""

    def search_tile(tile: pa.Table) -> Sequence:
        if len(tile) < 2:
            return [pa.nulls(0)] * 3
        tile = tile.sort_by("is_query")
        return search(
            _row_to_arrays(tile.slice(0, 1)), _row_to_arrays(tile.slice(1, 1))
        )

    def replicate(
        side: VectorBlocks, part_col: str, replica_col: str, num_replicas: int
    ) -> DataFrame:
        replicated_df = side.table.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated_df.withColumnRenamed("part", part_col).withColumn(
            "is_query", lit(part_col == "block")
        )

    tiles = replicate(shards, "shard", "block", queries.parts).unionByName(
        replicate(queries, "block", "shard", shards.parts), allowMissingColumns=True
    )
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    tile_id = col("shard").cast("long") * queries.parts + col("block")
    matches = per_group(
        tiles, ["dimension", "shard", "block"], search_tile, schema, tile_id
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def top_k_matches(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Matches:
    """Return the top ``k`` matches per query by descending score, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores, query_ids))
    top_idx = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return query_ids[top_idx], ids[top_idx], scores[top_idx]


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the row-wise inner products of ``left[left_rows]`` and ``right[right_rows]``."""
    products = np.empty(len(left_rows), left.dtype)
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[batch], axis=0),
            right.take(right_rows[batch], axis=0),
        )
    return products


def _row_to_arrays(row: pa.Table) -> Arrays:
    arrays = {
        field.name: from_lists(row[field.name])[0]
        for field in row.schema
        if pa.types.is_list(field.type)
    }
    dimension = row["dimension"][0].as_py()
    return arrays | {
        "vectors": arrays["vectors"].reshape(
            -1 if dimension else len(arrays["ids"]), dimension
        )
    }
