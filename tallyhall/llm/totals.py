"""Aggregate partial sums from any number of shards into one total per owner.

A text gets a partial sum from every shard it queries, so with many shards there is nearly one per token. The sums are
packed and shuffled by owner group. Each task aggregates them incrementally and keeps only the totals in memory.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhall.llm.arrays import from_binary, run_offsets, to_binary
from tallyhall.llm.tasks import map_partitions

PACKED_SCHEMA = "group bigint, owners binary, weights binary"

# Approximate amount of text covered by the owners in one group.
TEXT_BYTES_PER_GROUP = 32 << 20


def estimate_num_groups(text_bytes: int) -> int:
    """Estimate the number of owner groups needed for ``text_bytes`` of text."""
    return ceil(text_bytes / TEXT_BYTES_PER_GROUP)


def pack(owners: np.ndarray, weights: np.ndarray, groups: int) -> Sequence:
    """Pack owners and weights into the columns of `PACKED_SCHEMA`, with one row per non-empty group."""
    group_ids = owners % groups
    order = np.argsort(group_ids)
    offsets = run_offsets(group_ids[order])
    return (
        group_ids[order[offsets[:-1]]],
        to_binary(owners[order], offsets),
        to_binary(weights[order], offsets),
    )


def sum_by_owner(packed_df: DataFrame, groups: int) -> DataFrame:
    """Sum weights by owner, returning one packed row per group. Rows with a null group are dropped."""
    sums = packed_df.select("group", "owners", "weights").where(
        col("group").isNotNull()
    )
    return map_partitions(
        sums.repartitionById(groups, col("group").cast("int")),
        _sum_batches,
        PACKED_SCHEMA,
        groups,
    )


def unpack(packed_df: DataFrame) -> DataFrame:
    """Expand packed rows into one ``owner, weight`` row per sum."""
    return map_partitions(
        packed_df,
        lambda batches: map(_unpack_sums, batches),
        "owner bigint, weight bigint",
    )


def _unpack_sums(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [from_binary(batch[name], "i8")[0] for name in ("owners", "weights")]


def _sum_batches(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[Sequence]:
    owners = totals = np.empty(0, np.int64)
    for batch_owners, weights in map(_unpack_sums, batches):
        num_seen = len(owners)
        owner_idx, owners = pd.factorize(
            np.append(owners, batch_owners), size_hint=num_seen + 1
        )
        totals = np.pad(totals, (0, len(owners) - num_seen))
        np.add.at(totals, owner_idx[num_seen:], weights)
    yield pack(owners, totals, groups)
