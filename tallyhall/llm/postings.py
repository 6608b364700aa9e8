"""Postings (pairs of a 64-bit key and an owner id), packed into one row per shard to minimize shuffle overhead."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import sizes_to_offsets, from_lists, run_offsets, to_lists

PACKED_SCHEMA = (
    "shard bigint, owners array<bigint>, sizes array<int>, keys array<bigint>"
)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each signed key to a shard based on its upper 32 bits."""
    return (keys >> 32) % num_shards


def pack(
    shard_ids: np.ndarray, keys: np.ndarray, row_indices: np.ndarray, owners: np.ndarray
) -> Sequence:
    """Build the `PACKED_SCHEMA` columns for keys assigned to ``shard_ids`` and owned by ``owners[row_indices]``."""
    order = np.argsort(shard_ids * len(owners) + row_indices)
    shard_ids = shard_ids[order]
    row_indices = row_indices[order]
    key_offsets = run_offsets(shard_ids, row_indices)
    shard_ids = shard_ids[key_offsets[:-1]]
    row_indices = row_indices[key_offsets[:-1]]
    shard_offsets = run_offsets(shard_ids)
    return (
        shard_ids[shard_offsets[:-1]],
        to_lists(owners[row_indices], shard_offsets),
        to_lists(np.diff(key_offsets), shard_offsets),
        to_lists(keys[order], key_offsets[shard_offsets]),
    )


def unpack(
    packed: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into flattened keys, run offsets and the owner of each run."""
    keys, sizes, owners = (
        from_lists(packed[name])[0] for name in ("keys", "sizes", "owners")
    )
    return keys, sizes_to_offsets(sizes), owners
