"""Coarse prefilter: an upper bound on each set's overlap with the union of all other sets.

Most documents have too many unique tokens to match any group. Detecting this takes one shuffle of
eight bytes per token: a *cell* packs the token's hash ``slot`` within its shard and a short code
for the set that owns it. Distinct tokens that collide in a slot count as shared, so collisions can
only overestimate the overlap.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairwell.llm.arrays import distinct, run_lengths, run_starts
from pairwell.llm.jaccard.shingles import set_digest, shingle_sets
from pairwell.llm.tasks import group_by_shard, map_texts
from pairwell.scale.limits import ROWS_PER_TASK, task_count

_SLOT_BITS = 25
_OWNER_BITS = 38
# Sentinel owner code for a slot shared by multiple sets in the same batch.
_MULTIPLE_OWNERS = 0
# Shared cells are counted in buckets ("lanes") keyed by owner. Only a fraction of all cells reach
# that stage, so it needs fewer buckets than there are shards.
_SHARDS_PER_LANE = 4


def owner_code(digest: bytes) -> int:
    """Derive a set's short owner code from its digest."""
    return 1 + int.from_bytes(digest) % (2**_OWNER_BITS - 1)


def shared_token_bounds(texts: DataFrame, width: int, n_tokens: int) -> DataFrame:
    """Return ``(owner, shared)``, where at most ``shared`` of the set's tokens occur in other sets.

    ``n_tokens`` is the total token count across all texts. Sets that share nothing are omitted.
    """
    spark = texts.sparkSession
    n_shards = max(
        task_count(spark, n_tokens), math.ceil(n_tokens / ROWS_PER_TASK.of(spark))
    )
    # Shard contents depend on batch boundaries, so sort to keep them deterministic on task retry.
    cells = map_texts(
        texts.sortWithinPartitions("text"),
        lambda batch: _cells(batch["text"], width, n_shards),
        "shard int, cells binary, settled binary",
    )
    n_lanes = math.ceil(n_shards / _SHARDS_PER_LANE)

    def find_owners(shard: pa.Table) -> pa.Table:
        return _shared_cell_owners(shard, n_lanes)

    owners = group_by_shard(cells, n_tokens).applyInArrow(
        find_owners, "shard int, owners binary"
    )
    by_lane = group_by_shard(owners, n_tokens // _SHARDS_PER_LANE)
    return by_lane.applyInArrow(_count_shared_by_owner, "owner bigint, shared bigint")


def _cells(texts: pa.Array, width: int, n_shards: int) -> pa.RecordBatch:
    """Encode a batch of texts as cells, with one row per shard.

    A slot shared within the batch is combined map-side and shuffled as a single cell, so even a
    token that occurs in every document causes no shard skew.
    """
    sets = {
        owner_code(set_digest(tokens)): tokens for tokens in shingle_sets(texts, width)
    }
    owners = np.repeat(list(sets), [len(tokens) for tokens in sets.values()])
    slots = np.concatenate(list(sets.values())) % (n_shards << _SLOT_BITS)
    order = np.argsort(slots)
    slots, owners = slots[order], owners[order]
    is_shared = _is_duplicated(slots)
    slot_starts = run_starts(slots)
    shard, slot = np.divmod(slots[slot_starts], 1 << _SLOT_BITS)
    cells = (
        slot << _OWNER_BITS | np.where(is_shared, _MULTIPLE_OWNERS, owners)[slot_starts]
    )
    starts = run_starts(shard)
    shared_owners = np.array_split(np.sort(owners[is_shared]), max(len(starts), 1))[
        : len(starts)
    ]
    return pa.record_batch(
        {
            "shard": shard[starts].astype(np.int32),
            "cells": _as_binary(np.split(cells, starts)[1:]),
            "settled": _as_binary(shared_owners),
        }
    )


def _shared_cell_owners(shard: pa.Table, n_lanes: int) -> pa.Table:
    """Return the owner of every shared cell in a shard, bucketed into one row per lane."""
    slots, owners = np.divmod(
        distinct(_concat_binary(shard["cells"])), 1 << _OWNER_BITS
    )
    owners = owners[_is_duplicated(slots) & (owners != _MULTIPLE_OWNERS)]
    owners = np.append(owners, _concat_binary(shard["settled"]))
    lane, owners = np.divmod(
        np.sort(owners % n_lanes << _OWNER_BITS | owners), 1 << _OWNER_BITS
    )
    starts = run_starts(lane)
    chunks = _as_binary(np.split(owners, starts)[1:])
    return pa.table({"shard": lane[starts].astype(np.int32), "owners": chunks})


def _count_shared_by_owner(lane: pa.Table) -> pa.Table:
    owners, counts = np.unique(_concat_binary(lane["owners"]), return_counts=True)
    return pa.table({"owner": owners, "shared": counts})


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    lengths = run_lengths(sorted_values)
    return np.repeat(lengths > 1, lengths)


def _as_binary(chunks: list[np.ndarray]) -> pa.Array:
    return pa.array([chunk.tobytes() for chunk in chunks], pa.binary())


def _concat_binary(chunks: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), np.int64)
