"""Build hash-partitioned n-gram count tables and join them with the n-grams of document blocks.

An n-gram's *key* is a hash whose high bits identify its *shard*. There are several n-grams per
word, so rows hold packed arrays: one row per block and shard, with deduplicated keys.

With very many shards such rows would be nearly empty. A block then emits one row per shard range,
and intermediate aggregation steps (*relays*) merge the rows of many blocks for one range and split
them into narrower ranges. Each level sums counts by key, so frequent n-grams do not cause skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.group import GroupedData

from pairwell.llm.arrays import lookup_sorted, pack, run_lengths, run_starts, unpack
from pairwell.llm.tasks import group_by_shard
from pairwell.scale.limits import BLOCK_SIZE, ROWS_PER_TASK, task_count

# Hash bits that identify an n-gram within its shard. With a million n-grams in a shard, fewer
# than one lookup in a million hits a hash collision.
_KEY_BITS = 40
_MAX_SHARDS = 2 ** (64 - _KEY_BITS) - 1

_PACKED_ROW_SCHEMA = "shard int, block int, keys binary, counts binary"
_LOOKUP_RESULT_SCHEMA = "block int, shard int, counts binary"


def shard_count(spark: SparkSession, num_ngrams: int) -> int:
    """Return the number of shards needed for a table of ``num_ngrams`` n-grams."""
    min_shards = math.ceil(num_ngrams / ROWS_PER_TASK.of(spark))
    return min(max(min_shards, task_count(spark, num_ngrams)), _MAX_SHARDS)


def hashes_to_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Convert unsigned n-gram hashes to sharded keys."""
    return hashes % (shards << _KEY_BITS)


def counts_in_key_order(answers: pa.Table) -> np.ndarray:
    """Unpack a block's lookup results into one count per distinct key, in key order."""
    counts_per_shard = map(unpack, answers.sort_by("shard")["counts"].to_pylist())
    return np.concatenate([np.zeros(0, np.int64), *counts_per_shard])


class ExplodedNgrams:
    """About ``size`` n-grams, extracted from ``blocks`` by ``explode`` and grouped by shard."""

    def __init__(
        self,
        spark: SparkSession,
        blocks: GroupedData,
        explode: Callable[[pa.Table], np.ndarray],
        shards: int,
        size: int,
    ):
        # With the same fan-out at every level, a relay's input is about one block's output in size.
        num_levels = max(1, math.ceil(math.log(shards, 2 * BLOCK_SIZE.of(spark))))
        self._size = size
        self._fan_out = math.ceil(shards ** (1 / num_levels))
        range_width = self._fan_out ** (num_levels - 1)
        packed_df = blocks.applyInArrow(
            _make_explode_fn(explode, range_width), _PACKED_ROW_SCHEMA
        )
        self._relays = []
        while range_width > 1:
            range_width //= self._fan_out
            self._relays.append(
                self._by_relay(packed_df, "shard", f"block div {self._fan_out}")
            )
            packed_df = self._relays[-1].applyInArrow(
                _make_relay_fn(range_width), _PACKED_ROW_SCHEMA
            )
        self._by_shard = group_by_shard(packed_df, size)

    def counted(self, least: int = 1) -> DataFrame:
        """Return ``(shard, keys, counts)`` for the n-grams with a count of ``least`` or more."""

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            keys, counts = _merged(shard)
            packed = [_pack_keys(keys[counts >= least])], [
                pack(counts[counts >= least])
            ]
            return pa.table([shard["shard"][:1], *packed], ["shard", "keys", "counts"])

        return self._by_shard.applyInArrow(
            aggregate_shard, "shard int, keys binary, counts binary"
        )

    def joined_with(self, table: DataFrame) -> DataFrame:
        """Return ``(block, shard, counts)`` with each key's count in ``table``, or 0 if missing."""
        cogrouped = self._by_shard.cogroup(group_by_shard(table, self._size))
        counts_df = cogrouped.applyInArrow(_lookup_from_table, _LOOKUP_RESULT_SCHEMA)
        for relay in reversed(self._relays):
            grouped_counts = self._by_relay(
                counts_df, f"shard div {self._fan_out}", "block"
            )
            counts_df = relay.cogroup(grouped_counts).applyInArrow(
                _answered_by_relay, _LOOKUP_RESULT_SCHEMA
            )
        return counts_df

    def _by_relay(self, rows: DataFrame, shards: str, blocks: str) -> GroupedData:
        group_keys = {
            "shards": expr(shards).cast("int"),
            "blocks": expr(blocks).cast("int"),
        }
        num_tasks = task_count(rows.sparkSession, self._size)
        return (
            rows.withColumns(group_keys)
            .repartition(num_tasks, *group_keys)
            .groupBy(*group_keys)
        )


def _make_explode_fn(
    explode: Callable[[pa.Table], np.ndarray], range_width: int
) -> Callable:
    def explode_block(block: pa.Table) -> pa.Table:
        keys = np.sort(explode(block))
        return _pack_rows(
            block["block"][0], keys[run_starts(keys)], run_lengths(keys), range_width
        )

    return explode_block


def _make_relay_fn(range_width: int) -> Callable:
    def merge_and_repack(rows: pa.Table) -> pa.Table:
        return _pack_rows(rows["blocks"][0], *_merged(rows), range_width)

    return merge_and_repack


def _pack_rows(
    block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, range_width: int
) -> pa.Table:
    """Pack sorted keys and their counts into one row per range of ``range_width`` shards."""
    range_ids = ((keys >> _KEY_BITS) // range_width).astype(np.int32)
    starts = run_starts(range_ids)
    return pa.table(
        {
            "shard": range_ids[starts],
            "block": pa.repeat(block_id, len(starts)),
            "keys": pa.array(map(_pack_keys, np.split(keys, starts)[1:]), pa.binary()),
            "counts": pa.array(map(pack, np.split(counts, starts)[1:]), pa.binary()),
        }
    )


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed rows into sorted distinct keys and their total counts."""
    keys = np.concatenate(
        [np.zeros(0, np.uint64), *map(_unpack_keys, rows["keys"].to_pylist())]
    )
    counts = np.concatenate(
        [np.zeros(0, np.int64), *map(unpack, rows["counts"].to_pylist())]
    )
    sort_order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[sort_order])
    return keys[sort_order[starts]], np.add.reduceat(counts[sort_order], starts)


def _lookup_from_table(rows: pa.Table, table: pa.Table) -> pa.Table:
    return _lookup_counts(rows, *_merged(table))


def _answered_by_relay(rows: pa.Table, answers: pa.Table) -> pa.Table:
    return _lookup_counts(rows, _merged(rows)[0], counts_in_key_order(answers))


def _lookup_counts(rows: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    query_keys = map(_unpack_keys, rows["keys"].to_pylist())
    packed_counts = pa.array(
        (
            pack(lookup_sorted(keys, counts, row_keys, default=0))
            for row_keys in query_keys
        ),
        pa.binary(),
    )
    return rows.select(["block", "shard"]).append_column("counts", packed_counts)


def _pack_keys(ordered: np.ndarray) -> bytes:
    return pack(np.diff(ordered, prepend=np.uint64(0)))


def _unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64))
