"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Each of several hash tables buckets a vector by the signs of its projections onto random hyperplane
normals. Vectors in the same bucket are compared by exact cosine similarity. An oversized bucket is
split into blocks, and each pair of blocks forms a separate tile, so no bucket is truncated and no
task holds more than two blocks.
"""

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairwell.llm.classes import (
    LINK_SUMMARY_SCHEMA,
    Block,
    summarize_links,
    deduplicate_by_content,
    with_components,
)
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import BLOCK_SIZE, task_count
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.workers import configure_worker_pythonpath

# Comparing a vector with this many others costs about as much as shuffling it once more.
_VECTORS_PER_BUCKET = 1024
_MIN_BITS = 4
# A block holds twice the typical bucket size, so only oversized buckets are split.
_BLOCK_FACTOR = 4
# Comparing a vector within its bucket takes about as long as producing this many rows.
_ROWS_PER_VECTOR = 32


class Tables(NamedTuple):
    """LSH configuration: ``count`` hash tables of ``bits`` hyperplanes each."""

    count: int
    bits: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "Tables":
        """Choose enough bits to keep buckets small and enough tables to meet ``miss_rate``."""
        bits = max(
            _MIN_BITS, math.ceil(math.log2(max(num_vectors, 1) / _VECTORS_PER_BUCKET))
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        num_tables = (
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(num_tables, bits, seed)

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket in each table. Vectors of different lengths never collide."""
        lengths = pc.list_value_length(vectors).to_numpy()
        codes = np.zeros((len(vectors), self.count), np.int64)
        for length in np.unique(lengths).tolist():
            projections = _to_scaled_matrix(
                vectors.filter(lengths == length)
            ) @ _random_hyperplanes(self, length)
            signs = (projections > 0).reshape(-1, self.count, self.bits)
            codes[lengths == length] = length << self.bits | signs @ (
                1 << np.arange(self.bits)
            )
        return pa.ListArray.from_arrays(
            self.count * np.arange(len(vectors) + 1), codes.ravel()
        )


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.9, miss_rate: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Rows are linked only if their cosine similarity, in double precision, is at least ``threshold``.
    A pair exactly at the threshold is missed with probability ``miss_rate``, closer pairs far less
    often. ``component_id`` is the smallest id in the connected component, and the row with that id
    is ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors
    of different lengths are never linked. Equal vectors, including duplicate rows, are linked to
    each other. A null id is kept only if all ids in its component are null. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    configure_worker_pythonpath(vectors.sparkSession)
    content_hash = _content_hash(col("embedding")).alias("content")
    keyed_df = vectors.select(col("vec_id").cast("bigint"), "embedding", content_hash)
    nodes = deduplicate_by_content(
        keyed_df, "vec_id", first("embedding").alias("embedding")
    )
    tables = Tables.sized_for(nodes.rows, threshold, miss_rate, seed)

    @arrow_udf("array<bigint>")
    def assign_buckets(embeddings: pa.Array) -> pa.Array:
        return tables.buckets(embeddings)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return pa.table(_find_tile_links(tile, threshold))

    distinct_df = nodes.frame.select("node", "copies", "embedding")
    hashed = pin(distinct_df.withColumn("buckets", assign_buckets("embedding")))
    tile_keys = ["table", "bucket", "first", "second"]
    num_tasks = task_count(nodes.spark, hashed.rows * tables.count * _ROWS_PER_VECTOR)
    tiles = _assign_tiles(hashed).repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
    components_df = with_components(
        keyed_df.drop("embedding"),
        "vec_id",
        nodes,
        tiles.applyInArrow(verify_candidates, LINK_SUMMARY_SCHEMA),
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
    return components_df.select("vec_id", "n_links", "component_id", is_kept)


def _content_hash(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    digest = struct(
        *(xxhash64(lit(half), vector).alias(half) for half in ("high", "low"))
    )
    return when(is_finite & exists(vector, lambda value: value != 0), digest)


def _assign_tiles(hashed: Materialized) -> DataFrame:
    """Replicate each vector per table and per block of its bucket; ``own`` is its block id."""
    exploded_df = hashed.frame.select(
        "*", posexplode("buckets").alias("table", "bucket")
    )
    num_blocks = ceil(F.count("*") / (_BLOCK_FACTOR * BLOCK_SIZE.of(hashed.spark)))
    oversized_df = (
        exploded_df.groupBy("table", "bucket")
        .agg(num_blocks.alias("blocks"))
        .where("blocks > 1")
    )
    sized_df = lookup_join(
        exploded_df, oversized_df, ["table", "bucket"], "left"
    ).fillna(1, ["blocks"])
    replicated_df = sized_df.select(
        "*",
        pmod(xxhash64("node"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("other"),
    )
    return replicated_df.select(
        *("node", "copies", "embedding", "table", "bucket", "own"),
        F.slice("buckets", 1, col("table")).alias("earlier"),
        least("own", "other").alias("first"),
        greatest("own", "other").alias("second"),
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.RecordBatch:
    """Summarize a tile's links, skipping those found by earlier tables to avoid double counting."""
    left, right = (
        tile.filter(pc.equal(tile["own"], tile[side])) for side in ("first", "second")
    )
    left_indices = right_indices = np.zeros(0, np.int64)
    if len(left) and len(right):
        matrices = (_to_scaled_matrix(side["embedding"]) for side in (left, right))
        is_similar = _cosine_similarities(*matrices) >= threshold
        is_same_block = tile["first"][0] == tile["second"][0]
        left_indices, right_indices = np.nonzero(
            np.triu(is_similar, 1) if is_same_block else is_similar
        )
        for left_buckets, right_buckets in zip(
            _to_matrix(left["earlier"]).T, _to_matrix(right["earlier"]).T
        ):
            is_new = left_buckets[left_indices] != right_buckets[right_indices]
            left_indices = left_indices[is_new]
            right_indices = right_indices[is_new]
    blocks = (
        Block(side["node"].to_numpy(), side["copies"].to_numpy())
        for side in (left, right)
    )
    return summarize_links(*blocks, left_indices, right_indices)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.sqrt(
        np.outer((left * left).sum(axis=1), (right * right).sum(axis=1))
    )
    return products


def _to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(arrays).to_numpy()
    return values.reshape(len(arrays), len(values) // len(arrays))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector losslessly by a power of two, so squaring cannot overflow or underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_hyperplanes(tables: Tables, length: int) -> np.ndarray:
    rng = np.random.default_rng([tables.seed, length])
    return rng.standard_normal((length, tables.count * tables.bits))
