"""Tiled matrix product of user ratings and the model, with each tile aggregated independently.

Each rating is multiplied by every cell in its item's model row, giving hundreds of products per
rating, and shuffling them would dominate the cost. Instead, users are partitioned into *blocks*
and target items into *stripes*. For each rated item, a block's ratings and a stripe's cells are
packed into arrays. A *tile*, one block by one stripe, holds all the arrays needed for its sums.

Popular items are spread across blocks and very active users across stripes, so neither skews the
tile sizes. With a large model, similar users share a block, so each model row is replicated to few
blocks regardless of the block count. Ratings and cells are then shuffled separately and combined
only in their tile, which avoids an intermediate shuffle join.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    first,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from pairwell.operators.recommender import tile_sums
from pairwell.operators.recommender.blocks import assign_user_blocks, model_row_stats
from pairwell.operators.recommender.tile_sums import TopKSpec, answer_tile, sum_tile
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.limits import ROWS_PER_TASK, TILE_CELLS, task_count
from pairwell.scale.pinning import Materialized, as_dataframe, pin

_log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(tile_sums)

# Summing a rating's products takes about as long as producing this many rows.
_ROWS_PER_RATING = 4


def sum_in_tiles(
    profiles: Materialized, model: Materialized, shortlist: TopKSpec | None = None
) -> DataFrame:
    """Sum ``n * pref`` and ``n`` per user and target item; see ``sum_tile``."""
    tiles = _Tiling(profiles, model).tiles()
    return _apply_per_tile(
        tiles, partial(sum_tile, shortlist=shortlist), tile_sums.SCHEMA
    )


def sum_requests_in_tiles(
    requests: DataFrame | None, profiles: Materialized, model: Materialized
) -> DataFrame:
    """Compute sums for the requested distinct ``(user_id, item_id)`` pairs; see ``answer_tile``.

    If ``requests`` is None, every rated pair is used. Each request is routed to the tile holding
    its user's ratings and its item's cells, so the individual products are never shuffled.
    """
    tiling = _Tiling(profiles, model)
    packed_requests = tiling.raters
    if requests is not None:
        users = collect_list(col("user_id").cast("bigint"))
        packed_requests = tiling.by_block(requests, [users.alias("users")])
    stripe = _hash_bucket("item_id", tiling.stripes).alias("stripe")
    packed_requests = packed_requests.select(
        "block", "item_id", stripe, col("users").alias("askers")
    )
    return _apply_per_tile(
        tiling.tiles(packed_requests), answer_tile, tile_sums.ANSWER_SCHEMA
    )


class _Tiling:
    """Ratings packed by block and item, and model cells packed by item and stripe."""

    def __init__(self, profiles: Materialized, model: Materialized):
        self._spark = spark = profiles.spark
        self._work = _ROWS_PER_RATING * profiles.rows
        self._homes, self.stripes = None, 1
        is_large_model = model.rows > TILE_CELLS.of(spark)
        if is_large_model:
            row_stats = model_row_stats(profiles, model)
            model = _filter_model_to_rated_items(model, row_stats.select("item_id"))
            # A few ratings may need many cells, in which case the cells determine the block count.
            self._work += row_stats.metrics["cells"] or 0
            self._homes = assign_user_blocks(
                profiles, row_stats, self._blocks, _ROWS_PER_RATING
            )
        raters = self.by_block(
            profiles.frame, _packed("user_id", "pref", names=("users", "prefs"))
        )
        if is_large_model:
            raters = pin(raters)
            self.stripes = math.ceil(
                _max_cells_per_block(raters, row_stats) / TILE_CELLS.of(spark)
            )
        _log.info(
            "scoring %d ratings with %d cells in %d stripes",
            profiles.rows,
            model.rows,
            self.stripes,
        )
        self._cells = pin(_pack_cells_by_stripe(model, self.stripes))
        self.raters = as_dataframe(raters)

    def by_block(self, pairs: DataFrame, agg_exprs: list[Column]) -> DataFrame:
        """Aggregate user-item rows by block and item.

        A small model can be broadcast, so in that case each block is put in a single partition.
        """
        if self._homes:
            with_block = pairs.join(self._homes.hinted, "user_id")
        else:
            with_block = pairs.withColumn(
                "block", _hash_bucket("user_id", self._blocks)
            )
            with_block = with_block.repartitionById(
                task_count(self._spark, self._work), "block"
            )
        return with_block.groupBy("block", "item_id").agg(*agg_exprs)

    def tiles(self, requests: DataFrame | None = None) -> DataFrame:
        """Return one row per ``(block, stripe, item_id)``, with each tile in a single partition.

        The array columns are ``users``, ``prefs``, ``targets``, ``counts`` and any in ``requests``.
        """
        df = self._arrays()
        has_cells = isnotnull("targets")
        if requests is not None:
            df = df.unionByName(requests, allowMissingColumns=True)
            return self._gathered(df).where(has_cells | isnotnull("askers"))
        is_colocated = self._cells.fits_broadcast and not self._homes
        return df if is_colocated else self._gathered(df).where(has_cells)

    def _arrays(self) -> DataFrame:
        """Replicate ratings and cells to their tiles, as separate rows unless broadcast-joined."""
        if self._cells.fits_broadcast:
            return many_to_many_join(self.raters, self._cells, ["item_id"])
        replicated_cells = many_to_many_join(
            self._cells, self.raters.select("block", "item_id"), ["item_id"]
        )
        stripe = explode(sequence(lit(0), lit(self.stripes - 1))).alias("stripe")
        return self.raters.select("*", stripe).unionByName(
            replicated_cells, allowMissingColumns=True
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Co-locate each tile's rows. Offsetting block ids by stripe spreads stripes over tasks."""
        keys = {
            "block": col("block") + col("stripe"),
            "stripe": col("stripe"),
            "item_id": col("item_id").cast("bigint"),
        }
        value_cols = [name for name in df.columns if name not in keys]
        return (
            df.withColumns(keys)
            .repartitionById(
                task_count(self._spark, self._work * self.stripes), "block"
            )
            .groupBy(*keys)
            .agg(*[first(name, ignorenulls=True).alias(name) for name in value_cols])
        )

    @property
    def _blocks(self) -> int:
        min_blocks = math.ceil(self._work / ROWS_PER_TASK.of(self._spark))
        return max(task_count(self._spark, self._work), min_blocks)


def _apply_per_tile(
    tiles: DataFrame,
    aggregate: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate(pa.Table.from_batches(batches))

    return tiles.groupBy("block", "stripe").applyInArrow(process_tile, schema)


def _pack_cells_by_stripe(model: Materialized, n_stripes: int) -> DataFrame:
    """Return ``(item_id, stripe, targets, counts)``, arrays sorted by target to aid compression."""
    return (
        model.frame.groupBy(
            "item_id", _hash_bucket("other_id", n_stripes).alias("stripe")
        )
        .agg(*_packed("other_id", "n", names=("targets", "counts")))
        .withColumn("cells", sort_array(arrays_zip("targets", "counts")))
        .select("item_id", "stripe", "cells.targets", "cells.counts")
    )


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col(key).cast("bigint")), lit(n_buckets)).cast("int")


def _packed(id_col: str, value_col: str, names: tuple[str, str]) -> list[Column]:
    """Build aggregates that collect ids and values into aligned arrays. Neither may be null."""
    columns = col(id_col).cast("bigint"), col(value_col).cast("double")
    return [collect_list(column).alias(name) for column, name in zip(columns, names)]


def _filter_model_to_rated_items(
    model: Materialized, rated_items: Materialized
) -> Materialized:
    """Filter the model so that small inputs, such as micro-batches, avoid packing all of it."""
    if not rated_items.fits_broadcast:
        return model
    return model.reduced_to(lookup_join(model, rated_items, ["item_id"], "left_semi"))


def _max_cells_per_block(raters: Materialized, row_stats: Materialized) -> int:
    """Return the maximum number of model cells read by any user block."""
    row_lengths = row_stats.select("item_id", "cells")
    block_rows = lookup_join(
        raters.select("block", "item_id"), row_lengths, ["item_id"]
    )
    per_block = block_rows.groupBy("block").agg(F.sum("cells").alias("cells"))
    return per_block.agg(F.max("cells")).first()[0] or 1
