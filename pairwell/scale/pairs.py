"""Pairwise aggregation within groups, implemented as a tiled sparse matrix product.

A self-join would assign all the work for a large group to one task. Instead, large groups are split
into blocks of about ``BLOCK_SIZE`` members. A tile is either one block (``left``) or two (``left``
and ``right``). Tiles are distributed evenly, and each task aggregates its tiles directly into
partial sums. Only the partial sums are shuffled, never the individual pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from pairwell.functions.itemsets import slice_after
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import BLOCK_SIZE, task_count
from pairwell.scale.pinning import Materialized, pin

# Expected number of sampled members per full block when detecting large groups.
_SAMPLES_PER_BLOCK = 32


def generate_group_pairs(
    memberships: Materialized, group_col: str, member: Column, diagonal: bool = False
) -> DataFrame:
    """Generate the ``(low, high)`` member pairs of each group, given one row per member.

    Members must be unique within a group. Pairs satisfy ``low < high``, and ``diagonal`` also
    includes self-pairs. Callers should aggregate the result immediately.
    """
    block_size = BLOCK_SIZE.of(memberships.spark)
    # Any split into blocks produces the same pairs, so estimated group sizes are sufficient.
    fraction = min(1.0, _SAMPLES_PER_BLOCK / block_size)
    sample_count = col("count")
    group_sizes = pin(
        memberships.frame.sample(fraction, seed=0).groupBy(group_col).count(),
        largest=F.max(sample_count) / fraction,
        pairs=F.sum(sample_count * (sample_count - 1.0)) / (2 * fraction**2),
    )
    num_tasks = task_count(
        memberships.spark, memberships.rows + (group_sizes.metrics["pairs"] or 0)
    )
    members = memberships.reduced_to(
        memberships.frame.select(group_col, member.alias("member"))
    )
    if (group_sizes.metrics["largest"] or 0) > block_size:
        num_blocks = ceil(sample_count / (fraction * block_size))
        large_groups = group_sizes.frame.where(num_blocks > 1).select(
            group_col, num_blocks.alias("blocks")
        )
        tiles = _tile_by_hash(
            lookup_join(members, large_groups, [group_col], "left"),
            group_col,
            num_tasks,
        )
    else:
        groups = members.frame.repartition(num_tasks, group_col).groupBy(group_col)
        tiles = groups.agg(
            _block(col("member")).alias("left"), lit(None).alias("right")
        )
    return _explode_tile_pairs(tiles.select("left", "right"), diagonal)


def deduplicate_baskets(
    baskets: DataFrame, group_cols: Sequence[str] = (), weight: Column | int = 1
) -> Materialized:
    """Return one ``(*group_cols, items, copies, basket)`` row per distinct basket in each group.

    Each input row counts as ``weight`` baskets. ``items`` is sorted and ``basket`` is a unique id.
    The metrics are the maximum basket size (``largest``) and estimated pair count (``pairs``).
    """
    items = sort_array("items").alias("items")
    deduplicated = baskets.groupBy(*group_cols, items).agg(
        F.sum(lit(weight)).alias("copies")
    )
    return pin(
        deduplicated.withColumn("basket", monotonically_increasing_id()),
        largest=expr("coalesce(max(size(items)), 0)"),
        pairs=expr("coalesce(sum(pow(size(items), 2) / 2), 0)"),
    )


def count_basket_pairs(
    baskets: Materialized, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count item pairs in ``deduplicate_baskets`` output as ``(*group_cols, low, high, freq)``."""
    block_size = BLOCK_SIZE.of(baskets.spark)
    estimated_pairs = baskets.metrics["pairs"]
    is_large = size("items") > block_size
    small_baskets = baskets.spread(estimated_pairs).where(~is_large)
    tiles = small_baskets.select(
        *group_cols, "copies", col("items").alias("left"), lit(None).alias("right")
    )
    if baskets.metrics["largest"] > block_size:
        large_basket_tiles = _tile_by_slice(
            baskets.frame.where(is_large), block_size
        ).select(*tiles.columns)
        tiles = tiles.union(
            large_basket_tiles.repartition(task_count(baskets.spark, estimated_pairs))
        )
    pairs = _explode_tile_pairs(tiles, diagonal=False)
    return pairs.groupBy(*group_cols, "low", "high").agg(F.sum("copies").alias("freq"))


def _block(member: Column) -> Column:
    return sort_array(collect_list(member))


def _tile_by_hash(members: DataFrame, group_col: str, num_tasks: int) -> DataFrame:
    """Hash each member to a block within its group and replicate it to every tile of that block."""
    num_blocks = coalesce("blocks", lit(1))
    own_block = col("own")
    other_block = col("other")
    replicated = members.select(
        group_col,
        "member",
        pmod(xxhash64("member"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    ).withColumns(
        {
            "first": least(own_block, other_block),
            "second": greatest(own_block, other_block),
        }
    )
    left, right = (
        _block(when(condition, col("member")))
        for condition in (own_block <= other_block, own_block > other_block)
    )
    tile_keys = [group_col, "first", "second"]
    return (
        replicated.repartition(num_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            left.alias("left"), when(col("first") < col("second"), right).alias("right")
        )
    )


def _tile_by_slice(baskets: DataFrame, block_size: int) -> DataFrame:
    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, size("items"), lit(block_size)))

    left_start = col("own")
    right_start = col("other")
    block_pairs = baskets.withColumn("own", explode_block_starts(lit(1))).withColumn(
        "other", explode_block_starts(left_start)
    )
    return block_pairs.withColumns(
        {
            "left": F.slice("items", left_start, block_size),
            "right": when(
                left_start < right_start, F.slice("items", right_start, block_size)
            ),
        }
    )


def _explode_tile_pairs(tiles: DataFrame, diagonal: bool) -> DataFrame:
    passthrough_cols = [name for name in tiles.columns if name not in ("left", "right")]
    exploded_left = tiles.select("*", posexplode("left").alias("position", "first"))
    right_members = coalesce(
        "right", slice_after("left", col("position") - int(diagonal))
    )
    pairs = exploded_left.select(
        *passthrough_cols, "first", explode(right_members).alias("second")
    )
    return pairs.select(
        *passthrough_cols,
        least("first", "second").alias("low"),
        greatest("first", "second").alias("high")
    )
