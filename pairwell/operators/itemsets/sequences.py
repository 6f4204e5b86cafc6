"""Sequential pattern mining: item orderings shared by many users."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from pairwell.operators.itemsets.mining import MAX_SIZE
from pairwell.operators.itemsets.support import Support
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin

_PROJECTION_COLUMNS = ["items", "times", "copies"]


def frequent_sequences(
    events: DataFrame, support: Support, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return ``(item_ids, k, freq, support)`` for frequent sequences of two or more items.

    ``events`` has one ``(user_id, item_id, at)`` row per user and item. A user supports a sequence
    if their timestamps for its items strictly increase. Sequences grow by one item per pass.
    A *projection* is a user's row for a frequent prefix, one column per step, with the ``items``
    that can still extend it and their ``times``, latest first. Times are stored as ranks, and only
    if there are ties, so identical projections deduplicate into one row with a ``copies`` count.
    """
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    materialized = pin(events)
    n = materialized.frame.select("user_id").distinct().count()
    is_frequent = col("count") >= support.min_count(n)
    projections = _build_timelines(
        materialized, materialized.frame.groupBy("item_id").count().where(is_frequent)
    )
    prefix_columns, levels = [], []
    for size in range(2, max_size + 1):
        prefix_columns = [*prefix_columns, f"step_{size - 1}"]
        extended = _extend_projections(projections, prefix_columns)
        candidates = extended.withColumn("next", explode("later")).groupBy(
            *prefix_columns, "next"
        )
        level = pin(candidates.agg(F.sum("copies").alias("count")).where(is_frequent))
        levels.append(
            level.frame.select(array(*prefix_columns, "next"), lit(size), "count")
        )
        if level.rows < 2:
            break
        projections = _prune_projections(extended, level, prefix_columns)
    sequences = reduce(DataFrame.union, levels).toDF("item_ids", "k", "freq")
    return sequences.withColumn("support", col("freq") / n)


def _build_timelines(events: Materialized, frequent_items: DataFrame) -> DataFrame:
    """Build each user's timeline, latest first. The number of frequent items bounds its length."""
    latest_first = sort_array(collect_list(struct("at", "item_id")), asc=False)
    ranks = transform("at", lambda timestamp: array_position("at", timestamp))
    return (
        lookup_join(events, frequent_items, ["item_id"], "left_semi")
        .repartition("user_id")
        .groupBy("user_id")
        .agg(latest_first.alias("events"))
        .select("events.item_id", "events.at")
        .select("item_id", ranks, lit(1))
        .toDF(*_PROJECTION_COLUMNS)
    )


def _extend_projections(projections: DataFrame, prefix_columns: list[str]) -> DataFrame:
    """Extend each projection's prefix by each of its items, listing the strictly ``later`` items."""
    *previous_steps, step = prefix_columns
    has_ties = F.size(array_distinct("times")) < F.size("times")
    deduplicated = pin(
        projections.where(F.size("items") > 1)
        .groupBy(*previous_steps, "items", when(has_ties, col("times")).alias("times"))
        .agg(F.sum("copies").alias("copies")),
        pairs=F.sum(F.pow(F.size("items"), 2) / 2),
    )
    extended = deduplicated.spread(deduplicated.metrics["pairs"] or 0)
    extended = extended.select("*", posexplode("items").alias("position", step))
    n_later = coalesce(
        array_position("times", get("times", "position")) - 1, "position"
    )
    return extended.withColumn("later", F.slice("items", 1, n_later.cast("int")))


def _prune_projections(
    projections: DataFrame, level: Materialized, prefix_columns: list[str]
) -> DataFrame:
    """Keep only frequent extensions: two items can extend a prefix only if each does on its own."""
    extensions = level.frame.groupBy(*prefix_columns).agg(
        collect_list("next").alias("options")
    )
    extensions = level.reduced_to(extensions.where(F.size("options") > 1))
    joined = lookup_join(
        projections.where(F.size("later") > 1), extensions, prefix_columns
    )
    times = transform(
        "left",
        lambda item: element_at("times", array_position("items", item).cast("int")),
    )
    pruned = joined.withColumn("left", array_intersect("later", "options"))
    columns = ["left", when(col("times").isNotNull(), times), "copies"]
    return pruned.select(*prefix_columns, *columns).toDF(
        *prefix_columns, *_PROJECTION_COLUMNS
    )
