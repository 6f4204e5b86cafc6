"""Set containment joins between baskets and a given list of itemsets.

To avoid a cross join, each itemset uses its rarest item, the *anchor*, as an equi-join key and is
compared only with baskets that contain that item. Baskets are deduplicated before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    call_function,
    coalesce,
    explode,
    expr,
    least,
    lit,
    size,
    struct,
    try_divide,
)

from pairwell.functions.itemsets import contains_all, to_itemset
from pairwell.operators.itemsets.support import filter_items
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pairs import deduplicate_baskets
from pairwell.scale.pinning import Materialized, pin

_MASK_BITS = 64


def join_contained_itemsets(
    baskets: Materialized,
    itemsets: DataFrame,
    vocabulary: Materialized,
    only_if: Column | None = None,
) -> DataFrame:
    """Join each of the deduplicated ``baskets`` with the distinct non-empty itemsets it contains.

    ``vocabulary`` gives the ``freq`` of every ``item`` in the baskets. ``only_if`` is an additional
    predicate on basket and itemset, evaluated before the containment check.
    """
    columns = [*baskets.frame.columns, *itemsets.columns]
    is_contained = contains_all("items", "itemset")
    basket_mask = lit(None)
    if 0 < vocabulary.rows <= _MASK_BITS and vocabulary.fits_broadcast:
        # Dense data has few items and very many matches, so check containment with a 64-bit mask.
        items = [row.item for row in vocabulary.frame.select("item").collect()]
        basket_mask = _item_bitmask("items", items)
        is_contained = expr("basket_mask & set_mask = set_mask")
        itemsets = itemsets.withColumn("set_mask", _item_bitmask("itemset", items))
    estimated_matches = F.sum(least("anchor_freq", lit(baskets.rows)))
    anchored = pin(_with_anchors(itemsets, vocabulary), matches=estimated_matches)
    repartitioned = baskets.spread(anchored.metrics["matches"] or 0)
    basket_items = repartitioned.withColumn("basket_mask", basket_mask).withColumn(
        "anchor", explode("items")
    )
    return (
        many_to_many_join(basket_items, anchored, ["anchor"])
        .where(is_contained if only_if is None else only_if & is_contained)
        .select(*columns)
    )


def count_itemsets(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, itemset, freq)`` for the itemsets that occur in each group, in one scan.

    The empty itemset is always included; its ``freq`` is the number of baskets in the group.
    """
    distinct_items = pin(itemsets.select(explode("itemset").alias("item")).distinct())
    deduped = deduplicate_baskets(
        filter_items(baskets.select(*by, "items"), distinct_items), by
    )
    freq = F.sum("copies").alias("freq")
    basket_items = deduped.frame.select(explode("items").alias("item"), "copies")
    matches = join_contained_itemsets(
        deduped, itemsets.select("itemset"), pin(basket_items.groupBy("item").agg(freq))
    )
    with_empty_itemset = matches.unionByName(
        deduped.frame.withColumn("itemset", array())
    )
    return with_empty_itemset.groupBy(*by, "itemset").agg(freq)


def to_watch_list(watch_requests: DataFrame) -> DataFrame:
    """Convert ``(watch_id, item_codes)`` requests to ``(watch_id, itemset)``."""
    return watch_requests.select("watch_id", to_itemset("item_codes").alias("itemset"))


def watched_support(baskets: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the size, count and support of every itemset from ``to_watch_list``, however rare."""
    counts = pin(count_itemsets(baskets, watch_list), n=F.max("freq"))
    freq = coalesce("freq", lit(0))
    return lookup_join(watch_list, counts, ["itemset"], "left").select(
        "watch_id",
        size("itemset").alias("k"),
        freq.alias("freq"),
        try_divide(freq, lit(counts.metrics["n"] or 0)).alias("support"),
    )


def _with_anchors(itemsets: DataFrame, vocabulary: Materialized) -> DataFrame:
    """Anchor each itemset at its rarest item. Unknown items rank rarest and match no basket."""
    exploded = itemsets.withColumn("anchor", explode("itemset"))
    counts = vocabulary.select("item", "freq").renamed(
        item="anchor", freq="anchor_freq"
    )
    return (
        lookup_join(exploded, counts, ["anchor"], "left")
        .fillna(0, ["anchor_freq"])
        .groupBy(*itemsets.columns)
        .agg(F.min(struct("anchor_freq", "anchor")).alias("rarest"))
        .select(*itemsets.columns, "rarest.*")
    )


def _item_bitmask(items_col: str, vocabulary: list) -> Column:
    """Build a bitmask with one bit set for each vocabulary item present in ``items_col``."""

    def set_bit(mask: Column, item: Column) -> Column:
        position = array_position(lit(vocabulary), item).cast("int")
        bit = call_function("shiftleft", (position > 0).cast("bigint"), position - 1)
        return mask.bitwiseOR(bit)

    return aggregate(items_col, lit(0).cast("bigint"), set_bit)
