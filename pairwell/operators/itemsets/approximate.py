"""Previews of frequent patterns. No sampling is used, so the estimates are exact.

Sampling would save little: the miner scans its input only twice, and then works on the distinct
combinations of frequent items, whose number hardly grows with the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col

from pairwell.operators.itemsets.mining import MAX_SIZE, Search, frequent_itemsets
from pairwell.operators.itemsets.support import Support


def preview_itemsets(
    baskets: DataFrame, min_support: float, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return ``(itemset, k, est_support)`` for the frequent itemsets, without storing anything."""
    itemsets = frequent_itemsets(baskets, Support(min_support), max_size)
    return itemsets.select("itemset", "k", col("support").alias("est_support"))


def heavy_hitter_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return ``(item_code, other_code, est_freq)`` for the frequent pairs.

    Only pairs of two frequent items are counted, and the number of frequent items is bounded by
    the mean basket size divided by ``min_support``.
    """
    support = Support(min_support)
    return (
        Search.at(baskets, support)
        .pair_level(support)
        .select(array_min("path"), array_max("path"), "freq")
        .toDF("item_code", "other_code", "est_freq")
    )
