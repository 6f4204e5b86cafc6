"""Frequent itemset mining with FP-growth, as a cross-check for the search in ``mining``.

The conditional pattern bases (Han et al., 2000) of all frequent itemsets of one size form one table
of ``(suffix, prefix, copies)``: ``copies`` baskets contain the itemset ``suffix`` and can extend it
with the items of ``prefix``. Each step counts those items and builds the bases of the next size, up
to the maximum size. No base is ever collected into a single task, so the work stays distributed at
any support threshold and common items do not cause skew.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from pairwell.operators.itemsets.mining import MAX_SIZE, Search
from pairwell.operators.itemsets.support import Support
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import task_count
from pairwell.scale.pinning import Materialized, pin, step_tables


def fp_growth_itemsets(
    baskets: DataFrame, support: Support, max_size: int = MAX_SIZE
) -> DataFrame:
    """Compute the same result as ``frequent_itemsets`` using FP-growth."""
    if max_size < 1:
        raise ValueError(f"max_size must be at least 1, not {max_size}")
    search = Search.at(baskets, support)
    n = search.items.frame.agg(F.max("n")).first()[0] or 1
    frequent = reduce(
        DataFrame.union, _mine_levels(search.reduced, support.min_count(n), max_size)
    )
    path = array_append("suffix", col("item"))
    return search.as_itemsets(frequent.withColumns({"path": path, "n": lit(n)}))


def _mine_levels(
    deduped_baskets: Materialized, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """For each size, yield ``(suffix, item, freq)`` for the frequent items of each pattern base."""
    root_exprs = [
        "slice(items, 1, 0) AS suffix",
        "items AS prefix",
        "copies",
        "basket AS row_id",
    ]
    bases = deduped_baskets.reduced_to(deduped_baskets.frame.selectExpr(*root_exprs))
    with step_tables(deduped_baskets.spark) as materialize:
        for size in range(1, max_size + 1):
            n_pairs = bases.metrics["pairs"]
            base_items = (
                bases.spread(n_pairs)
                .withColumn("item", explode("prefix"))
                .drop("prefix")
            )
            counts = base_items.groupBy("suffix", "item").agg(
                F.sum("copies").alias("freq")
            )
            frequent = pin(counts.where(col("freq") >= min_count))
            yield frequent.frame
            if size == max_size or frequent.rows < 2:
                return
            next_bases = _grow_conditional_bases(
                base_items, frequent, task_count(deduped_baskets.spark, n_pairs)
            )
            bases = materialize(next_bases, pairs=expr("sum(pow(size(prefix), 2) / 2)"))
            if not bases.rows:
                return


def _grow_conditional_bases(
    base_items: DataFrame, frequent: Materialized, n_partitions: int
) -> DataFrame:
    """Build the conditional pattern bases for the next itemset size.

    Each frequent item of a prefix is appended to the suffix, and the items before it become the new
    prefix. Sorting by descending frequency makes many prefixes identical, and those are merged.
    """
    sorted_items = sort_array(collect_list(struct("freq", "item")), asc=False)
    frequent_base_items = lookup_join(
        base_items, frequent, ["suffix", "item"]
    ).repartition(n_partitions, "row_id")
    paths = frequent_base_items.groupBy("row_id", "suffix", "copies").agg(
        sorted_items["item"].alias("path")
    )
    return (
        paths.select("*", posexplode("path").alias("at", "item"))
        .where(col("at") > 0)
        .groupBy(
            array_append("suffix", col("item")).alias("suffix"),
            F.slice("path", 1, col("at")).alias("prefix"),
        )
        .agg(F.sum("copies").alias("copies"))
        .withColumn("row_id", monotonically_increasing_id())
    )
