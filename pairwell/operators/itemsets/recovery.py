"""Leave-one-out evaluation: how often a recommender recovers an item held out from a basket.

Each item of a basket is one test case. Both functions take the output of ``deduplicate_baskets``
and return ``(served, hits)`` rows. These sum to the number of cases with any recommendation and
the number in which the held-out item was recommended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from pairwell.operators.itemsets.containment import join_contained_itemsets
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group, with_running_total


def recover_by_rules(
    baskets: Materialized, rules: DataFrame, items: Materialized, top_n: int
) -> DataFrame:
    """Evaluate recommendations from the highest-confidence rules over the frequent ``items``.

    Each basket is joined to the rules once; holding out an item only removes the rules whose
    antecedent contains it.
    """
    rule_itemsets = rules.select(
        col("antecedent").alias("itemset"), "consequent", "confidence"
    )
    is_in_basket = array_contains("items", col("consequent"))
    non_antecedent_items = array_except("items", "itemset")
    held_out = when(is_in_basket, array("consequent")).otherwise(non_antecedent_items)
    case_keys = ["basket", "copies", "hidden"]
    recommendations = (
        join_contained_itemsets(baskets, rule_itemsets, items)
        .withColumn("hidden", explode(held_out))
        .groupBy(*case_keys, "consequent")
        .agg(F.max("confidence").alias("confidence"))
    )
    return top_n_per_group(
        recommendations, case_keys, [desc("confidence"), "consequent"], top_n
    ).select(
        when(col("place") == 1, col("copies")).alias("served"),
        when(col("consequent") == col("hidden"), col("copies")).alias("hits"),
    )


def recover_by_popularity(
    baskets: Materialized, counts: DataFrame, top_n: int
) -> DataFrame:
    """Evaluate recommending the top items of ``item_counts`` not in the rest of the basket.

    No recommendation list is built: a held-out item's position is its overall rank minus the number
    of higher-ranked items in the basket.
    """
    ranked = with_running_total(counts, [desc("freq"), "item"], lit(1), "rank")
    item_ranks = pin(ranked.select("item", "rank"))
    basket_columns = ["basket", "copies", size("items").alias("cases")]
    exploded = baskets.frame.select(*basket_columns, explode("items").alias("item"))
    basket_ranks = (
        lookup_join(exploded, item_ranks, ["item"], "left")
        .groupBy("basket", "copies", "cases")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    served = when(size("ranks") < item_ranks.rows, col("cases")).otherwise(
        size("ranks")
    )
    hits = size(F.filter("ranks", lambda rank, index: rank - index <= top_n))
    return basket_ranks.select(served * col("copies"), hits * col("copies")).toDF(
        "served", "hits"
    )
