"""Itemset lattice operations: candidate generation, closed itemsets and association rules."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    get,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from pairwell.operators.itemsets.containment import join_contained_itemsets
from pairwell.operators.itemsets.mining import MAX_SIZE, Search
from pairwell.operators.itemsets.support import Support
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pairs import deduplicate_baskets
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group


def explode_immediate_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``item``, with the ``subset`` of remaining items."""
    exploded = itemsets.withColumn("item", explode("itemset"))
    return exploded.withColumn("subset", array_remove("itemset", col("item")))


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Return ``(itemset, k, pruned)`` for unions of two frequent itemsets that differ in one item.

    A candidate is ``pruned`` unless all ``k`` of its immediate subsets are frequent. Each pair of
    frequent subsets generates it once, so it is enough to count how often it is generated.
    """
    subsets = pin(explode_immediate_subsets(frequent).select("subset", "item"))
    join_rows = (
        subsets.frame.groupBy("subset").count().agg(F.sum(F.pow("count", 2))).first()[0]
    )
    unions = many_to_many_join(
        subsets.spread(join_rows or 0), subsets.renamed(item="other"), ["subset"]
    )
    itemset = sort_array(concat("subset", array("item", "other")))
    k = size("itemset")
    return (
        unions.where(col("item") < col("other"))
        .groupBy(itemset.alias("itemset"))
        .count()
        .select(
            "itemset", k.alias("k"), (2 * col("count") < k * (k - 1)).alias("pruned")
        )
    )


def classify_candidates(
    baskets: DataFrame, support: Support, max_size: int = MAX_SIZE
) -> DataFrame:
    """Label each candidate of a level-wise search as ``pruned``, ``infrequent`` or ``frequent``."""
    search = Search.at(baskets, support)
    frequent = search.itemsets(support, max_size)
    candidates = generate_candidates(frequent.where(col("k") < max_size))
    candidates = pin(
        candidates.join(frequent.select("itemset", "freq"), "itemset", "left")
    )
    infrequent = candidates.frame.where(~col("pruned") & isnull("freq")).select(
        "itemset"
    )
    infrequent_counts = (
        join_contained_itemsets(search.reduced, infrequent, search.items)
        .groupBy("itemset")
        .agg(F.sum("copies").alias("counted"))
    )
    status = (
        when(col("pruned"), "pruned")
        .when(isnull("freq"), "infrequent")
        .otherwise("frequent")
    )
    freq = when(~col("pruned"), coalesce("freq", "counted", lit(0)))
    return candidates.frame.join(infrequent_counts, "itemset", "left").select(
        "itemset", "k", status.alias("status"), freq.alias("freq")
    )


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Return itemsets with no equally frequent superset, ``maximal`` if no superset is frequent."""
    supersets = (
        explode_immediate_subsets(frequent)
        .groupBy(col("subset").alias("itemset"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    is_maximal = isnull("superset_freq")
    return (
        frequent.join(supersets, "itemset", "left")
        .where(is_maximal | (col("superset_freq") < col("freq")))
        .select("itemset", "k", "freq", is_maximal.alias("maximal"))
    )


def derive_rules(frequent: Materialized, min_confidence: float) -> DataFrame:
    """Derive association rules ``antecedent -> consequent`` with a single-item consequent."""
    candidates = explode_immediate_subsets(frequent.frame.where(col("k") > 1))
    subsets = frequent.select("itemset", "freq").renamed(itemset="subset", freq="given")
    singletons = frequent.frame.where(col("k") == 1).select(
        get("itemset", 0), "support"
    )
    items = frequent.reduced_to(singletons.toDF("item", "item_support"))
    rules = lookup_join(candidates, subsets, ["subset"]).where(
        col("freq") >= col("given") * Decimal(str(min_confidence))
    )
    confidence = col("freq") / col("given")
    return lookup_join(rules, items, ["item"]).select(
        col("subset").alias("antecedent"),
        col("item").alias("consequent"),
        "freq",
        "support",
        confidence.alias("confidence"),
        (confidence / col("item_support")).alias("lift"),
    )


def suggest_items(
    baskets: DataFrame, rules: DataFrame, items: Materialized, top_n: int
) -> DataFrame:
    """Recommend up to ``top_n`` new items per ``tid``, ranked by the confidence of matching rules.

    Rows with the same ``tid`` are combined into one basket and filtered to ``items``, the frequent
    items the rules were built from. This bounds the basket size however often an id is reused.
    Identical baskets are matched against the rules only once.
    """
    exploded = baskets.dropna(subset="tid").select(
        "tid", explode_outer("items").alias("item")
    )
    tid_baskets = pin(
        lookup_join(exploded, items, ["item"], "left_semi")
        .groupBy("tid")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    rule_itemsets = rules.select(
        col("antecedent").alias("itemset"), "consequent", "confidence"
    )
    is_new_item = ~array_contains("items", col("consequent"))
    recommendations = (
        join_contained_itemsets(
            deduplicate_baskets(tid_baskets.frame),
            rule_itemsets,
            items,
            only_if=is_new_item,
        )
        .groupBy("items", col("consequent").alias("item_code"))
        .agg(F.max("confidence").alias("confidence"))
    )
    top_items = top_n_per_group(
        recommendations, ["items"], [desc("confidence"), "item_code"], top_n
    )
    return many_to_many_join(tid_baskets, top_items, ["items"]).select(
        "tid", "place", "item_code", "confidence"
    )
