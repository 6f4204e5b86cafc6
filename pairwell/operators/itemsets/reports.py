"""Reports on mined patterns: top itemsets, support drift and basket coverage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from pairwell.operators.itemsets.containment import (
    count_itemsets,
    join_contained_itemsets,
)
from pairwell.operators.itemsets.mining import (
    MAX_SIZE,
    Search,
    frequent_itemsets,
    frequent_pairs,
)
from pairwell.operators.itemsets.support import Support, item_counts, filter_items
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin

# With this many top items per requested pair, one pair-counting pass is usually enough.
_TOP_ITEMS_PER_PAIR = 4


def pair_lifts(baskets: DataFrame, support: Support) -> DataFrame:
    """Return the frequent pairs with their lift: observed frequency over that expected by chance."""
    freq_product = col("low_freq").cast("double") * col("high_freq")
    items = pin(item_counts(baskets).where(support.is_met()))
    return frequent_pairs(baskets, items, support).select(
        col("low").alias("item_code"),
        col("high").alias("other_code"),
        "freq",
        col("low_freq").alias("item_freq"),
        col("high_freq").alias("other_freq"),
        (col("freq").cast("double") * col("n") / freq_product).alias("lift"),
    )


def most_frequent(
    baskets: DataFrame, top_n: int, max_size: int = MAX_SIZE
) -> DataFrame:
    """Return the ``top_n`` most frequent itemsets of two or more items, smaller first on ties.

    An itemset always ranks after its subsets. The top pairs therefore set the threshold for all
    larger itemsets, and itemsets with more than ``top_n`` subsets can be skipped.
    """
    search, pairs = _top_pairs(baskets, top_n)
    support = Support(
        at_least=pairs.metrics["lowest"] + 1 if pairs.rows == top_n else 1
    )
    size_limit = max(k for k in range(1, max_size + 1) if 2**k - k - 1 <= top_n)
    higher_levels = search.levels_above(
        pairs.where(support.is_met()), 2, support, size_limit
    )
    frequent = reduce(
        DataFrame.unionByName, (level for _, level in higher_levels), pairs.frame
    )
    order = [desc("freq"), "k", "itemset"]
    top = search.as_itemsets(frequent).orderBy(*order).limit(top_n)
    ranked = sort_array(collect_list(struct(-col("freq"), "k", "itemset", "freq")))
    indexed = top.agg(ranked.alias("ranked")).select(
        posexplode("ranked").alias("index", "entry")
    )
    return indexed.select(
        (col("index") + 1).alias("place"), "entry.itemset", "entry.k", "entry.freq"
    )


def support_drift(
    baskets: DataFrame, period: str, support: Support, max_size: int = MAX_SIZE
) -> DataFrame:
    """Track support across all non-empty periods for each itemset that is frequent in any period."""
    baskets = baskets.where(col(period).isNotNull())
    mined = frequent_itemsets(baskets, support, max_size, by=[period])
    tracked = pin(mined.select("itemset").distinct()).frame
    counts = pin(count_itemsets(baskets, tracked, by=[period])).frame
    totals = counts.where(size("itemset") == 0)
    period_totals = totals.agg(
        collect_list(struct(period, col("freq").alias("n")))
    ).scalar()
    series = tracked.withColumn("calendar", period_totals).select(
        "itemset", inline("calendar")
    )
    series = series.join(counts, ["itemset", period], "left").fillna(0, ["freq"])
    share = col("freq") / col("n")
    return series.select(
        "itemset",
        period,
        "freq",
        share.alias("support"),
        lag(share)
        .over(Window.partitionBy("itemset").orderBy(period))
        .alias("previous_support"),
        support.is_met().alias("frequent"),
    )


def sweep_support(
    baskets: DataFrame, percents: Sequence[int], max_size: int = MAX_SIZE
) -> DataFrame:
    """Count the frequent itemsets and the baskets they cover, per support threshold and size.

    A single search at the lowest threshold provides the results for all thresholds.
    """
    min_support = Support(min(percents) / 100)
    search = Search.at(baskets, min_support)
    levels = [level for _, level in search.levels(min_support, max_size)]
    percent = floor(col("freq").cast("decimal(20,0)") * 100 / col("n")).cast("int")
    itemsets = pin(
        reduce(DataFrame.unionByName, levels).select(
            sort_array("path").alias("itemset"),
            size("path").alias("k"),
            percent.alias("percent"),
        )
    )
    coverage = (
        join_contained_itemsets(search.reduced, itemsets.frame, search.items)
        .groupBy("basket", "copies", "k")
        .agg(F.max("percent").alias("percent"))
    )
    sizes = baskets.sparkSession.range(1, max_size + 1, numPartitions=1)
    sizes = sizes.select(col("id").cast("int").alias("k"), lit(100).alias("percent"))

    def to_counts(df: DataFrame, n_itemsets: int, n_covered: Column | int) -> DataFrame:
        return df.select(
            "k",
            "percent",
            lit(n_itemsets).alias("sets"),
            lit(n_covered).alias("baskets"),
        )

    counts = [
        to_counts(sizes, 0, 0),
        to_counts(itemsets.frame, 1, 0),
        to_counts(coverage, 0, col("copies")),
    ]
    return (
        reduce(DataFrame.unionByName, counts)
        .withColumn("min_percent", explode(lit(list(percents))))
        .where(col("percent") >= col("min_percent"))
        .groupBy("min_percent", "k")
        .agg(F.sum("sets").alias("n_itemsets"), F.sum("baskets").alias("n_covered"))
    )


def score_typicality(
    baskets: DataFrame, support: Support, max_size: int = MAX_SIZE
) -> DataFrame:
    """Replace ``items`` with its number of frequent itemsets and their share of total ``freq``."""
    search = Search.at(baskets, support)
    itemsets = search.itemsets(support, max_size).select("itemset", "freq")
    itemsets = pin(itemsets, total=F.sum("freq"))
    match_counts = (
        join_contained_itemsets(search.reduced, itemsets.frame, search.items)
        .groupBy("basket")
        .agg(count("*").alias("n_held"), F.sum("freq").alias("held_freq"))
    )
    scores = search.reduced.frame.join(match_counts, "basket").select(
        "items", "n_held", "held_freq"
    )
    filtered = filter_items(baskets, search.items).withColumn(
        "items", sort_array("items")
    )
    scored = lookup_join(filtered, scores, ["items"], "left")
    share = try_divide("held_freq", lit(itemsets.metrics["total"] or 0))
    return scored.fillna(0, ["n_held", "held_freq"]).select(
        *[name for name in baskets.columns if name != "items"],
        "n_held",
        share.alias("typicality")
    )


def _top_pairs(baskets: DataFrame, top_n: int) -> tuple[Search, Materialized]:
    """Return the search and its level of top pairs, with their minimum count as metric ``lowest``.

    Pairs of the most frequent items give a lower bound on the count of a top pair. Pairs are
    recounted, over all items that meet the bound, only if an excluded item could meet it too.
    """

    def find_top_pairs(items: Materialized) -> tuple[Search, Materialized]:
        search = Search(baskets, items)
        ranked = search.pair_level(Support()).orderBy(desc("freq"), sort_array("path"))
        return search, pin(ranked.limit(top_n), lowest=F.min("freq"))

    counts = item_counts(baskets)
    n_top_items = _TOP_ITEMS_PER_PAIR * top_n
    top_items = pin(
        counts.orderBy(desc("freq"), "item").limit(n_top_items), lowest=F.min("freq")
    )
    search, pairs = find_top_pairs(top_items)
    min_freq = pairs.metrics["lowest"] if pairs.rows == top_n else 1
    if top_items.rows < n_top_items or top_items.metrics["lowest"] < min_freq:
        return search, pairs
    return find_top_pairs(pin(counts.where(col("freq") >= min_freq)))
