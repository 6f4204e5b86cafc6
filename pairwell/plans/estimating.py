"""Approximate jobs for very large inputs, each documenting any loss of accuracy."""

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.itemsets import approximate
from pairwell.operators.recommender import lookalikes, sketches
from pairwell.operators.recommender.cosines import similar_by_cosine
from pairwell.plans import inputs
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.tables import read_table


def approx_frequent_itemsets(
    spark: SparkSession, tables: str, min_support: float = 0.85
) -> DataFrame:
    """Preview the frequent itemsets in the transactions without writing output.

    Uses every line regardless of input size. Returns ``(itemset, k, est_support)``.
    """
    return approximate.preview_itemsets(
        inputs.load_transactions(spark, tables), min_support
    )


def approx_heavy_pairs(
    spark: SparkSession, tables: str, min_support: float = 0.005
) -> DataFrame:
    """Find heavy-hitter item pairs without keeping a counter for every pair.

    The number of counters depends on ``min_support`` (0.5% of baskets by default), not on the
    number of items. Returns ``(item_code, other_code, est_freq)``.
    """
    return approximate.heavy_hitter_pairs(
        inputs.load_baskets(spark, tables), min_support
    )


def approx_item_cosine(
    spark: SparkSession, tables: str, min_cosine: float = 0.3
) -> DataFrame:
    """Find items with high cosine similarity without generating all pairs for heavy users.

    Their ratings are skipped during candidate generation where this causes no false negatives, then
    added back for the candidates only. Returns ``(item_id, other_id, est_cosine)``.
    """
    similarities = similar_by_cosine(inputs.ratings(spark, tables), min_cosine)
    return similarities.withColumnRenamed("cosine", "est_cosine")


def approx_item_reach(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches of each item's raters and use them to estimate its reach.

    Distinct user counts are not additive across months, but sketches can be merged. Returns
    ``(item_id, month_start, est_raters, est_raters_to_date)``.
    """
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, tables, "ratings")
    )
    stored_sketches = overwrite_table(
        monthly_sketches, output or new_temp_path(spark, "sketches")
    )
    return sketches.estimate_reach(stored_sketches)


def approx_similar_users(
    spark: SparkSession, tables: str, min_items: int = 20, min_jaccard: float = 0.8
) -> DataFrame:
    """Find active users who rated nearly the same items, such as duplicate accounts.

    Duplicate accounts are double-counted in the co-occurrence matrix. Returns
    ``(user_id, other_user_id, n_shared, jaccard)``. The values are exact; the false negative rate
    for pairs near the threshold is about 0.1%.
    """
    return lookalikes.similar_users(
        inputs.ratings(spark, tables), min_items, min_jaccard
    )
