"""All-pairs item cosine similarity, with prefix filtering to prune the most active users' pairs.

An item's *head* holds the ratings of its most active raters, as many as can contribute at most a
fraction of the threshold to any of its cosines (Bayardo et al., 2007). The remaining ratings are
enough to generate every candidate pair that can reach the threshold, and heads are joined only for
those candidates. There are no false negatives, and the cosines are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    log2,
    sqrt,
    struct,
    when,
)

from pairwell.operators.recommender.cooccurrence import CELL_KEY, co_rating_terms
from pairwell.operators.recommender.ratings import USER_ITEM_KEY
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pinning import Materialized, pin

# Longer heads mean fewer pairs to generate but more lookups to verify the candidates.
_HEAD_SHARE = 2 / 3
_ROUNDING = 1e-9
# Users are bucketed into levels by the logarithm of their rating count.
_LEVELS_PER_DOUBLING = 4
_ABOVE_ALL_LEVELS = 64 * _LEVELS_PER_DOUBLING


def similar_by_cosine(ratings: Materialized, min_cosine: float) -> DataFrame:
    """Return ``(item_id, other_id, cosine)`` for pairs at or above a positive ``min_cosine``."""
    if min_cosine <= 0:
        raise ValueError(f"min_cosine must be positive, not {min_cosine}")
    normalized = pin(_normalize_ratings(ratings))
    heads = pin(_head_bounds(normalized.frame, _HEAD_SHARE * min_cosine))
    with_heads = pin(lookup_join(normalized, heads, ["item_id"]))
    in_head = col("level") >= col("head.level")
    partial_dot = F.sum(col("own") * col("other")).alias("part")
    pairs = (
        co_rating_terms(with_heads.where(~in_head), "unit")
        .groupBy(*CELL_KEY)
        .agg(partial_dot)
    )
    pairs = lookup_join(pairs, heads, ["item_id"])
    pairs = lookup_join(
        pairs, heads.renamed(item_id="other_id", head="other_head"), ["other_id"]
    )
    # All raters missing from the partial dot product are in the head that starts at the lower level.
    lead_item = expr("if(head <= other_head, item_id, other_id)")
    is_candidate = (
        col("part") + least("head", "other_head")["bound"] >= min_cosine - _ROUNDING
    )
    candidates = pin(
        pairs.where(is_candidate).select(*CELL_KEY, "part", lead_item.alias("lead"))
    )
    head_terms = _head_products(candidates, with_heads.where(in_head), normalized)
    terms = candidates.frame.drop("lead").union(head_terms)
    cosines = terms.groupBy(*CELL_KEY).agg(
        least(F.sum("part"), lit(1.0)).alias("cosine")
    )
    return cosines.where(col("cosine") >= min_cosine - _ROUNDING)


def _normalize_ratings(ratings: Materialized) -> DataFrame:
    """L2-normalize ratings per item and add each user's activity ``level`` and ``peak`` magnitude."""
    norms = ratings.frame.groupBy("item_id").agg(
        sqrt(F.sum(F.pow("pref", 2))).alias("norm")
    )
    with_norms = lookup_join(ratings, norms.where("norm > 0"), ["item_id"])
    normalized = with_norms.select(
        *USER_ITEM_KEY, (col("pref") / col("norm")).alias("unit")
    )
    level = floor(_LEVELS_PER_DOUBLING * log2(count("*")))
    user_stats = normalized.groupBy("user_id").agg(
        level.alias("level"), F.max(F.abs("unit")).alias("peak")
    )
    return lookup_join(normalized, user_stats, ["user_id"])


def _head_bounds(normalized: DataFrame, max_bound: float) -> DataFrame:
    """Return each item head's starting ``level`` and an upper ``bound`` on its cosine contribution.

    The bound is the smaller of the head's L2 norm and its dot product with the raters' ``peak``
    values.
    """
    level_window = Window.partitionBy("item_id").orderBy(desc("level"))
    norm = sqrt(F.sum("mass").over(level_window))
    dot_product = F.sum("product").over(level_window)
    bounds = (
        normalized.groupBy("item_id", "level")
        .agg(expr("sum(unit * unit) AS mass"), expr("sum(abs(unit) * peak) AS product"))
        .withColumn("bound", least(norm, dot_product))
    )
    empty_head = struct(lit(_ABOVE_ALL_LEVELS).alias("level"), lit(0.0).alias("bound"))
    head = when(col("bound") <= max_bound, struct("level", "bound")).otherwise(
        empty_head
    )
    return bounds.groupBy("item_id").agg(F.min(head).alias("head"))


def _head_products(
    candidates: Materialized, head_ratings: Materialized, normalized: Materialized
) -> DataFrame:
    """Return the dot product term for each user in the lead item's head who rated both items."""
    lead_ratings = head_ratings.select(*USER_ITEM_KEY, "unit").renamed(
        item_id="lead", unit="lead_unit"
    )
    partner_item = expr("if(lead = item_id, other_id, item_id)")
    lookups = many_to_many_join(candidates, lead_ratings, ["lead"]).withColumn(
        "partner", partner_item
    )
    co_ratings = lookups.join(
        normalized.renamed(item_id="partner").hinted, ["user_id", "partner"]
    )
    return co_ratings.select(*CELL_KEY, col("lead_unit") * col("unit"))
