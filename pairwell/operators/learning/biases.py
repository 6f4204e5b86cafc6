"""User and item biases: offsets from the global mean rating, each adjusted for the other."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pairwell.operators.learning.alternating import RatingStats, alternating_lookups
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin

# Shrinks each bias towards 0, equivalent to adding this many ratings with a zero residual.
SHRINKAGE = 5

_ITERATIONS_PER_CHECKPOINT = 3


def fit_biases(
    ratings: Materialized, stats: RatingStats, iterations: int
) -> tuple[Materialized, Materialized]:
    """Fit biases and return ``(user_id, n_ratings, bias)`` and ``(item_id, n_ratings, bias)``.

    Biases start at 0. Each iteration updates the item biases with the user biases fixed, then
    updates the user biases.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    n = count("*")
    bias = F.sum(col("pref") - stats.mean - col("bias")) / (n + SHRINKAGE)
    bias_aggs = [n.alias("n_ratings"), bias.alias("bias")]
    items = pin(
        ratings.frame.withColumn("bias", lit(0.0)).groupBy("item_id").agg(*bias_aggs)
    )
    if iterations > 1:
        lookups = alternating_lookups(
            ratings, stats, words=2, iterations=iterations - 1
        )
        with lookups as (join_users, join_items):
            current_items = items.frame
            for iteration in range(2, iterations + 1):
                users = join_items(current_items).groupBy("user_id").agg(*bias_aggs)
                current_items = join_users(users).groupBy("item_id").agg(*bias_aggs)
                if (iterations - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
                    items = pin(current_items)
                    current_items = items.frame
    return (
        pin(
            lookup_join(ratings, items, ["item_id"]).groupBy("user_id").agg(*bias_aggs)
        ),
        items,
    )
