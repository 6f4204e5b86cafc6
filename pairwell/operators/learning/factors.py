"""Matrix factorization by alternating least squares (ALS), on top of user and item biases.

MLlib's ALS requires 32-bit ids and sends all ratings of an item to one task. Here each half step
is a join and an aggregation, which supports 64-bit ids and spreads popular items over many tasks.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from pairwell.functions.vectors import vector_elements, dot, hashed_vector
from pairwell.operators.learning.alternating import (
    alternating_lookups,
    compute_rating_stats,
)
from pairwell.operators.learning.biases import fit_biases
from pairwell.operators.learning.least_squares import ridge_fit
from pairwell.operators.recommender.ratings import USER_ITEM_KEY
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin


class FactorModel(NamedTuple):
    """A fitted model: the global mean, plus a ``bias`` and a factor ``vector`` per user and item."""

    mean: float
    rank: int
    users: Materialized
    items: Materialized

    def predict(self, requests: DataFrame) -> DataFrame:
        """Predict ratings for distinct user-item pairs.

        Pairs with an unknown user or item are flagged ``cold`` and fall back to the global mean.
        """
        users = self.users.renamed(bias="user_bias", vector="user_vector")
        items = self.items.renamed(bias="item_bias", vector="item_vector")
        joined = lookup_join(requests, users, ["user_id"], "left")
        joined = lookup_join(joined, items, ["item_id"], "left")
        interaction = dot("user_vector", "item_vector", self.rank)
        offset = col("user_bias") + col("item_bias") + interaction
        return joined.select(
            *USER_ITEM_KEY,
            offset.isNull().alias("cold"),
            (self.mean + coalesce(offset, lit(0.0))).alias("prediction"),
        )


def fit_factors(
    ratings: Materialized,
    rank: int = 6,
    iterations: int = 5,
    regularization: float = 0.12,
) -> FactorModel:
    """Fit the biases, then fit latent factors to the residuals."""
    stats = compute_rating_stats(ratings)
    user_biases, item_biases = fit_biases(ratings, stats, iterations=1)
    residuals = ratings.frame.withColumn("residual", col("pref") - stats.mean)
    for biases, key in ((user_biases, "user_id"), (item_biases, "item_id")):
        residuals = lookup_join(residuals, biases, [key])
        residuals = residuals.select(
            *USER_ITEM_KEY, (col("residual") - col("bias")).alias("residual")
        )

    penalty = regularization * count("*")
    vector = ridge_fit(vector_elements("vector", rank), col("residual"), penalty).alias(
        "vector"
    )
    items = item_biases.frame.select(
        "item_id", hashed_vector("item_id", rank).alias("vector")
    )
    lookups = alternating_lookups(pin(residuals), stats, rank + 2, iterations)
    with lookups as (join_users, join_items):
        for _ in range(iterations):
            users = join_items(items).groupBy("user_id").agg(vector)
            items = pin(join_users(users).groupBy("item_id").agg(vector)).frame
        users = join_items(items).groupBy("user_id").agg(vector)
        return FactorModel(
            stats.mean,
            rank,
            pin(user_biases.frame.drop("n_ratings").join(users, "user_id")),
            pin(item_biases.frame.drop("n_ratings").join(items, "item_id")),
        )
