"""Machine learning alternatives and complements to the co-occurrence recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairwell.operators.learning.alternating import compute_rating_stats
from pairwell.operators.learning.biases import fit_biases
from pairwell.operators.learning.blend import blend_predictions
from pairwell.operators.learning.embeddings import embed_items
from pairwell.operators.learning.factors import fit_factors
from pairwell.operators.learning.implicit import recommend_by_affinity
from pairwell.operators.learning.segments import segment_users
from pairwell.operators.recommender.ratings import ratings_of, distinct_users
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql


def rating_biases(spark: SparkSession, tables: str, iterations: int = 10) -> DataFrame:
    """Fit user and item biases as offsets from the global mean rating.

    Returns ``(kind, entity_id, n_ratings, bias)`` for every ``user`` and ``item``. Regularization
    shrinks biases based on few ratings towards 0.
    """
    ratings = inputs.ratings(spark, tables)
    users, items = fit_biases(ratings, compute_rating_stats(ratings), iterations)
    biases = users.frame.select(lit("user"), "*").union(
        items.frame.select(lit("item"), "*")
    )
    return biases.toDF("kind", "entity_id", "n_ratings", "bias")


_BIAS_STEP = """
items{next} AS MATERIALIZED (
    SELECT item_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN users{last} USING (user_id) GROUP BY item_id),
users{next} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(deviation - bias) / (count(*) + 5) AS bias
    FROM centred JOIN items{next} USING (item_id) GROUP BY user_id)"""

RATING_BIASES_SQL = f"""
WITH {sql.deduplicated_ratings_cte()},
centred AS MATERIALIZED (SELECT user_id, item_id, pref - avg(pref) OVER () AS deviation FROM r),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM r),
{",".join(_BIAS_STEP.format(last=step, next=step + 1) for step in range(10))}
SELECT 'user' AS kind, user_id AS entity_id, n_ratings, bias FROM users10
UNION ALL SELECT 'item', * FROM items10
"""


def factor_predictions(
    spark: SparkSession, tables: str, rank: int = 6, iterations: int = 5
) -> DataFrame:
    """Fit latent user and item factors and use them to predict the held-out pairs.

    Shows how much accuracy the co-occurrence score trades for simplicity. Returns
    ``(user_id, item_id, cold, prediction)``.
    """
    model = fit_factors(inputs.ratings(spark, tables), rank, iterations)
    return model.predict(inputs.load_requests(spark, tables))


def implicit_top_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend the ten items that each returning user is most likely to rate next.

    Uses implicit feedback: what users choose to watch is distinct from how they rate it. Returns
    ``(user_id, place, item_id, affinity)``.
    """
    ratings = inputs.ratings(spark, tables)
    returning_users = distinct_users(
        ratings_of(ratings, distinct_users(inputs.load_test_ratings(spark, tables)))
    )
    return recommend_by_affinity(ratings, returning_users)


def blended_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the held-out pairs with a learned correction to the co-occurrence score.

    The correction accounts for the target item's quality, which the base score ignores. Returns
    ``(user_id, item_id, base_mean, prediction)``.
    """
    return blend_predictions(
        inputs.load_requests(spark, tables),
        *inputs.load_ratings_and_model(spark, tables),
    )


def user_segments(
    spark: SparkSession, tables: str, segments: int = 8, max_iterations: int = 10
) -> DataFrame:
    """Cluster users into segments by the items they rated.

    Returns ``(user_id, n_items, segment, sq_distance)``; the smaller the distance, the more typical
    a user is of their segment.
    """
    return segment_users(inputs.ratings(spark, tables), segments, max_iterations)


def item_embeddings(
    spark: SparkSession,
    tables: str,
    min_baskets: int = 5,
    dimensions: int = 16,
    iterations: int = 3,
) -> DataFrame:
    """Learn a low-dimensional embedding for each item from basket co-occurrence.

    Similar embeddings indicate related items and can serve as features for other models. Returns
    ``(item_code, freq, embedding)``.
    """
    return embed_items(
        inputs.load_baskets(spark, tables), min_baskets, dimensions, iterations
    )
