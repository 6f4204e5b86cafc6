"""Jobs that compute scores and top-N recommendations from the ratings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairwell.operators.recommender import lists, scoring
from pairwell.operators.recommender.cooccurrence import (
    cooccurrence,
    load_model,
    save_model,
)
from pairwell.operators.recommender.ratings import (
    USER_ITEM_KEY,
    kept_ratings,
    ratings_of,
    distinct_users,
)
from pairwell.operators.recommender.similarity import prune_to_top_neighbours
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.scale.pinning import pin
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.tables import read_table


def recommendations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score every unrated item that co-occurs with a user's rated items, and write the scores.

    The score is the mean of the user's ratings, weighted by each rated item's co-occurrence count
    with the target and rounded up to half stars. Returns
    ``(user_id, item_id, weighted_sum, weight, score)`` with no per-user limit.
    """
    scores = scoring.recommend(read_table(spark, tables, "ratings"))
    output = output or new_temp_path(spark, "recommendations")
    # Sums and weights are short, high-cardinality numbers, which Snappy compresses poorly.
    return overwrite_table(scores, output, compression="zstd")


RECOMMENDATIONS_SQL = f"""
WITH {sql.SCORES_CTE} SELECT user_id, item_id, weighted_sum, weight, score FROM scores
"""


def score_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the sums and unrounded mean for each user's candidate items, rated or not.

    Exposes the score inputs before rated items are filtered out and means are rounded, for use in
    custom rankings. Returns ``(user_id, item_id, weighted_sum, weight, mean)``.
    """
    sums = scoring.score_all(*inputs.load_ratings_and_model(spark, tables))
    return sums.select(
        *USER_ITEM_KEY, "weighted_sum", "weight", scoring.weighted_mean().alias("mean")
    )


SCORE_SUMS_SQL = f"""
WITH {sql.MODEL_CTE}
SELECT user_id, other_id AS item_id, sum(n * pref) AS weighted_sum, sum(n)::BIGINT AS weight,
    weighted_sum / weight AS mean
FROM r JOIN co USING (item_id) GROUP BY user_id, other_id
"""


def score_rounding(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the distribution of half-star scores and the uplift caused by rounding.

    Scores are rounded up, so they overstate the underlying means. Returns
    ``(score, n_scores, min_mean, max_mean, mean_uplift)``.
    """
    return scoring.summarize_rounding(
        scoring.recommend(read_table(spark, tables, "ratings"))
    )


SCORE_ROUNDING_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT score, count(*) AS n_scores, min(mean) AS min_mean, max(mean) AS max_mean,
    avg(score - mean) AS mean_uplift
FROM scores GROUP BY score
"""


def partial_products(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the contribution of each of a user's ratings to the score of a requested item.

    Requests are the held-out pairs. Returns ``(user_id, item_id, via_item_id, n, product)``; a
    request's unrounded score is ``sum(product) / sum(n)``.
    """
    contributions = scoring.get_score_contributions(
        inputs.load_requests(spark, tables),
        *inputs.load_ratings_and_model(spark, tables),
    )
    product = col("n") * col("via_pref")
    return contributions.select(
        *USER_ITEM_KEY, "via_item_id", "n", product.alias("product")
    )


PARTIAL_PRODUCTS_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.REQUESTS_CTE}
SELECT q.user_id, q.item_id, r.item_id AS via_item_id, n, n * pref AS product
FROM requests q JOIN r USING (user_id) JOIN co ON co.item_id = r.item_id AND other_id = q.item_id
"""


def top_recommendations(
    spark: SparkSession, tables: str, size: int = lists.LIST_SIZE
) -> DataFrame:
    """Return each user's top-N unrated items (ten by default).

    Half-star scores often tie, so ties are broken by higher weight, then lower item ID.
    Returns ``(user_id, place, item_id, score, weight)``.
    """
    return lists.top_lists(*inputs.load_ratings_and_model(spark, tables), size)


TOP_RECOMMENDATIONS_SQL = f"WITH {sql.TOP_LISTS_CTE} FROM lists"


def recommendation_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Explain each recommendation with the user's rating that contributed most to its score.

    Supports messages like "because you rated ...". Returns the user-item pair with ``via_item_id``,
    ``via_pref``, ``weight_share`` and ``n_contributors``.
    """
    ratings, model = inputs.load_ratings_and_model(spark, tables)
    return lists.explain_recommendations(
        pin(lists.top_lists(ratings, model)).frame, ratings, model
    )


RECOMMENDATION_REASONS_SQL = f"""
WITH {sql.TOP_LISTS_CTE}
SELECT l.user_id, l.item_id, r.item_id AS via_item_id, pref AS via_pref, n / weight AS weight_share,
    count(*) OVER entry AS n_contributors
FROM lists l JOIN r USING (user_id) JOIN co ON co.item_id = r.item_id AND other_id = l.item_id
WINDOW entry AS (PARTITION BY l.user_id, l.item_id)
QUALIFY row_number() OVER (entry ORDER BY n * pref DESC, r.item_id) = 1
"""


def train_model(rating_log: DataFrame, path: str) -> None:
    """Train the model on a rating log and save it to ``path``."""
    save_model(pin(kept_ratings(rating_log)), path)


def score_profiles(
    rating_log: DataFrame, path: str, size: int = lists.LIST_SIZE
) -> DataFrame:
    """Return the top-N items for each user in a rating log, using only the model at ``path``."""
    model = load_model(rating_log.sparkSession, path)
    return lists.top_lists(pin(kept_ratings(rating_log)), model, size)


def recommend_from_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save the model, then use it to recommend items for the held-out profiles.

    Training (``train_model``) is the expensive step and can run far less often than scoring
    (``score_profiles``). Returns the same columns as ``top_recommendations``.
    """
    output = output or new_temp_path(spark, "model")
    train_model(read_table(spark, tables, "ratings"), output)
    return score_profiles(read_table(spark, tables, "test_ratings"), output)


RECOMMEND_FROM_SAVED_MODEL_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.deduplicated_ratings_cte("t", "test_ratings")}, {sql.scores(profiles="t")}, {sql.top_lists_cte()}
FROM lists
"""


def recommend_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten items per held-out user, falling back to popular items to fill the list.

    Cold-start users have no scores but still need a full list. Returns
    ``(user_id, place, item_id, score, origin)``; ``popular`` rows have a null score.
    """
    ratings, model = inputs.load_ratings_and_model(spark, tables)
    users = distinct_users(read_table(spark, tables, "test_ratings"))
    personalized_lists = lists.top_lists(pin(ratings_of(ratings, users)), model)
    return lists.fill_with_popular(
        pin(personalized_lists.drop("weight")), users, ratings
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {sql.TOP_LISTS_CTE},
offers AS (
    FROM (FROM (SELECT DISTINCT user_id FROM test_ratings WHERE user_id IS NOT NULL), raters)
    ANTI JOIN r USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, item_id, score, place AS listed FROM lists) USING (user_id, item_id))
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY listed NULLS LAST, raters DESC, item_id)::INT
        AS place,
    item_id, score, if(listed IS NULL, 'popular', 'personal') AS origin
FROM offers QUALIFY place <= 10
"""


def recommend_by_neighbours(
    spark: SparkSession, tables: str, neighbours: int = 20
) -> DataFrame:
    """Score unrated items with a model pruned to each item's top neighbours.

    The pruned model drops weak co-occurrences and grows linearly with the catalogue. Returns
    ``(user_id, item_id, weight, score)``.
    """
    ratings = inputs.ratings(spark, tables)
    model = pin(prune_to_top_neighbours(cooccurrence(ratings), neighbours))
    return scoring.score_unrated(ratings, model).drop("weighted_sum")


RECOMMEND_BY_NEIGHBOURS_SQL = f"""
WITH {sql.MODEL_CTE},
pruned AS (
    FROM co WHERE item_id <> other_id
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_id) <= 20),
{sql.scores(model="pruned")}
SELECT user_id, item_id, weight, score FROM scores
"""


def item_audiences(spark: SparkSession, tables: str, size: int = 100) -> DataFrame:
    """Return each item's top-scoring users among those who have not rated it.

    These users are the target audience for promoting the item. Returns
    ``(item_id, place, user_id, score, weight, n_candidates)``.
    """
    return lists.top_audiences(*inputs.load_ratings_and_model(spark, tables), size)


ITEM_AUDIENCES_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, weight DESC, user_id)::INT place,
    user_id, score, weight, count(*) OVER (PARTITION BY item_id) AS n_candidates
FROM scores QUALIFY place <= 100
"""


def item_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often and at what rank each item appears in the top-N recommendations.

    Identifies items that are overexposed or never recommended. Returns
    ``(item_id, raters, n_lists, n_first, mean_place)`` for every rated item.
    """
    ratings, model = inputs.load_ratings_and_model(spark, tables)
    return lists.exposure(lists.top_lists(ratings, model), ratings.frame)


ITEM_EXPOSURE_SQL = f"""
WITH {sql.TOP_LISTS_CTE}
SELECT item_id, raters, count(place) AS n_lists, count(*) FILTER (place = 1) AS n_first,
    avg(place) AS mean_place
FROM raters LEFT JOIN lists USING (item_id) GROUP BY ALL
"""
