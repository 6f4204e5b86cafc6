"""Linear correction of the co-occurrence score using user and item statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from pairwell.operators.learning.alternating import compute_rating_stats
from pairwell.operators.learning.biases import SHRINKAGE, fit_biases
from pairwell.operators.learning.least_squares import ridge_fit
from pairwell.operators.recommender.evaluation import leave_one_out_means
from pairwell.operators.recommender.ratings import USER_ITEM_KEY
from pairwell.operators.recommender.scoring import score_requests
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized

_RIDGE_PENALTY = 1.0


def blend_predictions(
    requests: DataFrame, ratings: Materialized, model: Materialized
) -> DataFrame:
    """Return ``base_mean`` and a corrected ``prediction`` for each request the recommender scores.

    The correction is trained on leave-one-out features: each rating is excluded from its own
    features, so the training examples match what is available at prediction time.
    """
    stats = compute_rating_stats(ratings)
    users, items = fit_biases(ratings, stats, iterations=1)
    users = users.renamed(n_ratings="user_ratings", bias="user_bias")
    items = items.renamed(n_ratings="item_ratings", bias="item_bias")

    def with_statistics(pairs: DataFrame) -> DataFrame:
        return lookup_join(lookup_join(pairs, users, ["user_id"]), items, ["item_id"])

    mean = col("mean")
    examples = with_statistics(
        leave_one_out_means(ratings, model.frame).where(mean.isNotNull())
    )
    ridge_agg = ridge_fit(
        _build_features(stats.mean, leave_out=True),
        col("pref") - mean,
        lit(_RIDGE_PENALTY),
    )
    fitted = examples.groupBy(lit(True)).agg(ridge_agg.alias("weights")).first()
    weights = fitted.weights if fitted else []
    correction = sum(
        w * x for w, x in zip(weights, _build_features(stats.mean, leave_out=False))
    )
    return with_statistics(score_requests(requests, ratings, model)).select(
        *USER_ITEM_KEY, mean.alias("base_mean"), (mean + correction).alias("prediction")
    )


def _build_features(global_mean: float, leave_out: bool) -> list[Column]:
    """Build the regression features; ``leave_out`` excludes the row's own ``pref`` from them."""
    item_count = col("item_ratings")
    user_count = col("user_ratings")
    item_total = col("item_bias") * (item_count + SHRINKAGE)
    user_total = col("user_bias") * (user_count + SHRINKAGE)
    if leave_out:
        residual = col("pref") - global_mean
        item_count = item_count - 1
        item_total = item_total - residual
        user_count = user_count - 1
        user_total = user_total - (residual - col("item_bias"))
    centered_score = col("mean") - global_mean
    return [
        lit(1.0),
        centered_score,
        centered_score * user_count / (user_count + SHRINKAGE),
        item_total / (item_count + SHRINKAGE),
        user_total / (user_count + SHRINKAGE),
        user_total / (user_count + 1),
    ]
