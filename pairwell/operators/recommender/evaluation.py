"""Offline evaluation of the recommender on held-out ratings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    size,
    sqrt,
    struct,
    when,
)

from pairwell.functions.calendar import period_start
from pairwell.functions.ratings import round_to_half_star
from pairwell.operators.recommender.cooccurrence import (
    CELL_KEY,
    co_rating_terms,
    cooccurrence,
    symmetrize,
    on_diagonal,
)
from pairwell.operators.recommender.lists import top_lists
from pairwell.operators.recommender.ratings import (
    LIKE_THRESHOLD,
    USER_ITEM_KEY,
    ratings_of,
    filter_timestamped_ratings,
    distinct_users,
)
from pairwell.operators.recommender.scoring import (
    join_with_profiles,
    score_requests,
    aggregate_pair_sums,
    aggregate_request_sums,
    weighted_mean,
)
from pairwell.operators.recommender.tiles import sum_requests_in_tiles
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin


def predict_with_status(
    requests: DataFrame, ratings: Materialized, model: Materialized
) -> DataFrame:
    """Return every request with a score, or with a ``status`` explaining why it has none."""
    request_sums = requests.join(
        aggregate_request_sums(requests, ratings, model), USER_ITEM_KEY, "left"
    )
    status = (
        when(isnull("user_average"), "unknown_user")
        .when(isnull("item_average"), "unknown_item")
        .when(col("rated"), "already_rated")
        .when(isnull("weight"), "no_overlap")
        .otherwise("scored")
    )
    is_unrated = ~col("rated")
    return _with_averages(request_sums, ratings).select(
        *USER_ITEM_KEY,
        status.alias("status"),
        when(is_unrated, col("weight")).alias("weight"),
        when(is_unrated, round_to_half_star(weighted_mean())).alias("score"),
    )


def evaluate_accuracy(
    test_ratings: DataFrame, ratings: Materialized, model: Materialized
) -> DataFrame:
    """Compute coverage and error for the rounded score, unrounded mean and three mean baselines."""
    methods = ["score", "mean", "user_average", "item_average", "overall_average"]
    unseen_ratings = pin(
        test_ratings.join(ratings.frame, USER_ITEM_KEY, "left_anti")
    ).frame
    scored = unseen_ratings.join(
        score_requests(unseen_ratings, ratings, model), USER_ITEM_KEY, "left"
    )
    predictions = _with_averages(scored, ratings)
    predictions = predictions.withColumn(
        "overall_average", ratings.frame.agg(avg("pref")).scalar()
    )
    errors = predictions.select(
        *[(col(name) - col("pref")).alias(name) for name in methods]
    )

    def build_metrics(method: str) -> Column:
        n_predicted, mae, rmse = _error_metrics(col(method))
        method_col = lit(method).alias("method")
        n_cases = count("*").alias("n_cases")
        return struct(
            method_col, n_cases, n_predicted, avg(method).alias("bias"), mae, rmse
        )

    return errors.agg(array(*map(build_metrics, methods)).alias("rows")).select(
        inline("rows")
    )


def evaluate_ranking(
    test_ratings: DataFrame,
    ratings: Materialized,
    model: Materialized,
    cutoffs: Sequence[int],
) -> DataFrame:
    """Compute mean precision, recall and NDCG per cutoff, over users who liked an unseen item."""
    liked = test_ratings.where(col("pref") >= LIKE_THRESHOLD).select(*USER_ITEM_KEY)
    relevant = pin(liked.join(ratings.frame, USER_ITEM_KEY, "left_anti")).frame
    profiles = pin(ratings_of(ratings, distinct_users(relevant)))
    recommendations = top_lists(profiles, model, max(cutoffs))
    user_hits = (
        relevant.join(recommendations, USER_ITEM_KEY, "left")
        .groupBy("user_id")
        .agg(count("*").alias("relevant"), collect_list("place").alias("hit_places"))
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(n + 2) for n in range(max(cutoffs))))
    )

    def build_metrics(cutoff: int) -> Column:
        hits = F.filter("hit_places", lambda rank: rank <= cutoff)
        dcg = aggregate(hits, lit(0.0), lambda acc, rank: acc + 1 / log2(rank + 1))
        ideal_dcg = element_at(
            ideal_dcgs, least(col("relevant"), lit(cutoff)).cast("int")
        )
        return struct(
            lit(cutoff).alias("cutoff"),
            count("*").alias("n_users"),
            avg(size(hits) / cutoff).alias("mean_precision"),
            avg(size(hits) / col("relevant")).alias("mean_recall"),
            avg(dcg / ideal_dcg).alias("mean_ndcg"),
        )

    return user_hits.agg(array(*map(build_metrics, cutoffs)).alias("rows")).select(
        inline("rows")
    )


def leave_one_out_means(ratings: Materialized, cells: DataFrame) -> DataFrame:
    """Return every rating with its leave-one-out prediction as ``mean``, or null if there is none.

    Leaving a rating out decrements the co-occurrence count between its item and each of the user's
    other items. The diagonal is kept with weight 0 so that the join drops no ratings.
    """
    n = when(on_diagonal(), 0).otherwise(col("n") - 1)
    model = pin(cells.withColumn("n", n).where(on_diagonal() | (col("n") > 0)))
    sums = sum_requests_in_tiles(None, ratings, model)
    return sums.select(*USER_ITEM_KEY, "pref", weighted_mean().alias("mean"))


def leave_one_out_errors(ratings: Materialized) -> DataFrame:
    """Compute per-item error metrics for the rounded ``leave_one_out_means`` predictions."""
    return (
        leave_one_out_means(ratings, cooccurrence(ratings))
        .groupBy("item_id")
        .agg(count("*").alias("n_ratings"), *_error_metrics(_score_error()))
    )


def backtest_by_quarter(log: DataFrame) -> DataFrame:
    """Compute error metrics per quarter, predicting only from the ratings of earlier quarters.

    Instead of fitting a model per quarter, a single pass counts each co-rating in the quarter of
    its later rating. The item pairs needed to predict a rating therefore have a row in that
    rating's quarter, so an equi-join on the quarter finds their cumulative count before it.
    """
    earliest = F.min(struct("rated_at", (-col("pref")).alias("negated")))
    first_ratings = (
        filter_timestamped_ratings(log)
        .groupBy(*USER_ITEM_KEY)
        .agg(earliest.alias("first"))
    )
    ratings = pin(
        first_ratings.select(
            *USER_ITEM_KEY,
            (-col("first.negated")).alias("pref"),
            period_start("first.rated_at", "quarter").alias("quarter_start"),
        )
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*CELL_KEY).orderBy("quarter_start")
    )
    prior_pair_counts = (
        co_rating_terms(ratings, "quarter_start")
        .groupBy(*CELL_KEY, greatest("own", "other").alias("quarter_start"))
        .count()
        .select(
            *CELL_KEY, "quarter_start", (cumulative_count - col("count")).alias("n")
        )
        .where(col("n") > 0)
    )
    pairs = join_with_profiles(ratings.frame, ratings.renamed(quarter_start="rated_in"))
    prior_pairs = pairs.where(col("rated_in") < col("quarter_start"))
    sums = aggregate_pair_sums(
        prior_pairs,
        pin(symmetrize(prior_pair_counts)),
        ratings.frame.columns,
        ["quarter_start"],
    )
    predictions = sums.withColumn("mean", weighted_mean())
    errors = predictions.groupBy("quarter_start").agg(*_error_metrics(_score_error()))
    case_counts = ratings.frame.groupBy("quarter_start").agg(
        count("*").alias("n_cases")
    )
    return case_counts.join(errors, "quarter_start", "left").fillna(0, ["n_predicted"])


def _with_averages(pairs: DataFrame, ratings: Materialized) -> DataFrame:
    """Add the user's and the item's mean rating, null for a user or item without ratings."""
    for key, name in (("user_id", "user_average"), ("item_id", "item_average")):
        averages = ratings.frame.groupBy(key).agg(avg("pref").alias(name))
        pairs = lookup_join(pairs, averages, [key], "left")
    return pairs


def _score_error() -> Column:
    return round_to_half_star(col("mean")) - col("pref")


def _error_metrics(error: Column) -> list[Column]:
    """Build count, MAE and RMSE aggregates, ignoring rows without a prediction (null error)."""
    return [
        count(error).alias("n_predicted"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]
