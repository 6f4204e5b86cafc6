"""Score items as the mean of a user's ratings, weighted by co-occurrence with the target item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from pairwell.functions.ratings import TIE_TOLERANCE, round_to_half_star
from pairwell.operators.recommender.cooccurrence import (
    CELL_KEY,
    co_rating_terms,
    cooccurrence_with_repeats,
    fit_model,
    symmetrize,
    on_diagonal,
)
from pairwell.operators.recommender.ratings import (
    USER_ITEM_KEY,
    deduplicate,
    kept_ratings,
)
from pairwell.operators.recommender.tile_sums import TopKSpec
from pairwell.operators.recommender.tiles import sum_requests_in_tiles, sum_in_tiles
from pairwell.scale.joins import many_to_many_join, tiered_lookup_join
from pairwell.scale.limits import task_count
from pairwell.scale.pinning import Materialized, pin

# Join key for a model cell: the rated item and the requested item.
_LINK_KEY = ["via_item_id", "item_id"]
# Estimated ratings joined per request, used to choose the partition count.
_RATINGS_PER_REQUEST = 4
# Weights are 64-bit counts, so they stay far below this.
_MASK_WEIGHT = 1e40


def recommend(log: DataFrame, count_repeats: bool = False) -> DataFrame:
    """Fit a model on ``(user_id, item_id, pref)`` rows and return the ``score_unrated`` output.

    Duplicate ratings keep the highest ``pref``. With ``count_repeats``, every duplicate row counts
    in the co-occurrence matrix; otherwise each user counts once.
    """
    if not count_repeats:
        ratings = pin(kept_ratings(log))
        return score_unrated(ratings, fit_model(ratings))
    ratings = pin(deduplicate(log).drop("min_pref"))
    cells = cooccurrence_with_repeats(ratings).select(
        *CELL_KEY, col("n_with_repeats").alias("n")
    )
    return score_unrated(ratings, pin(cells))


def weighted_mean() -> Column:
    """Return the unrounded score ``weighted_sum / weight``, or null if the weight is 0 or null."""
    return try_divide("weighted_sum", "weight")


def score_all(profiles: Materialized, model: Materialized) -> DataFrame:
    """Return ``(user_id, item_id, weighted_sum, weight, score)`` for all co-occurring items."""
    return sum_in_tiles(profiles, model).select(
        *USER_ITEM_KEY,
        "weighted_sum",
        col("weight").cast("bigint"),
        round_to_half_star(weighted_mean()).alias("score"),
    )


def score_unrated(profiles: Materialized, model: Materialized) -> DataFrame:
    """Return the ``score_all`` rows for items that the user has not rated."""
    return score_all(profiles, _mask_rated_items(model))


def summarize_rounding(scores: DataFrame) -> DataFrame:
    """Compute the row count, range of unrounded means and mean rounding error for each score."""
    mean = weighted_mean()
    return scores.groupBy("score").agg(
        count("*").alias("n_scores"),
        F.min(mean).alias("min_mean"),
        F.max(mean).alias("max_mean"),
        avg(col("score") - mean).alias("mean_uplift"),
    )


def get_top_unrated_candidates(
    profiles: Materialized, model: Materialized, group_col: str, top_n: int
) -> DataFrame:
    """Return a small subset of ``score_unrated`` containing the ``top_n`` rows per ``group_col``.

    Rows are ranked by score, then ``weight`` (a double here), then smallest id.
    Summing ``candidates`` by ``group_col`` gives the row count before pruning.
    """
    (candidate_col,) = set(USER_ITEM_KEY) - {group_col}
    top_k_spec = TopKSpec(group_col, top_n, TIE_TOLERANCE, then_by=candidate_col)
    sums = sum_in_tiles(profiles, _mask_rated_items(model), top_k_spec)
    return sums.withColumn("score", round_to_half_star(weighted_mean()))


def join_with_profiles(requests: DataFrame, profiles: Materialized) -> DataFrame:
    """Join each request to its user's ratings, exposed as ``via_item_id`` and ``via_pref``."""
    n_partitions = task_count(profiles.spark, _RATINGS_PER_REQUEST * profiles.rows)
    rated_items = profiles.renamed(item_id="via_item_id", pref="via_pref")
    # A broadcast join preserves this partitioning, so aggregating by request needs no shuffle.
    prepared_requests = (
        requests.repartition(n_partitions, "item_id", "user_id")
        if rated_items.fits_broadcast
        else requests
    )
    return many_to_many_join(prepared_requests, rated_items, ["user_id"])


def get_score_contributions(
    requests: DataFrame, profiles: Materialized, model: Materialized
) -> DataFrame:
    """Return one row per ``(user_id, item_id)`` request and co-occurring rated item."""
    pairs = join_with_profiles(requests, profiles)
    return tiered_lookup_join(pairs, _to_item_links(model), _LINK_KEY, demand="n")


def aggregate_pair_sums(
    pairs: DataFrame,
    model: Materialized,
    request_cols: Sequence[str],
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``join_with_profiles`` rows into ``(*request_cols, weighted_sum, weight, rated)``.

    With a large model, contributions from hot keys are pre-aggregated before any shuffle.
    """
    weighted_pref = col("n") * col("via_pref")
    # A rated item matches itself on the diagonal, which flags it as rated without an extra join.
    is_self_pair = col("item_id").eqNullSafe(col("via_item_id"))

    def pre_aggregate(df: DataFrame) -> DataFrame:
        keep_detail = isnull("n") | is_self_pair
        via_cols = [
            when(keep_detail, col(name)).alias(name)
            for name in ("via_item_id", "via_pref")
        ]
        sums = F.sum("n").alias("n"), F.sum(weighted_pref).alias("summed")
        return df.groupBy(*request_cols, *via_cols).agg(*sums)

    unaggregated = pairs.withColumn("summed", lit(None).cast("double"))
    contributions = tiered_lookup_join(
        unaggregated,
        _to_item_links(model),
        [*_LINK_KEY, *extra_join_keys],
        "n",
        pre_aggregate,
    )
    return contributions.groupBy(*request_cols).agg(
        F.sum(coalesce("summed", weighted_pref)).alias("weighted_sum"),
        F.sum("n").alias("weight"),
        bool_or(is_self_pair).alias("rated"),
    )


def aggregate_request_sums(
    requests: DataFrame, profiles: Materialized, model: Materialized
) -> DataFrame:
    """Return ``(user_id, item_id, weighted_sum, weight, rated)`` for distinct, scorable requests.

    A small model is broadcast. With a large model, the sums are computed in tiles.
    """
    if model.fits_broadcast:
        return aggregate_pair_sums(
            join_with_profiles(requests.select(*USER_ITEM_KEY), profiles),
            model,
            USER_ITEM_KEY,
        )
    sums = sum_requests_in_tiles(requests.select(*USER_ITEM_KEY), profiles, model)
    return sums.select(
        *USER_ITEM_KEY, "weighted_sum", "weight", isnotnull("pref").alias("rated")
    )


def score_requests(
    requests: DataFrame, profiles: Materialized, model: Materialized
) -> DataFrame:
    """Return ``(user_id, item_id, weight, mean, score)`` for unrated, scorable requests."""
    unrated = aggregate_request_sums(requests, profiles, model).where(~col("rated"))
    mean = weighted_mean()
    return unrated.select(
        *USER_ITEM_KEY,
        "weight",
        mean.alias("mean"),
        round_to_half_star(mean).alias("score"),
    )


def predict_slope_one(requests: DataFrame, ratings: Materialized) -> DataFrame:
    """Predict with weighted Slope One, offsetting each rating by the item pair's mean deviation."""
    pair_deviations = (
        co_rating_terms(ratings, "pref", diagonal=True)
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("n"), F.sum(col("other") - col("own")).alias("gain"))
    )
    sign = when(col("item_id") < col("other_id"), 1).otherwise(-1)
    model = pin(symmetrize(pair_deviations).withColumn("gain", sign * col("gain")))
    adjusted_sum = F.sum(col("n") * col("via_pref") + col("gain"))
    return (
        get_score_contributions(requests, ratings, model)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.sum("n").alias("weight"),
            (adjusted_sum / F.sum("n")).alias("prediction"),
            bool_or(col("item_id") == col("via_item_id")).alias("rated"),
        )
        .where(~col("rated"))
        .drop("rated")
    )


def _to_item_links(model: Materialized) -> Materialized:
    return model.renamed(item_id="via_item_id", other_id="item_id")


def _mask_rated_items(model: Materialized) -> Materialized:
    """Give the diagonal a large negative weight so that rated items are excluded from scoring."""
    n = when(on_diagonal(), -_MASK_WEIGHT).otherwise(col("n"))
    return model.reduced_to(model.frame.withColumn("n", n))
