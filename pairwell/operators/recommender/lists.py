"""Top-N lists per user and per item, with popularity fallback, explanations and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from pairwell.operators.recommender.ratings import (
    USER_ITEM_KEY,
    count_item_raters,
    ratings_of,
)
from pairwell.operators.recommender.scoring import get_top_unrated_candidates
from pairwell.operators.recommender.tiles import sum_requests_in_tiles
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group, with_running_total

LIST_SIZE = 10


def top_lists(
    profiles: Materialized, model: Materialized, top_n: int = LIST_SIZE
) -> DataFrame:
    """Return each user's top unrated items, ranked by score, then weight, then smallest id."""
    return _rank_top_n(
        get_top_unrated_candidates(profiles, model, "user_id", top_n),
        "user_id",
        "item_id",
        top_n,
    )


def top_audiences(ratings: Materialized, model: Materialized, top_n: int) -> DataFrame:
    """Return each item's top-scoring users, along with its total candidate count."""
    candidates = pin(get_top_unrated_candidates(ratings, model, "item_id", top_n)).frame
    counts = candidates.groupBy("item_id").agg(
        F.sum("candidates").alias("n_candidates")
    )
    return _rank_top_n(candidates, "item_id", "user_id", top_n).join(counts, "item_id")


def explain_recommendations(
    recommendations: DataFrame, profiles: Materialized, model: Materialized
) -> DataFrame:
    """Return the rated item that contributed most to each recommendation's score."""
    return sum_requests_in_tiles(
        recommendations.select(*USER_ITEM_KEY), profiles, model
    ).select(
        *USER_ITEM_KEY,
        "via_item_id",
        "via_pref",
        (col("via_n") / col("weight")).alias("weight_share"),
        "n_contributors",
    )


def exposure(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute how often each rated item is recommended and ranked first, and its mean rank."""
    item_exposure = recommendations.groupBy("item_id").agg(
        count("*").alias("n_lists"),
        count_if(col("place") == 1).alias("n_first"),
        avg("place").alias("mean_place"),
    )
    return (
        count_item_raters(ratings)
        .join(item_exposure, "item_id", "left")
        .fillna(0, ["n_lists", "n_first"])
    )


def fill_with_popular(
    recommendations: Materialized,
    users: Materialized,
    ratings: Materialized,
    top_n: int = LIST_SIZE,
) -> DataFrame:
    """Pad the lists of ``users`` with the most rated items they have not rated or been recommended.

    ``origin`` is ``personal`` for existing rows and ``popular`` for padding, which has no scores.
    """
    list_lengths = recommendations.frame.groupBy("user_id").agg(
        F.max("place").alias("listed")
    )
    users_to_fill = users.frame.join(list_lengths, "user_id", "left").fillna(
        0, ["listed"]
    )
    users_to_fill = pin(users_to_fill.where(col("listed") < top_n))
    rated = ratings_of(ratings, users_to_fill).select(*USER_ITEM_KEY)
    # The top (rating count + top_n) items are enough to fill a list after excluding rated items.
    max_rank = coalesce("count", lit(0)) + top_n
    candidate_ranks = users_to_fill.frame.join(
        rated.groupBy("user_id").count(), "user_id", "left"
    ).select("user_id", "listed", explode(sequence(lit(1), max_rank)).alias("rank"))
    order_by = [desc("raters"), "item_id"]
    popularity_ranks = with_running_total(
        count_item_raters(ratings.frame), order_by, lit(1), "rank"
    )
    candidates = lookup_join(
        candidate_ranks, popularity_ranks.select("rank", "item_id"), ["rank"]
    )
    unseen = candidates.join(
        rated.unionByName(recommendations.frame.select(*USER_ITEM_KEY)),
        USER_ITEM_KEY,
        "left_anti",
    )
    popular = (
        top_n_per_group(unseen, ["user_id"], ["rank"], top_n)
        .select("user_id", (col("listed") + col("place")).alias("place"), "item_id")
        .where(col("place") <= top_n)
        .withColumn("origin", lit("popular"))
    )
    personalized = recommendations.frame.withColumn("origin", lit("personal"))
    return personalized.unionByName(popular, allowMissingColumns=True)


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ranks at which each user's old and new lists differ; a missing side is null."""

    def nest_entry(recommendations: DataFrame, name: str) -> DataFrame:
        return recommendations.select(
            "user_id", "place", struct("item_id", "score").alias(name)
        )

    joined = nest_entry(old, "old").join(
        nest_entry(new, "new"), ["user_id", "place"], "full"
    )
    return joined.where(~col("old").eqNullSafe(col("new"))).select(
        "user_id",
        "place",
        *[
            col(name)[field].alias(f"{name}_{field}")
            for name in ("old", "new")
            for field in ("item_id", "score")
        ],
    )


def _rank_top_n(
    scores: DataFrame, group_col: str, candidate_col: str, top_n: int
) -> DataFrame:
    ranked = top_n_per_group(
        scores, [group_col], [desc("score"), desc("weight"), candidate_col], top_n
    )
    return ranked.select(
        group_col, "place", candidate_col, "score", col("weight").cast("bigint")
    )
