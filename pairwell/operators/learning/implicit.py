"""Implicit-feedback recommendations, based on which items users rated and not the rating values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from pairwell.operators.recommender.cooccurrence import CELL_KEY, cooccurrence
from pairwell.operators.recommender.lists import LIST_SIZE, fill_with_popular
from pairwell.operators.recommender.ratings import count_item_raters, ratings_of
from pairwell.operators.recommender.scoring import get_top_unrated_candidates
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group


def recommend_by_affinity(
    ratings: Materialized,
    users: Materialized,
    size: int = LIST_SIZE,
    popularity_damping: float = 0.2,
) -> DataFrame:
    """Return the top unrated items by ``affinity`` for each of ``users``.

    The model is the conditional probability that a rater of one item also rated another, damped
    for popular items (Deshpande and Karypis, 2004). Affinity is its sum over the user's items.
    Short lists are backfilled with popular items at affinity 0.
    """
    rater_counts = pin(count_item_raters(ratings.frame))
    other_rater_counts = rater_counts.renamed(item_id="other_id", raters="other_raters")
    cells = lookup_join(cooccurrence(ratings), rater_counts, ["item_id"])
    cells = lookup_join(cells, other_rater_counts, ["other_id"])
    damped_probability = (
        col("n") / col("raters") / F.pow("other_raters", popularity_damping)
    )
    model = pin(cells.select(*CELL_KEY, damped_probability.alias("n")))
    # A constant pref makes all scores tie, so candidates are ranked by weight alone.
    profiles = pin(ratings_of(ratings, users).withColumn("pref", lit(0.0)))
    scores = get_top_unrated_candidates(profiles, model, "user_id", size)
    scores = scores.select("user_id", "item_id", col("weight").alias("affinity"))
    top_items = pin(
        top_n_per_group(scores, ["user_id"], [desc("affinity"), "item_id"], size)
    )
    backfilled = fill_with_popular(top_items, users, ratings, size)
    return backfilled.select("user_id", "place", "item_id", "affinity").fillna(
        0.0, ["affinity"]
    )
