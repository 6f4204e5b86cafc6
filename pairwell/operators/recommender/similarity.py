"""Item-item similarity measures based on common raters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    greatest,
    least,
    lit,
    log,
    regr_r2,
    signum,
    sqrt,
    when,
)

from pairwell.operators.recommender.cooccurrence import (
    CELL_KEY,
    co_rating_terms,
    symmetrize,
    pair_counts,
)
from pairwell.operators.recommender.ratings import count_item_raters
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin
from pairwell.scale.ranking import top_n_per_group


def prune_to_top_neighbours(cells: DataFrame, top_n: int) -> DataFrame:
    """Keep each item's ``top_n`` neighbours by count, plus the diagonal required for scoring."""
    order_by = [col("item_id") != col("other_id"), desc("n"), "other_id"]
    return top_n_per_group(cells, ["item_id"], order_by, top_n + 1).drop("place")


def find_most_similar_items(ratings: Materialized, top_n: int) -> DataFrame:
    """Return each item's nearest neighbours by the Jaccard similarity of their sets of raters."""
    union_size = col("raters") + col("other_raters") - col("n")
    similarities = _cooccurrence_with_rater_counts(ratings).select(
        *CELL_KEY, "n", (col("n") / union_size).alias("jaccard")
    )
    ranked = top_n_per_group(
        symmetrize(similarities), ["item_id"], [desc("jaccard"), "other_id"], top_n
    )
    return ranked.select("item_id", "place", "other_id", "n", "jaccard")


def find_significant_pairs(ratings: Materialized, min_llr: float) -> DataFrame:
    """Find item pairs that co-occur more often than chance, using the log-likelihood ratio test."""
    n_users = lit(ratings.frame.select("user_id").distinct().count())
    n_both = col("n")
    n_item = col("raters")
    n_other = col("other_raters")

    def compute_llr_term(
        observed: Column, row_total: Column, column_total: Column
    ) -> Column:
        expected = row_total.cast("double") * column_total / n_users
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    llr = 2 * (
        compute_llr_term(n_both, n_item, n_other)
        + compute_llr_term(n_item - n_both, n_item, n_users - n_other)
        + compute_llr_term(n_other - n_both, n_users - n_item, n_other)
        + compute_llr_term(
            n_users - n_item - n_other + n_both, n_users - n_item, n_users - n_other
        )
    )
    is_above_chance = (
        n_both.cast("decimal(18,0)") * n_users > n_item.cast("decimal(18,0)") * n_other
    )
    pairs = (
        _cooccurrence_with_rater_counts(ratings)
        .where(is_above_chance)
        .select(*CELL_KEY, "n", llr.alias("llr"))
    )
    return pairs.where(col("llr") >= min_llr)


def compute_pref_correlations(ratings: Materialized, min_raters: int) -> DataFrame:
    """Compute each item pair's Pearson correlation over co-ratings; null if either is constant."""
    pref = col("own")
    other_pref = col("other")
    n = count("*")
    # ``covar_pop`` and ``regr_r2`` use running means, so they are numerically stable for nearly
    # equal ratings. Unlike ``corr``, they do not fail on zero variance.
    pearson = signum(covar_pop(pref, other_pref)) * sqrt(regr_r2(pref, other_pref))
    both_vary = (F.min(pref) < F.max(pref)) & (F.min(other_pref) < F.max(other_pref))
    correlation = when(both_vary, greatest(lit(-1.0), least(lit(1.0), pearson)))
    return (
        co_rating_terms(ratings, "pref")
        .groupBy(*CELL_KEY)
        .agg(n.alias("n"), correlation.alias("correlation"))
        .where(col("n") >= min_raters)
    )


def _cooccurrence_with_rater_counts(ratings: Materialized) -> DataFrame:
    """Return one triangle of the co-occurrence matrix with ``raters`` and ``other_raters``."""
    rater_counts = pin(count_item_raters(ratings.frame))
    other_rater_counts = rater_counts.renamed(item_id="other_id", raters="other_raters")
    pairs = lookup_join(pair_counts(ratings), rater_counts, ["item_id"])
    return lookup_join(pairs, other_rater_counts, ["other_id"])
