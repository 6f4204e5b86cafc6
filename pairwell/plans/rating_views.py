"""Views of the ratings by user-item pair, user and item, and the co-occurrence matrix."""

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.recommender import ratings
from pairwell.operators.recommender.cooccurrence import cooccurrence_with_repeats
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.scale.pinning import pin
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.tables import read_table


def ratings_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the rating log by user and item, reporting the rating range of duplicates.

    All other jobs use the maximum rating. Returns
    ``(user_id, item_id, pref, min_pref, n_rows)``.
    """
    return ratings.deduplicate(read_table(spark, tables, "ratings"))


RATINGS_DEDUP_SQL = f"""
SELECT user_id, item_id, max(pref) AS pref, min(pref) AS min_pref, count(*) AS n_rows
FROM ratings WHERE {sql.VALID_RATING_FILTER} GROUP BY ALL
"""


def user_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each user's ratings into a sparse vector.

    This is the format used to export or serve user profiles. Returns
    ``(user_id, n_items, prefs)``, with the ``(item_id, pref)`` entries sorted by item.
    """
    return ratings.to_vectors(
        ratings.kept_ratings(read_table(spark, tables, "ratings"))
    )


USER_VECTORS_SQL = f"""
WITH {sql.deduplicated_ratings_cte()}
SELECT user_id, count(*)::INT AS n_items, list(struct_pack(item_id, pref) ORDER BY item_id) AS prefs
FROM r GROUP BY ALL
"""


def item_prefs(
    spark: SparkSession, tables: str, vectors: str | None = None
) -> DataFrame:
    """Return the ratings as ``(item_id, user_id, pref)`` rows for the scoring join.

    Reads the rating log by default. If ``vectors`` is the path of a saved ``user_vectors`` result,
    reads that instead, which avoids a shuffle.
    """
    if vectors:
        return ratings.from_vectors(spark.read.parquet(vectors))
    deduplicated_ratings = ratings.kept_ratings(read_table(spark, tables, "ratings"))
    return deduplicated_ratings.select("item_id", "user_id", "pref")


ITEM_PREFS_SQL = (
    f"WITH {sql.deduplicated_ratings_cte()} SELECT item_id, user_id, pref FROM r"
)


def item_rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rater count and rating summary statistics for each item.

    Returns ``(item_id, raters, reach, mean_pref, median_pref, sd_pref)``. Reach is the share of all
    users, the median is exact, and ``sd_pref`` is the population standard deviation.
    """
    return ratings.summarize_items(inputs.ratings(spark, tables))


ITEM_RATING_SUMMARY_SQL = f"""
WITH {sql.deduplicated_ratings_cte()}
SELECT item_id, count(*) AS raters, count(*) / (SELECT count(DISTINCT user_id) FROM r) AS reach,
    avg(pref) AS mean_pref, median(pref) AS median_pref, stddev_pop(pref) AS sd_pref
FROM r GROUP BY item_id
"""


def item_cooccurrence(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build and write the co-occurrence matrix, counting both distinct users and rating rows.

    Returns the full symmetric matrix, including the diagonal, as
    ``(item_id, other_id, n, n_with_repeats)``. A large gap between the counts means that users who
    repeatedly rate the same items would dominate a model based on row counts.
    """
    rating_counts = pin(
        ratings_dedup(spark, tables).select(*ratings.USER_ITEM_KEY, "n_rows")
    )
    matrix = cooccurrence_with_repeats(rating_counts)
    return overwrite_table(matrix, output or new_temp_path(spark, "cooccurrence"))


ITEM_COOCCURRENCE_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.matrix("repeats", term="a.n_rows * z.n_rows")}
SELECT co.*, repeats.n AS n_with_repeats FROM co JOIN repeats USING (item_id, other_id)
"""
