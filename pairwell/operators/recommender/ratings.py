"""Validate, deduplicate and summarize the rating log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    median,
    size,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from pairwell.functions.ratings import has_ids, is_finite
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import ROWS_PER_TASK
from pairwell.scale.pinning import Materialized, FrameLike, as_dataframe, pin
from pairwell.scale.ranking import with_running_total

USER_ITEM_KEY = ["user_id", "item_id"]
LIKE_THRESHOLD = 4.0


def filter_valid_ratings(log: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite ``pref``, even if it is outside the rating scale."""
    return log.where(has_ids() & is_finite("pref"))


def filter_timestamped_ratings(log: DataFrame) -> DataFrame:
    """Keep valid ratings with a non-null ``rated_at``."""
    return filter_valid_ratings(log).where(col("rated_at").isNotNull())


def deduplicate(log: DataFrame) -> DataFrame:
    """Aggregate valid ratings per user and item into the max ``pref``, its min and a row count."""
    return (
        filter_valid_ratings(log)
        .groupBy(*USER_ITEM_KEY)
        .agg(
            F.max("pref").alias("pref"),
            F.min("pref").alias("min_pref"),
            count("*").alias("n_rows"),
        )
    )


def kept_ratings(log: DataFrame) -> DataFrame:
    """Return the highest rating for each user and item, regardless of row order."""
    return deduplicate(log).select(*USER_ITEM_KEY, "pref")


def requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs that have both ids."""
    return requests.where(has_ids()).select(*USER_ITEM_KEY).distinct()


def ratings_of(ratings: FrameLike, users: Materialized) -> DataFrame:
    """Filter ratings to ``users``, a table of distinct ``user_id`` values.

    After deduplication, no user has more rows than there are items, so the join needs no salting.
    """
    return as_dataframe(ratings).join(users.hinted, "user_id", "left_semi")


def distinct_users(df: DataFrame) -> Materialized:
    """Materialize the distinct non-null ``user_id`` values."""
    return pin(df.select("user_id").dropna().distinct())


def count_item_raters(ratings: DataFrame) -> DataFrame:
    """Count the raters of each item."""
    return ratings.groupBy("item_id").agg(count("*").alias("raters"))


def to_vectors(ratings: DataFrame) -> DataFrame:
    """Collect each user's ratings into a sparse vector, bounded in length by the catalogue size."""
    prefs = sort_array(collect_list(struct("item_id", "pref")))
    vectors = (
        ratings.repartition("user_id").groupBy("user_id").agg(prefs.alias("prefs"))
    )
    return vectors.select("user_id", size("prefs").alias("n_items"), "prefs")


def from_vectors(vectors: DataFrame) -> DataFrame:
    """Explode user vectors into ``(item_id, user_id, pref)`` rows."""
    return vectors.select("user_id", inline("prefs")).select(
        "item_id", "user_id", "pref"
    )


def summarize_items(ratings: Materialized) -> DataFrame:
    """Compute each item's rater count, reach, and rating mean, median and standard deviation."""
    cardinalities = [count_distinct("user_id"), approx_count_distinct("pref")]
    n_users, n_distinct_prefs = ratings.frame.agg(*cardinalities).first()
    aggregates = [
        count("*").alias("raters"),
        (count("*") / n_users).alias("reach"),
        avg("pref").alias("mean_pref"),
        when(F.min("pref") < F.max("pref"), stddev_pop("pref"))
        .otherwise(0.0)
        .alias("sd_pref"),
    ]
    by_item = ratings.frame.groupBy("item_id")
    # Spark's built-in median keeps a counter per distinct value in memory: fine at low cardinality.
    if n_distinct_prefs <= ROWS_PER_TASK.of(ratings.spark):
        item_stats = by_item.agg(*aggregates, median("pref").alias("median_pref"))
    else:
        item_stats = by_item.agg(*aggregates).join(
            _medians_by_sorting(ratings.frame), "item_id"
        )
    return item_stats.select(
        "item_id", "raters", "reach", "mean_pref", "median_pref", "sd_pref"
    )


def _medians_by_sorting(ratings: DataFrame) -> DataFrame:
    """Compute exact medians without holding all of an item's ratings in a single task."""
    sort_cols = ["item_id", "pref"]
    histogram = with_running_total(
        ratings.groupBy(*sort_cols).count(), sort_cols, col("count"), "end"
    )
    histogram = pin(histogram.withColumn("start", col("end") - col("count")))
    midpoint = ((F.min("start") + F.max("end")) / 2).alias("middle")
    return (
        lookup_join(
            histogram, histogram.frame.groupBy("item_id").agg(midpoint), ["item_id"]
        )
        .where("middle BETWEEN start AND end")
        .groupBy("item_id")
        .agg(avg("pref").alias("median_pref"))
    )
