"""Streaming job backfills. Each replays a stored table and returns the published output.

An interrupted backfill resumes when rerun with the same ``output``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.sources.folders import new_temp_path
from pairwell.sources.tables import read_table
from pairwell.streaming import baskets, ratings
from pairwell.streaming.job import StreamJob
from pairwell.streaming.replay import replay

RECENT_DAYS = 90

# Job factories. Each takes a session, the job's working directory and the static tables directory.
LIVE_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "ratings-ingest": lambda spark, job_dir, _: ratings.LineIngest(spark, job_dir),
    "rating-changes": lambda spark, job_dir, _: ratings.ChangeMerge(spark, job_dir),
    "cooccurrence": lambda spark, job_dir, _: ratings.LiveCooccurrence(spark, job_dir),
    "predictions": lambda spark, job_dir, tables: ratings.LivePredictions(
        spark, job_dir, read_table(spark, tables, "ratings")
    ),
    "top-lists": lambda spark, job_dir, tables: ratings.LiveTopLists(
        spark, job_dir, read_table(spark, tables, "ratings")
    ),
    "weekly-activity": lambda spark, job_dir, _: ratings.WeeklyActivity(spark, job_dir),
    "frequent-items": lambda spark, job_dir, _: baskets.LiveFrequentItems(
        spark, job_dir, inputs.DENSE_SUPPORT
    ),
    "watched-support": lambda spark, job_dir, tables: baskets.LiveWatchedSupport(
        spark, job_dir, inputs.load_watched_itemsets(spark, tables)
    ),
    "recent-itemsets": lambda spark, job_dir, _: baskets.RecentItemsets(
        spark, job_dir, inputs.SPARSE_SUPPORT, RECENT_DAYS
    ),
}


def stream_ratings_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest rating files as they arrive and deduplicate by user and item.

    Returns ``(user_id, item_id, pref, n_lines)`` with the maximum pref for each pair. Invalid
    lines are quarantined.
    """
    return _backfill(spark, "ratings-ingest", tables, output)


STREAM_RATINGS_INGEST_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.deduplicated_ratings_cte(source="parsed")}
SELECT user_id, item_id, pref, n_rows AS n_lines FROM r
"""


def stream_rating_changes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest state of each rating, handling duplicate and out-of-order changes.

    Returns ``(user_id, item_id, pref, deleted, change_id)``. Deletes are retained as tombstones so
    that a late upsert cannot restore the rating.
    """
    return _backfill(spark, "rating-changes", tables, output)


STREAM_RATING_CHANGES_SQL = f"""
WITH {sql.LATEST_CHANGES_CTE}
SELECT user_id, item_id, if(op = 'upsert', pref, NULL) AS pref, op = 'delete' AS deleted, change_id
FROM latest
"""


def stream_cooccurrence(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the co-occurrence matrix as ratings arrive.

    Each batch adds only the pairs that involve its new ratings. Returns
    ``(item_id, other_id, n)``.
    """
    return _backfill(spark, "cooccurrence", tables, output)


STREAM_COOCCURRENCE_SQL = f"WITH {sql.MODEL_CTE} FROM co"


def stream_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score a stream of user-item requests against a static model.

    Returns exactly one ``(user_id, item_id, score)`` row per request. The score is null if the item
    is already rated or is unreachable from the user's rated items.
    """
    return _backfill(spark, "predictions", tables, output)


STREAM_PREDICTIONS_SQL = f"""
WITH {sql.SCORES_CTE}
SELECT user_id, item_id, score FROM test_ratings LEFT JOIN scores USING (user_id, item_id)
"""


def stream_top_recommendations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh a user's top-N recommendations whenever they rate an item.

    The model is static, so only the users in each batch are rescored. Returns their lists with
    the same schema as ``top_recommendations``.
    """
    return _backfill(spark, "top-lists", tables, output)


STREAM_TOP_RECOMMENDATIONS_SQL = f"""
WITH {sql.MODEL_CTE}, {sql.deduplicated_ratings_cte("t", "test_ratings")},
together AS (FROM t UNION ALL FROM r SEMI JOIN t USING (user_id)),
{sql.deduplicated_ratings_cte("profiles", "together")}, {sql.scores(profiles="profiles")}, {sql.top_lists_cte()}
FROM lists
"""


def stream_weekly_item_activity(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate ratings by item and week, dropping duplicates and separating out late events.

    An event is late if it arrives more than a week after its event time. Returns
    ``(item_id, week_start, n_events, mean_pref)``.
    """
    return _backfill(spark, "weekly-activity", tables, output)


STREAM_WEEKLY_ITEM_ACTIVITY_SQL = f"""
SELECT item_id, date_trunc('week', rated_at)::DATE AS week_start, count(*) AS n_events,
    avg(pref) AS mean_pref
FROM (
    SELECT DISTINCT user_id, item_id, pref, rated_at FROM ratings
    WHERE {sql.VALID_RATING_FILTER} AND received_at <= rated_at + INTERVAL 168 HOUR)
GROUP BY ALL
"""


def stream_frequent_items(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Update the list of frequent items as transaction files arrive.

    Counts are cumulative over the stream, so an item can drop below the threshold and later become
    frequent again. Returns ``(item_code, freq, support)``.
    """
    return _backfill(spark, "frequent-items", tables, output)


STREAM_FREQUENT_ITEMS_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE} SELECT itemset[1] AS item_code, freq, support FROM frequent WHERE k = 1
"""


def stream_watched_support(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Monitor the monthly support of the watched itemsets as baskets arrive.

    A late basket updates the month in which it was sold. Returns
    ``(watch_id, month_start, freq, support)`` for the months in which an itemset occurs.
    """
    return _backfill(spark, "watched-support", tables, output)


STREAM_WATCHED_SUPPORT_SQL = f"""
WITH {sql.BASKETS_CTE}, {sql.WATCHES_CTE}
SELECT watch_id, date_trunc('month', sold_at)::DATE AS month_start,
    count(*) FILTER (list_has_all(items, itemset)) AS freq, freq / count(*) AS support
FROM watches, b WHERE sold_at IS NOT NULL GROUP BY watch_id, month_start HAVING freq > 0
"""


def stream_recent_itemsets(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain frequent itemsets over a 90-day sliding window as baskets arrive.

    The window ends on the latest sale date, and older baskets are evicted. Returns
    ``(itemset, k, freq, support)``.
    """
    return _backfill(spark, "recent-itemsets", tables, output)


STREAM_RECENT_ITEMSETS_SQL = f"""
WITH {sql.BASKETS_CTE},
recent AS (FROM b WHERE sold_at::DATE > (SELECT max(sold_at)::DATE - 90 FROM b)),
{sql.frequent_itemsets_cte("recent", sql.SPARSE_SUPPORT_FILTER)} {sql.SELECT_ITEMSETS}
"""


def _backfill(
    spark: SparkSession, name: str, tables: str, output: str | None
) -> DataFrame:
    return replay(
        LIVE_JOBS[name](spark, output or new_temp_path(spark, name), tables), tables
    )
