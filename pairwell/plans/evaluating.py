"""Holdout predictions and evaluation metrics for the recommender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.recommender import evaluation
from pairwell.operators.recommender.scoring import predict_slope_one
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.sources.tables import read_table

_ERRORS = (
    "count(miss) AS n_predicted, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"
)


def holdout_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Score each held-out user-item pair, or report why it cannot be scored.

    Returns ``(user_id, item_id, status, weight, score)``. The status is ``scored``,
    ``unknown_user``, ``unknown_item``, ``already_rated`` or ``no_overlap``.
    """
    return evaluation.predict_with_status(
        inputs.load_requests(spark, tables),
        *inputs.load_ratings_and_model(spark, tables),
    )


HOLDOUT_PREDICTIONS_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.REQUESTS_CTE}
SELECT user_id, item_id, CASE
    WHEN user_id NOT IN (SELECT user_id FROM r) THEN 'unknown_user'
    WHEN item_id NOT IN (SELECT item_id FROM r) THEN 'unknown_item'
    WHEN pref IS NOT NULL THEN 'already_rated'
    WHEN weight IS NULL THEN 'no_overlap'
    ELSE 'scored' END AS status, weight, score
FROM requests LEFT JOIN r USING (user_id, item_id) LEFT JOIN scores USING (user_id, item_id)
"""


def holdout_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the recommender's error on held-out ratings against mean-rating baselines.

    A model that does not beat the baselines is not worth running. Returns
    ``(method, n_cases, n_predicted, bias, mae, rmse)``, with and without rounding.
    """
    return evaluation.evaluate_accuracy(
        inputs.load_test_ratings(spark, tables),
        *inputs.load_ratings_and_model(spark, tables),
    )


HOLDOUT_ACCURACY_SQL = f"""
WITH {sql.SCORES_CTE}, {sql.deduplicated_ratings_cte("t", "test_ratings")},
cases AS (FROM t ANTI JOIN r USING (user_id, item_id)),
methods AS (SELECT ['score', 'mean', 'user_average', 'item_average', 'overall_average'] AS names),
misses AS (
    SELECT unnest(names) AS method,
        unnest([score, mean, by_user, by_item, (SELECT avg(pref) FROM r)]) - pref AS miss
    FROM cases
    LEFT JOIN scores USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, avg(pref) AS by_user FROM r GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(pref) AS by_item FROM r GROUP BY ALL) USING (item_id), methods
    UNION ALL SELECT unnest(names), NULL FROM methods)
SELECT method, (SELECT count(*) FROM cases) AS n_cases, n_predicted, bias, mae, rmse
FROM (SELECT method, avg(miss) AS bias, {_ERRORS} FROM misses GROUP BY method)
"""


def holdout_ranking_quality(
    spark: SparkSession, tables: str, cutoffs: Sequence[int] = (1, 5, 10)
) -> DataFrame:
    """Evaluate the top-N recommendations against the held-out items that users liked.

    Low rating error says little about ranking quality. Returns
    ``(cutoff, n_users, mean_precision, mean_recall, mean_ndcg)``; a user with no recommendations
    counts as a miss.
    """
    return evaluation.evaluate_ranking(
        inputs.load_test_ratings(spark, tables),
        *inputs.load_ratings_and_model(spark, tables),
        cutoffs,
    )


HOLDOUT_RANKING_QUALITY_SQL = f"""
WITH {sql.TOP_LISTS_CTE}, {sql.deduplicated_ratings_cte("t", "test_ratings")},
cutoffs AS (SELECT unnest([1, 5, 10]) AS cutoff),
per_user AS (
    SELECT cutoff, user_id, count(*) AS relevant, count(*) FILTER (place <= cutoff) AS hits,
        coalesce(sum(1 / log2(place + 1)) FILTER (place <= cutoff), 0) AS gain
    FROM t ANTI JOIN r USING (user_id, item_id) LEFT JOIN lists USING (user_id, item_id), cutoffs
    WHERE pref >= 4 GROUP BY ALL)
SELECT cutoff, count(user_id) AS n_users, avg(hits / cutoff) AS mean_precision,
    avg(hits / relevant) AS mean_recall,
    avg(gain / list_sum([1 / log2(p + 2) FOR p IN range(least(cutoff, relevant))])) AS mean_ndcg
FROM cutoffs LEFT JOIN per_user USING (cutoff) GROUP BY cutoff
"""


def leave_one_out_error(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the leave-one-out error per item to find the worst-predicted items.

    Requires no holdout set and covers every item. Returns
    ``(item_id, n_ratings, n_predicted, mae, rmse)``.
    """
    return evaluation.leave_one_out_errors(inputs.ratings(spark, tables))


LEAVE_ONE_OUT_ERROR_SQL = f"""
WITH {sql.MODEL_CTE},
misses AS (
    SELECT user_id, j.item_id,
        {sql.half_star_sql("sum((n - 1) * i.pref) / sum(n - 1)")} - j.pref AS miss
    FROM r j JOIN r i USING (user_id) JOIN co ON co.item_id = i.item_id AND other_id = j.item_id
    WHERE i.item_id <> j.item_id AND n > 1 GROUP BY user_id, j.item_id, j.pref)
SELECT item_id, count(*) AS n_ratings, {_ERRORS}
FROM r LEFT JOIN misses USING (user_id, item_id) GROUP BY item_id
"""


def quarterly_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the recommender by predicting each quarter's ratings from earlier quarters.

    Shows how coverage and error change as data accumulates, without leaking future data.
    Returns ``(quarter_start, n_cases, n_predicted, mae, rmse)``.
    """
    return evaluation.backtest_by_quarter(read_table(spark, tables, "ratings"))


QUARTERLY_BACKTEST_SQL = f"""
WITH r AS (
    SELECT user_id, item_id, pref, date_trunc('quarter', rated_at)::DATE AS quarter_start
    FROM ratings WHERE {sql.VALID_RATING_FILTER} AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at, pref DESC) = 1),
known AS (
    SELECT q.quarter_start, user_id, item_id, pref
    FROM (SELECT DISTINCT quarter_start FROM r) q JOIN r ON r.quarter_start < q.quarter_start),
co AS (
    SELECT quarter_start, a.item_id AS via, z.item_id AS target, count(*) AS n
    FROM known a JOIN known z USING (quarter_start, user_id) GROUP BY ALL),
misses AS (
    SELECT user_id, j.item_id, {sql.half_star_sql("sum(n * i.pref) / sum(n)")} - j.pref AS miss
    FROM r j JOIN known i USING (quarter_start, user_id)
    JOIN co ON co.quarter_start = j.quarter_start AND via = i.item_id AND target = j.item_id
    GROUP BY user_id, j.item_id, j.pref)
SELECT quarter_start, count(*) AS n_cases, {_ERRORS}
FROM r LEFT JOIN misses USING (user_id, item_id) GROUP BY quarter_start
"""


def slope_one_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict held-out pairs with Slope One, using rating differences between items.

    Unlike the co-occurrence score, predictions can fall outside the range of a user's own ratings
    (Lemire and Maclachlan, 2005). Returns ``(user_id, item_id, weight, prediction)``.
    """
    return predict_slope_one(
        inputs.load_requests(spark, tables), inputs.ratings(spark, tables)
    )


SLOPE_ONE_PREDICTIONS_SQL = f"""
WITH {sql.deduplicated_ratings_cte()}, {sql.REQUESTS_CTE},
slopes AS (
    SELECT a.item_id AS via, z.item_id AS target, count(*) AS n, sum(z.pref - a.pref) AS gain
    FROM r a JOIN r z USING (user_id) GROUP BY ALL)
SELECT user_id, q.item_id, sum(n)::BIGINT AS weight, sum(n * pref + gain) / sum(n) AS prediction
FROM (FROM requests ANTI JOIN r USING (user_id, item_id)) q
JOIN r USING (user_id) JOIN slopes ON via = r.item_id AND target = q.item_id GROUP BY ALL
"""
