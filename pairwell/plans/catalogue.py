"""Item similarity and co-occurrence graph jobs for the film catalogue."""

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.recommender import graph, sessions, similarity
from pairwell.operators.recommender.communities import find_communities
from pairwell.operators.recommender.cooccurrence import fit_model
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.scale.pinning import pin
from pairwell.sources.tables import read_table

_PAIRS = f"""{sql.MODEL_CTE},
pairs AS (
    SELECT co.*, x.raters AS a, y.raters AS b
    FROM co JOIN raters x USING (item_id) JOIN raters y ON y.item_id = other_id
    WHERE co.item_id <> other_id)"""


def similar_items(spark: SparkSession, tables: str, size: int = 20) -> DataFrame:
    """Find each film's ``size`` most similar films by the Jaccard index of their raters.

    Unlike raw counts, the Jaccard index avoids ranking the same popular films everywhere. Returns
    ``(item_id, place, other_id, n, jaccard)``.
    """
    return similarity.find_most_similar_items(inputs.ratings(spark, tables), size)


SIMILAR_ITEMS_SQL = f"""
WITH {_PAIRS}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY jaccard DESC, other_id)::INT place,
    other_id, n, jaccard
FROM (SELECT *, n / (a + b - n) AS jaccard FROM pairs) QUALIFY place <= 20
"""


def significant_item_pairs(
    spark: SparkSession, tables: str, min_llr: float = 10.83
) -> DataFrame:
    """Find film pairs with more common raters than expected by chance (p < 0.001 by default).

    Returns ``(item_id, other_id, n, llr)`` with the smaller id first. ``llr`` is the log-likelihood
    ratio statistic (Dunning, 1993), which remains reliable for rarely rated films.
    """
    return similarity.find_significant_pairs(inputs.ratings(spark, tables), min_llr)


SIGNIFICANT_ITEM_PAIRS_SQL = f"""
WITH {_PAIRS},
cells AS (
    SELECT item_id, other_id, n, unnest([n, a - n, b - n, u - a - b + n]) AS observed,
        unnest([a * b, a * (u - b), (u - a) * b, (u - a) * (u - b)]) / u AS expected
    FROM pairs, (SELECT count(DISTINCT user_id) AS u FROM r)
    WHERE item_id < other_id AND n * u > a * b)
SELECT item_id, other_id, n, 2 * sum(observed * ln(observed / expected)) AS llr
FROM cells WHERE observed > 0 GROUP BY ALL HAVING llr >= 10.83
"""


def item_rating_correlation(
    spark: SparkSession, tables: str, min_raters: int = 5
) -> DataFrame:
    """Compute the Pearson correlation of ratings for each film pair over its common raters.

    Co-occurrence alone does not imply similar ratings. Returns
    ``(item_id, other_id, n, correlation)`` for pairs with at least ``min_raters`` common raters.
    """
    return similarity.compute_pref_correlations(
        inputs.ratings(spark, tables), min_raters
    )


ITEM_RATING_CORRELATION_SQL = f"""
WITH {sql.deduplicated_ratings_cte()}
SELECT a.item_id, z.item_id AS other_id, count(*) AS n,
    CASE WHEN min(a.pref) < max(a.pref) AND min(z.pref) < max(z.pref)
        THEN corr(a.pref, z.pref) END AS correlation
FROM r a JOIN r z USING (user_id) WHERE a.item_id < z.item_id GROUP BY ALL HAVING n >= 5
"""


def session_next_items(
    spark: SparkSession, tables: str, max_gap_minutes: int = 30, size: int = 10
) -> DataFrame:
    """Rank the films rated directly after each film, within sessions split by inactivity gaps.

    Useful for guests and shared accounts, whose profiles are uninformative. Returns
    ``(item_id, place, next_item_id, n_sessions, share)``; ``share`` is relative to the number of
    sessions containing ``item_id``.
    """
    session_steps = sessions.sessionize(
        read_table(spark, tables, "ratings"), max_gap_minutes
    )
    return sessions.get_top_next_items(pin(session_steps), size)


SESSION_NEXT_ITEMS_SQL = f"""
WITH moments AS (
    SELECT user_id, rated_at, list(DISTINCT item_id) AS items,
        rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) + INTERVAL 30 MINUTE
            AS after_pause
    FROM ratings WHERE {sql.VALID_RATING_FILTER} AND rated_at IS NOT NULL GROUP BY user_id, rated_at),
steps AS (
    SELECT [user_id, count(*) FILTER (after_pause) OVER so_far] AS visit,
        row_number() OVER so_far AS step, unnest(items) AS item_id
    FROM moments WINDOW so_far AS (PARTITION BY user_id ORDER BY rated_at)),
followed AS (
    SELECT a.item_id, z.item_id AS next_item_id, count(DISTINCT a.visit) AS n_sessions
    FROM steps a JOIN steps z ON z.visit = a.visit AND z.step = a.step + 1
    WHERE a.item_id <> z.item_id GROUP BY ALL),
held AS (SELECT item_id, count(DISTINCT visit) AS visits FROM steps GROUP BY ALL)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY n_sessions DESC, next_item_id)::INT AS place,
    next_item_id, n_sessions, n_sessions / visits AS share
FROM followed JOIN held USING (item_id) QUALIFY place <= 10
"""


def item_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the co-occurrence graph, which recommendations never cross.

    Returns ``(item_id, component_id, n_items, n_users)``, where ``component_id`` is the smallest
    item id in the component.
    """
    return graph.connected_components(inputs.ratings(spark, tables))


ITEM_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.MODEL_CTE},
reached AS (
    SELECT item_id, item_id AS origin FROM co GROUP BY item_id HAVING min(other_id) = item_id
    UNION SELECT other_id, origin FROM reached JOIN co USING (item_id)),
members AS (SELECT item_id, min(origin) AS component_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT component_id, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS n_users
    FROM members JOIN r USING (item_id) GROUP BY ALL)
FROM members JOIN sizes USING (component_id)
"""


def item_pagerank(
    spark: SparkSession, tables: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each film's PageRank centrality in the co-occurrence graph.

    Central films connect many audiences, which rater counts alone do not capture.
    Returns ``(item_id, centrality)``, with centralities summing to 1.
    """
    return graph.pagerank(fit_model(inputs.ratings(spark, tables)), iterations, damping)


_RANK_STEP = """
rank{next} AS MATERIALIZED (
    SELECT item_id, 0.15 / m + 0.85 * (coalesce(received, 0) + dangling / m) AS centrality
    FROM raters LEFT JOIN (
        SELECT other_id AS item_id, sum(centrality * share) AS received
        FROM rank{last} JOIN edges USING (item_id) GROUP BY other_id) USING (item_id),
    size,
    (SELECT coalesce(sum(centrality), 0) dangling FROM rank{last} ANTI JOIN edges USING (item_id))
)"""

ITEM_PAGERANK_SQL = f"""
WITH {sql.MODEL_CTE},
size AS MATERIALIZED (SELECT count(*) AS m FROM raters),
edges AS MATERIALIZED (
    SELECT *, n / sum(n) OVER (PARTITION BY item_id) AS share FROM co WHERE item_id <> other_id),
rank0 AS (SELECT item_id, 1 / m AS centrality FROM raters, size),
{",".join(_RANK_STEP.format(last=step, next=step + 1) for step in range(20))}
FROM rank20
"""


def rating_core(spark: SparkSession, tables: str, min_ratings: int = 5) -> DataFrame:
    """Filter ratings to the k-core, where every user and film has at least ``min_ratings`` ratings.

    This keeps users and films with very little data from dominating experiments.
    Returns ``(user_id, item_id, pref)``.
    """
    return graph.k_core(inputs.ratings(spark, tables), min_ratings)


RATING_CORE_SQL = f"""
WITH RECURSIVE {sql.deduplicated_ratings_cte()},
peeled AS (
    SELECT user_id, item_id, pref, false AS settled FROM r
    UNION ALL
    SELECT user_id, item_id, pref, bool_and(dense) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id),
            count(*) OVER (PARTITION BY item_id)) >= 5 AS dense
        FROM peeled WHERE NOT settled)
    QUALIFY dense)
SELECT user_id, item_id, pref FROM peeled WHERE settled
"""


def item_communities(
    spark: SparkSession, tables: str, min_gain: float = 1e-4
) -> DataFrame:
    """Detect communities of films that share an audience.

    Communities approximate genres without manual labels. Returns
    ``(item_id, community_id, n_items, inside_share)``; a low share indicates a film that bridges
    communities. Films are reassigned until the remaining modularity gain is below ``min_gain``.
    """
    return find_communities(fit_model(inputs.ratings(spark, tables)), min_gain)
