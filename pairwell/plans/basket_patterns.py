"""Pattern mining on sparse data: shop baskets, and each user's films treated as a basket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairwell.functions.calendar import period_start
from pairwell.operators.itemsets import fp_growth, lattice, mining, recovery, reports
from pairwell.operators.itemsets.containment import watched_support
from pairwell.operators.itemsets.mining import MAX_SIZE, Search
from pairwell.operators.itemsets.sequences import frequent_sequences
from pairwell.operators.itemsets.support import Support, item_counts
from pairwell.operators.recommender.ratings import (
    LIKE_THRESHOLD,
    USER_ITEM_KEY,
    filter_timestamped_ratings,
    filter_valid_ratings,
)
from pairwell.plans import sql_parts as sql
from pairwell.plans.inputs import SPARSE_SUPPORT, load_baskets, load_watched_itemsets
from pairwell.scale.pairs import deduplicate_baskets
from pairwell.scale.pinning import pin
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.tables import read_table

MIN_CONFIDENCE = 0.6


def frequent_itemsets(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    support: Support = SPARSE_SUPPORT,
    max_size: int = MAX_SIZE,
) -> DataFrame:
    """Mine frequent itemsets from the baskets and write them to a table partitioned by size.

    By default, itemsets have up to 8 items and a minimum support of 0.5% and at least 10 baskets.
    Returns ``(itemset, k, freq, support)``.
    """
    itemsets = mining.frequent_itemsets(load_baskets(spark, tables), support, max_size)
    return overwrite_table(
        itemsets, output or new_temp_path(spark, "itemsets"), partition_by=["k"]
    )


FREQUENT_ITEMSETS_SQL = f"WITH {sql.SPARSE_ITEMSETS_CTE} {sql.SELECT_ITEMSETS}"


def fp_growth_itemsets(
    spark: SparkSession,
    tables: str,
    support: Support = SPARSE_SUPPORT,
    max_size: int = MAX_SIZE,
) -> DataFrame:
    """Mine frequent itemsets with depth-first FP-growth to cross-check the main miner.

    Returns the same rows as ``frequent_itemsets``.
    """
    return fp_growth.fp_growth_itemsets(load_baskets(spark, tables), support, max_size)


FP_GROWTH_ITEMSETS_SQL = FREQUENT_ITEMSETS_SQL


def watched_itemset_support(spark: SparkSession, tables: str) -> DataFrame:
    """Count the baskets that contain each watched itemset.

    Unlike mining, this reports support for any requested itemset, frequent or not. Returns
    ``(watch_id, k, freq, support)``.
    """
    return watched_support(
        load_baskets(spark, tables), load_watched_itemsets(spark, tables)
    )


WATCHED_ITEMSET_SUPPORT_SQL = f"""
WITH {sql.BASKETS_CTE}, {sql.WATCHES_CTE}
SELECT watch_id, len(itemset)::INT AS k, count(items) AS freq,
    freq / nullif((SELECT count(*) FROM b), 0) AS support
FROM watches LEFT JOIN b ON list_has_all(items, itemset) GROUP BY watch_id, itemset
"""


def association_rules(
    spark: SparkSession,
    tables: str,
    support: Support = SPARSE_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Derive association rules with single-item consequents from the frequent itemsets.

    Returns ``(antecedent, consequent, freq, support, confidence, lift)``. Confidence is how often
    the rule holds, and lift is the confidence divided by the consequent's support.
    """
    itemsets = pin(mining.frequent_itemsets(load_baskets(spark, tables), support))
    return lattice.derive_rules(itemsets, min_confidence)


_RULES = """
rules AS (
    SELECT part.itemset AS antecedent, one.itemset[1] AS consequent, whole.freq, whole.support,
        whole.freq / part.freq AS confidence, confidence / one.support AS lift
    FROM frequent part
    JOIN frequent one ON one.k = 1
    JOIN frequent whole ON whole.itemset = list_sort(part.itemset || one.itemset)
    WHERE 5 * whole.freq >= 3 * part.freq)"""

ASSOCIATION_RULES_SQL = f"WITH {sql.SPARSE_ITEMSETS_CTE}, {_RULES} FROM rules"


def basket_completion(
    spark: SparkSession,
    tables: str,
    support: Support = SPARSE_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    size: int = 3,
) -> DataFrame:
    """Use association rules to recommend up to ``size`` additional items for each transaction.

    Rows with the same ``tid`` form one transaction. Returns ``(tid, place, item_code, confidence)``,
    ranked by descending confidence.
    """
    baskets = load_baskets(spark, tables)
    search = Search.at(baskets, support)
    rules = lattice.derive_rules(pin(search.itemsets(support)), min_confidence)
    return lattice.suggest_items(baskets, rules, search.items, size)


BASKET_COMPLETION_SQL = f"""
WITH {sql.SPARSE_ITEMSETS_CTE}, {_RULES},
pools AS (SELECT tid, flatten(list(items)) AS pool FROM b WHERE tid IS NOT NULL GROUP BY ALL),
offers AS (
    SELECT tid, consequent AS item_code, max(confidence) AS confidence
    FROM pools JOIN rules ON list_has_all(pool, antecedent) AND NOT list_contains(pool, consequent)
    GROUP BY ALL)
SELECT tid, row_number() OVER (PARTITION BY tid ORDER BY confidence DESC, item_code)::INT AS place,
    item_code, confidence
FROM offers QUALIFY place <= 3
"""


def basket_completion_quality(
    spark: SparkSession,
    tables: str,
    test_from: str = "2024-10-01",
    support: Support = SPARSE_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    size: int = 3,
) -> DataFrame:
    """Evaluate association rules against a popularity baseline on a time-based train/test split.

    Runs leave-one-out evaluation on every test basket with at least two items. Returns
    ``(method, n_cases, n_served, n_hits)``: how often ``rules`` and ``popular`` recommend anything,
    and how often they recommend the held-out item.
    """
    baskets = load_baskets(spark, tables)
    is_test = col("sold_at") >= lit(test_from).cast("timestamp_ntz")
    train_counts = item_counts(baskets.where(~is_test))
    search = Search(baskets.where(~is_test), pin(train_counts.where(support.is_met())))
    rules = lattice.derive_rules(pin(search.itemsets(support)), min_confidence)
    test_baskets = deduplicate_baskets(baskets.where(is_test & (F.size("items") > 1)))
    n_cases = test_baskets.frame.agg(F.sum(F.size("items") * col("copies"))).scalar()

    def summarize(method: str, outcomes: DataFrame) -> DataFrame:
        totals = outcomes.agg(
            F.sum("served").alias("n_served"), F.sum("hits").alias("n_hits")
        )
        return totals.select(lit(method).alias("method"), n_cases.alias("n_cases"), "*")

    rule_metrics = summarize(
        "rules", recovery.recover_by_rules(test_baskets, rules, search.items, size)
    )
    baseline_metrics = summarize(
        "popular", recovery.recover_by_popularity(test_baskets, train_counts, size)
    )
    return rule_metrics.union(baseline_metrics).fillna(0)


BASKET_COMPLETION_QUALITY_SQL = f"""
WITH {sql.BASKETS_CTE}, training AS (FROM b WHERE sold_at < TIMESTAMP '2024-10-01'),
{sql.frequent_itemsets_cte("training", sql.SPARSE_SUPPORT_FILTER)}, {_RULES},
cases AS MATERIALIZED (
    SELECT row_number() OVER () AS id, hidden, list_filter(items, lambda x: x <> hidden) AS shown
    FROM b, unnest(items) t(hidden) WHERE sold_at >= TIMESTAMP '2024-10-01' AND len(items) > 1),
chart AS (
    SELECT item, row_number() OVER (ORDER BY count(*) DESC, item) AS place
    FROM training, unnest(items) t(item) GROUP BY item),
offers AS (
    SELECT 'rules' AS method, id, hidden, consequent AS item, max(confidence) AS merit
    FROM cases JOIN rules
        ON list_has_all(shown, antecedent) AND NOT list_contains(shown, consequent)
    GROUP BY ALL
    UNION ALL
    SELECT 'popular', id, hidden, item, -place
    FROM cases JOIN chart ON place <= len(shown) + 3 WHERE NOT list_contains(shown, item)),
listed AS (
    FROM offers QUALIFY row_number() OVER (PARTITION BY method, id ORDER BY merit DESC, item) <= 3)
SELECT method, (SELECT count(*) FROM cases) AS n_cases, count(DISTINCT id) AS n_served,
    count(*) FILTER (item = hidden) AS n_hits
FROM (VALUES ('rules'), ('popular')) methods(method) LEFT JOIN listed USING (method) GROUP BY method
"""


def basket_pair_lift(
    spark: SparkSession, tables: str, min_baskets: int = 5
) -> DataFrame:
    """Compute lift for item pairs that co-occur in at least ``min_baskets`` baskets.

    Long-tail items fall below typical support thresholds but often have the highest lift. Returns
    ``(item_code, other_code, freq, item_freq, other_freq, lift)``.
    """
    return reports.pair_lifts(
        load_baskets(spark, tables), Support(at_least=min_baskets)
    )


BASKET_PAIR_LIFT_SQL = f"""
WITH {sql.BASKETS_CTE},
entries AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS total
    FROM (SELECT id, unnest(items) AS item FROM (SELECT row_number() OVER () AS id, items FROM b)))
SELECT x.item AS item_code, y.item AS other_code, count(*) AS freq,
    x.total AS item_freq, y.total AS other_freq,
    freq * (SELECT count(*) FROM b) / (x.total * y.total) AS lift
FROM entries x JOIN entries y USING (id) WHERE x.item < y.item
GROUP BY x.item, y.item, x.total, y.total HAVING freq >= 5
"""


def top_itemsets(spark: SparkSession, tables: str, count: int = 100) -> DataFrame:
    """Find the ``count`` most frequent itemsets of two or more items, without a minimum support.

    Useful for exploring new data when a suitable threshold is not yet known. Returns
    ``(place, itemset, k, freq)``.
    """
    return reports.most_frequent(load_baskets(spark, tables), count)


TOP_ITEMSETS_SQL = f"""
WITH {sql.BASKETS_CTE},
top_pairs AS MATERIALIZED (
    SELECT count(*) AS pair_freq FROM b, unnest(items) x(low), unnest(items) y(high)
    WHERE low < high GROUP BY low, high ORDER BY pair_freq DESC LIMIT 100),
{sql.frequent_itemsets_cte("b", "freq >= (SELECT if(count(*) = 100, min(pair_freq), 1) FROM top_pairs)")}
SELECT row_number() OVER (ORDER BY freq DESC, k, itemset)::INT AS place, itemset, k, freq
FROM frequent WHERE k > 1 QUALIFY place <= 100
"""


def itemsets_per_shop(
    spark: SparkSession, tables: str, support: Support = Support(0.02, at_least=10)
) -> DataFrame:
    """Mine frequent itemsets per shop in a single job, regardless of shop size.

    Mining all shops together would hide local patterns. Returns
    ``(shop_id, itemset, k, freq, support)``, computed within each shop.
    """
    baskets = load_baskets(spark, tables).where(col("shop_id").isNotNull())
    return mining.frequent_itemsets(baskets, support, by=["shop_id"])


ITEMSETS_PER_SHOP_SQL = f"""
WITH {sql.BASKETS_CTE}, {sql.frequent_itemsets_cte("b", "freq >= 10 AND 50 * freq >= n", group="shop_id")}
SELECT grp AS shop_id, itemset, k, freq, support FROM frequent
"""


def itemset_drift(
    spark: SparkSession, tables: str, support: Support = Support(0.01, at_least=10)
) -> DataFrame:
    """Track quarter-over-quarter changes in itemset support.

    Returns ``(itemset, quarter_start, freq, support, previous_support, frequent)`` for every
    quarter with sales and every itemset that is frequent in at least one quarter.
    """
    baskets = load_baskets(spark, tables).withColumn(
        "quarter_start", period_start("sold_at", "quarter")
    )
    return reports.support_drift(baskets, "quarter_start", support)


ITEMSET_DRIFT_SQL = f"""
WITH {sql.BASKETS_CTE},
dated AS (SELECT items, date_trunc('quarter', sold_at)::DATE AS quarter_start FROM b),
{sql.frequent_itemsets_cte("dated", "freq >= 10 AND 100 * freq >= n", group="quarter_start")},
series AS (
    SELECT itemset, quarter_start, count(*) FILTER (list_has_all(items, itemset)) freq, count(*) n
    FROM (SELECT DISTINCT itemset FROM frequent), dated
    WHERE quarter_start IS NOT NULL GROUP BY ALL)
SELECT itemset, quarter_start, freq, freq / n AS support,
    lag(freq / n) OVER (PARTITION BY itemset ORDER BY quarter_start) AS previous_support,
    freq >= 10 AND 100 * freq >= n AS frequent
FROM series
"""


def liked_item_sets(
    spark: SparkSession, tables: str, support: Support = Support(0.005, at_least=5)
) -> DataFrame:
    """Mine sets of films that are frequently liked together, as candidates for bundles.

    Each user's basket contains the films they rated four stars or higher. Returns
    ``(item_ids, k, freq, support)``.
    """
    ratings = filter_valid_ratings(read_table(spark, tables, "ratings"))
    likes = (
        ratings.where(col("pref") >= LIKE_THRESHOLD)
        .select(*USER_ITEM_KEY)
        .toDF("basket", "item")
    )
    itemsets = Search.of_entries(likes, support).itemsets(support)
    return itemsets.withColumnRenamed("itemset", "item_ids")


LIKED_ITEM_SETS_SQL = f"""
WITH {sql.deduplicated_ratings_cte()}, likes AS (SELECT list(item_id) AS items FROM r WHERE pref >= 4 GROUP BY user_id),
{sql.frequent_itemsets_cte("likes", "freq >= 5 AND 200 * freq >= n")}
SELECT itemset AS item_ids, k, freq, support FROM frequent
"""


def rating_sequences(
    spark: SparkSession, tables: str, support: Support = Support(0.01, at_least=10)
) -> DataFrame:
    """Mine frequent sequences of films, ordered by when each user first rated them.

    Unlike co-occurrence, sequences can distinguish a sequel from the original. Returns
    ``(item_ids, k, freq, support)``.
    """
    ratings = filter_timestamped_ratings(read_table(spark, tables, "ratings"))
    return frequent_sequences(
        ratings.groupBy(*USER_ITEM_KEY).agg(F.min("rated_at").alias("at")), support
    )


RATING_SEQUENCES_SQL = f"""
WITH RECURSIVE firsts AS (
    SELECT user_id, item_id, min(rated_at) AS seen
    FROM ratings WHERE {sql.VALID_RATING_FILTER} AND rated_at IS NOT NULL GROUP BY ALL),
size AS (SELECT count(DISTINCT user_id) AS n FROM firsts),
followed AS (
    SELECT user_id, [item_id] AS item_ids, seen FROM firsts
    UNION ALL
    SELECT user_id, list_append(item_ids, item_id), firsts.seen
    FROM followed JOIN firsts USING (user_id), size
    WHERE firsts.seen > followed.seen AND len(item_ids) < 8
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= greatest(10, n / 100))
SELECT item_ids, len(item_ids)::INT AS k, count(*) AS freq, freq / n AS support
FROM followed, size WHERE len(item_ids) > 1 GROUP BY item_ids, n
"""
