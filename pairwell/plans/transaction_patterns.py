"""Pattern mining on the dense transaction dataset, with a default minimum support of 85%."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, sort_array

from pairwell.operators.itemsets import lattice, reports
from pairwell.operators.itemsets.mining import Search, frequent_itemsets
from pairwell.operators.itemsets.support import Support, item_report, filter_items
from pairwell.plans import sql_parts as sql
from pairwell.plans.inputs import DENSE_SUPPORT, load_transactions
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_table


def item_support(
    spark: SparkSession, tables: str, support: Support = DENSE_SUPPORT
) -> DataFrame:
    """Compute the support of every item and flag the frequent ones.

    Shows how close each item is to the threshold. Returns
    ``(item_code, freq, occurrences, support, min_count, frequent)``; only ``occurrences`` counts
    duplicates within a transaction.
    """
    return item_report(load_transactions(spark, tables), support)


ITEM_SUPPORT_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT item_code, count(DISTINCT line_id) AS freq, count(*) AS occurrences, freq / n AS support,
    (85 * n + 99) // 100 AS min_count, freq >= min_count AS frequent
FROM (SELECT line_id, unnest(tokens) AS item_code FROM tx), (SELECT count(*) AS n FROM tx)
GROUP BY item_code, n
"""


def filtered_transactions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    support: Support = DENSE_SUPPORT,
) -> DataFrame:
    """Write the transactions with infrequent items removed, as compact input for mining.

    Transactions that become empty are retained to preserve support values. Returns
    ``(line_id, item_codes, n_dropped)``.
    """
    transactions = load_transactions(spark, tables).select(
        "line_id", "items", size("items").alias("before")
    )
    filtered = filter_items(
        transactions, Search.at(transactions, support).items
    ).select(
        "line_id",
        sort_array("items").alias("item_codes"),
        (col("before") - size("items")).alias("n_dropped"),
    )
    return overwrite_table(
        filtered, output or new_temp_path(spark, "filtered-transactions")
    )


FILTERED_TRANSACTIONS_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE}
SELECT line_id, list_sort(list_intersect(items, vocabulary)) AS item_codes,
    (len(items) - len(item_codes))::INT AS n_dropped
FROM tx, (SELECT coalesce(list(itemset[1]), []) AS vocabulary FROM frequent WHERE k = 1)
"""


def itemset_candidates(
    spark: SparkSession, tables: str, support: Support = DENSE_SUPPORT
) -> DataFrame:
    """List each candidate of a level-wise search with its status, to identify near misses.

    Returns ``(itemset, k, status, freq)``. A ``pruned`` candidate has an infrequent subset and does
    not need to be counted, so its ``freq`` is null.
    """
    return lattice.classify_candidates(load_transactions(spark, tables), support)


_PATTERNS = """
reduced AS (
    SELECT line_id, list_sort(list_intersect(items, vocabulary)) AS items
    FROM tx, (SELECT coalesce(list(itemset[1]), []) AS vocabulary FROM frequent WHERE k = 1)),
patterns AS (SELECT items, count(*) AS copies FROM reduced GROUP BY ALL)"""

ITEMSET_CANDIDATES_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE}, {_PATTERNS},
unions AS (
    SELECT DISTINCT list_sort(list_distinct(x.itemset || y.itemset)) AS joined, k + 1 AS size
    FROM frequent x JOIN frequent y USING (k) WHERE len(joined) = size AND size <= 8),
checked AS (
    SELECT joined, size, count(*) < size AS pruned, max(n) AS n
    FROM unions JOIN frequent ON k = size - 1 AND list_has_all(joined, itemset)
    GROUP BY joined, size),
counted AS (
    SELECT joined, sum(copies)::BIGINT AS freq
    FROM (FROM checked WHERE NOT pruned) JOIN patterns ON list_has_all(items, joined) GROUP BY ALL)
SELECT joined AS itemset, size AS k,
    CASE WHEN pruned THEN 'pruned' WHEN {sql.DENSE_SUPPORT_FILTER} THEN 'frequent' ELSE 'infrequent' END AS status,
    CASE WHEN NOT pruned THEN coalesce(freq, 0) END AS freq
FROM checked LEFT JOIN counted USING (joined)
"""


def closed_maximal_itemsets(
    spark: SparkSession, tables: str, support: Support = DENSE_SUPPORT
) -> DataFrame:
    """Find the closed frequent itemsets and flag those that are maximal.

    The closed itemsets determine the count of every frequent itemset, and the maximal ones
    determine which itemsets are frequent. Returns ``(itemset, k, freq, maximal)``.
    """
    return lattice.closed_itemsets(
        frequent_itemsets(load_transactions(spark, tables), support)
    )


CLOSED_MAXIMAL_ITEMSETS_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE}
SELECT s.itemset, s.k, s.freq, count(larger.k) = 0 AS maximal
FROM frequent s
LEFT JOIN frequent larger ON larger.k > s.k AND list_has_all(larger.itemset, s.itemset)
GROUP BY s.itemset, s.k, s.freq HAVING max(larger.freq) IS DISTINCT FROM s.freq
"""


def support_sweep(
    spark: SparkSession, tables: str, percents: Sequence[int] = (80, 85, 90, 95)
) -> DataFrame:
    """Report the itemset count and transaction coverage at each support threshold.

    Useful for choosing a minimum support. Returns ``(min_percent, k, n_itemsets, n_covered)`` for
    every threshold and itemset size, with zeros for empty levels.
    """
    return reports.sweep_support(load_transactions(spark, tables), percents)


SUPPORT_SWEEP_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}, {sql.frequent_itemsets_cte("tx", "100 * freq >= 80 * n")}, {_PATTERNS},
best AS (
    SELECT items, copies, k, n, max(freq) AS freq
    FROM patterns JOIN frequent ON list_has_all(items, itemset) GROUP BY ALL)
SELECT min_percent, size::INT AS k,
    (SELECT count(*) FROM frequent WHERE k = size AND 100 * freq >= min_percent * n) AS n_itemsets,
    (SELECT coalesce(sum(copies), 0)::BIGINT FROM best
        WHERE k = size AND 100 * freq >= min_percent * n) AS n_covered
FROM (SELECT unnest([80, 85, 90, 95]) AS min_percent), range(1, 9) sizes(size)
"""


def unusual_transactions(
    spark: SparkSession, tables: str, support: Support = DENSE_SUPPORT
) -> DataFrame:
    """Score each transaction by the frequent itemsets it contains, to detect corrupt records.

    Returns ``(line_id, n_held, typicality)``. Typicality is 1 if the transaction contains every
    frequent itemset and 0 if it contains none.
    """
    return reports.score_typicality(
        load_transactions(spark, tables).select("line_id", "items"), support
    )


UNUSUAL_TRANSACTIONS_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE}, {_PATTERNS},
held AS (
    SELECT items, count(*) AS n_held, sum(freq) AS total
    FROM patterns JOIN frequent ON list_has_all(items, itemset) GROUP BY ALL)
SELECT line_id, coalesce(n_held, 0) AS n_held,
    coalesce(total, 0) / (SELECT sum(freq) FROM frequent) AS typicality
FROM reduced LEFT JOIN held USING (items)
"""
