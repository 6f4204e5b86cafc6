"""Incremental updates to stored results, without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.itemsets.resuming import mine_resumably
from pairwell.operators.itemsets.support import Support
from pairwell.operators.itemsets.upkeep import ItemsetStore
from pairwell.operators.recommender import changes
from pairwell.operators.recommender.lists import diff_lists, top_lists
from pairwell.operators.recommender.ratings import kept_ratings
from pairwell.plans import inputs
from pairwell.plans import sql_parts as sql
from pairwell.scale.pinning import pin
from pairwell.sources.folders import new_temp_path
from pairwell.sources.tables import read_table

_MERGED = f"""{sql.LATEST_CHANGES_CTE},
merged AS (
    SELECT user_id, item_id, coalesce(latest.pref, r.pref) AS pref,
        CASE WHEN op IS NULL THEN 'kept' WHEN r.pref IS NULL THEN 'inserted' ELSE 'updated' END
            AS origin
    FROM r FULL JOIN latest USING (user_id, item_id) WHERE op IS DISTINCT FROM 'delete')"""


def ratings_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the ratings, merge in the change log and return the current ratings.

    Invalid changes are quarantined, and the merge is idempotent. Returns
    ``(user_id, item_id, pref, origin)``.
    """
    store = _load_rating_store(
        spark, tables, output or new_temp_path(spark, "rating-store")
    )
    store.merge(read_table(spark, tables, "rating_changes"))
    return store.ratings()


RATINGS_MERGE_SQL = f"WITH {sql.deduplicated_ratings_cte()}, {_MERGED} FROM merged"


def cooccurrence_update(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the co-occurrence matrix, apply the change log and return the changed cells.

    Only pairs involving changed ratings are counted. Returns ``(item_id, other_id, old_n, new_n)``;
    a rerun with the same ``output`` returns no rows.
    """
    output = output or new_temp_path(spark, "matrix-store")
    store = _load_rating_store(spark, tables, output)
    matrix = changes.matrix_table(spark, f"{output}/matrix")
    changes.update_matrix(matrix, store)
    store.merge(read_table(spark, tables, "rating_changes"))
    return changes.update_matrix(matrix, store)


COOCCURRENCE_UPDATE_SQL = f"""
WITH {sql.MODEL_CTE}, {_MERGED}, {sql.matrix("new_co", "merged")}
SELECT item_id, other_id, coalesce(co.n, 0) AS old_n, coalesce(new_co.n, 0) AS new_n
FROM co FULL JOIN new_co USING (item_id, other_id) WHERE old_n <> new_n
"""


def top_recommendations_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the top-N lists for serving, apply the change log and write only the changed entries.

    A rating change updates the matrix and so can affect any user's list, but most entries are
    unchanged and writes to a serving store are expensive. Returns the old and new item and score
    for each changed ``(user_id, place)``.
    """
    output = output or new_temp_path(spark, "serving-store")
    store = _load_rating_store(spark, tables, output)
    serving = changes.serving_table(spark, f"{output}/serving")
    matrix = changes.matrix_table(spark, f"{output}/matrix")

    def recompute_top_lists() -> DataFrame:
        changes.update_matrix(matrix, store)
        return top_lists(pin(store.ratings().drop("origin")), pin(matrix.read()))

    if serving.latest() < 0:
        serving.replace(0, recompute_top_lists())
    store.merge(read_table(spark, tables, "rating_changes"))
    differences = pin(diff_lists(serving.read(), recompute_top_lists())).frame
    changes.apply_differences(serving, differences)
    return differences


TOP_RECOMMENDATIONS_REFRESH_SQL = f"""
WITH {sql.TOP_LISTS_CTE}, {_MERGED}, {sql.matrix("new_co", "merged")},
{sql.scores("new_scores", "merged", "new_co")}, {sql.top_lists_cte("new_lists", "new_scores")}
SELECT user_id, place, o.item_id AS old_item_id, o.score AS old_score,
    w.item_id AS new_item_id, w.score AS new_score
FROM lists o FULL JOIN new_lists w USING (user_id, place)
WHERE o.item_id IS DISTINCT FROM w.item_id OR o.score IS DISTINCT FROM w.score
"""


def frequent_itemsets_append(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    batch_from: str = "2024-10-01",
) -> DataFrame:
    """Save the itemsets of baskets received before a cutoff date, then update them with the rest.

    With the same ``output``, a later ``batch_from`` appends the next batch, and an unchanged one
    picks up baskets added to the batch since the last run. Returns
    ``(itemset, old_freq, new_freq, status)``, where status is ``kept``, ``added`` or ``dropped``.
    """
    folder = output or new_temp_path(spark, "itemset-store")
    store = ItemsetStore(spark, folder, inputs.SPARSE_SUPPORT)
    return store.append(
        inputs.load_baskets(spark, tables), datetime.fromisoformat(batch_from)
    )


FREQUENT_ITEMSETS_APPEND_SQL = f"""
WITH {sql.SPARSE_ITEMSETS_CTE},
earlier AS (FROM b WHERE received_at < TIMESTAMP '2024-10-01'),
{sql.frequent_itemsets_cte("earlier", sql.SPARSE_SUPPORT_FILTER, "saved")},
either AS (
    SELECT itemset,
        CASE WHEN saved.k IS NULL THEN 'added' WHEN frequent.k IS NULL THEN 'dropped'
            ELSE 'kept' END AS status
    FROM saved FULL JOIN frequent USING (itemset))
SELECT itemset, count(*) FILTER (received_at < TIMESTAMP '2024-10-01') AS old_freq,
    count(*) AS new_freq, status
FROM either JOIN b ON list_has_all(items, itemset) GROUP BY ALL
"""


def frequent_itemsets_resume(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    support: Support = Support(0.9),
    first_run_size: int = 3,
) -> DataFrame:
    """Mine the transactions in two runs, the second resuming from the levels saved by the first.

    The first run stops after level ``first_run_size`` to simulate an interruption.
    Returns ``(itemset, k, freq, support)`` from the per-level directories.
    """
    output = output or new_temp_path(spark, "itemset-levels")
    lines = read_table(spark, tables, "transaction_lines")
    mine_resumably(lines, output, support, first_run_size)
    return mine_resumably(lines, output, support)


FREQUENT_ITEMSETS_RESUME_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}, {sql.frequent_itemsets_cte("tx", "100 * freq >= 90 * n")} {sql.SELECT_ITEMSETS}
"""


def _load_rating_store(
    spark: SparkSession, tables: str, folder: str
) -> changes.RatingStore:
    store = changes.RatingStore(spark, folder)
    if store.states.latest() < 0:
        store.load(kept_ratings(read_table(spark, tables, "ratings")))
    return store
