"""Common table expressions (CTEs) shared by the jobs' ``*_SQL`` statements.

These reference implementations follow the definitions directly and are not designed to scale.
"""

VALID_RATING_FILTER = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(pref)"

RATING_LINES_CTE = r"""
fields AS (SELECT *, regexp_split_to_array(raw_line, '[\t,]|::') AS f FROM rating_lines),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END item_id,
        CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(f[3] AS DOUBLE) END AS pref
    FROM fields),
parsed AS (
    SELECT *, CASE
        WHEN trim(raw_line, ' ') = '' THEN 'blank'
        WHEN len(f) < 3 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN item_id IS NULL THEN 'bad_item'
        WHEN isfinite(pref) THEN 'ok'
        ELSE 'bad_pref' END AS status
    FROM typed)"""

TRANSACTIONS_CTE = """
tx AS (
    SELECT line_id, file_name, words[1] AS tid, words[2:] AS tokens,
        list_sort(list_distinct(words[2:])) AS items
    FROM (SELECT *, string_split(rtrim(raw_line, ' '), ' ') AS words FROM transaction_lines))"""

BASKETS_CTE = """
b AS (SELECT *, list_sort(list_distinct(coalesce(item_codes, []))) AS items FROM baskets)"""

WATCHES_CTE = """
watches AS (
    SELECT watch_id, list_distinct(coalesce(item_codes, [])) AS itemset FROM watched_itemsets)"""

REQUESTS_CTE = """
requests AS (
    SELECT DISTINCT user_id, item_id FROM test_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

LATEST_CHANGES_CTE = """
latest AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        AND (op = 'delete' OR (op = 'upsert' AND isfinite(pref)))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1)"""


def half_star_sql(mean_expr: str) -> str:
    """Build a SQL expression that rounds a mean to one decimal, then up to a half-star score."""
    return f"ceil(floor(({mean_expr}) * 10 + 0.5) / 5) / 2 + 0.0"


def deduplicated_ratings_cte(name: str = "r", source: str = "ratings") -> str:
    """Build a CTE that keeps the maximum valid rating per user and item."""
    return f"""
{name} AS (
    SELECT user_id, item_id, max(pref) AS pref, count(*) AS n_rows
    FROM {source} WHERE {VALID_RATING_FILTER} GROUP BY ALL)"""


def matrix(name: str = "co", source: str = "r", term: str = "1") -> str:
    """Build a CTE for the co-occurrence matrix, summing ``term`` over users for each item pair."""
    return f"""
{name} AS (
    SELECT a.item_id, z.item_id AS other_id, sum({term})::BIGINT AS n
    FROM {source} a JOIN {source} z USING (user_id) GROUP BY ALL)"""


def scores(name: str = "scores", profiles: str = "r", model: str = "co") -> str:
    """Build a CTE that scores each user's unrated items."""
    return f"""
{name} AS (
    SELECT *, weighted_sum / weight AS mean, {half_star_sql("weighted_sum / weight")} AS score
    FROM (
        SELECT user_id, other_id AS item_id, sum(n * pref) AS weighted_sum, sum(n)::BIGINT AS weight
        FROM {profiles} JOIN {model} USING (item_id) GROUP BY user_id, other_id
    ) ANTI JOIN {profiles} USING (user_id, item_id))"""


def top_lists_cte(name: str = "lists", source: str = "scores") -> str:
    """Build a CTE that selects each user's top ten items by score."""
    return f"""
{name} AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, weight DESC, item_id)::INT
            AS place,
        item_id, score, weight
    FROM {source} QUALIFY place <= 10)"""


MODEL_CTE = f"{deduplicated_ratings_cte()}, {matrix()}, raters AS (SELECT item_id, count(*) AS raters FROM r GROUP BY ALL)"
SCORES_CTE = f"{MODEL_CTE}, {scores()}"
TOP_LISTS_CTE = f"{SCORES_CTE}, {top_lists_cte()}"


def frequent_itemsets_cte(
    source: str, condition: str, name: str = "frequent", group: str = "0"
) -> str:
    """Build CTEs that mine itemsets of up to 8 items meeting ``condition``.

    Each level extends a basket's frequent itemsets with each of its items that sorts later.
    The final CTE has the columns ``(grp, itemset, k, freq, n, support)``.
    """
    ctes = [
        f"{name}_sizes AS (SELECT {group} AS grp, count(*) AS n FROM {source} GROUP BY ALL)",
        f"""{name}_items AS (
            SELECT grp, list(item) AS vocabulary
            FROM (
                SELECT grp, item, count(*) AS freq
                FROM (SELECT {group} AS grp, unnest(items) AS item FROM {source}) GROUP BY ALL
            ) JOIN {name}_sizes USING (grp) WHERE {condition} GROUP BY grp)""",
        f"""{name}_held0 AS MATERIALIZED (
            SELECT grp, common, common[1:0] AS itemset, count(*) AS copies
            FROM (
                SELECT grp, list_sort(list_intersect(items, vocabulary)) AS common
                FROM {source} JOIN {name}_items ON grp = {group}
            ) GROUP BY ALL)""",
    ]
    for k in range(1, 9):
        ctes.append(
            f"""
{name}_tried{k} AS MATERIALIZED (
    SELECT grp, common, list_append(itemset, item) AS itemset, copies
    FROM (SELECT *, unnest(common) AS item FROM {name}_held{k - 1})
    WHERE len(itemset) = 0 OR item > itemset[-1]),
{name}_level{k} AS MATERIALIZED (
    SELECT grp, itemset, {k} AS k, freq, n, freq / n AS support
    FROM (SELECT grp, itemset, sum(copies)::BIGINT AS freq FROM {name}_tried{k} GROUP BY ALL)
    JOIN {name}_sizes USING (grp) WHERE {condition}),
{name}_held{k} AS (FROM {name}_tried{k} SEMI JOIN {name}_level{k} USING (grp, itemset))"""
        )
    levels = " UNION ALL ".join(f"FROM {name}_level{k}" for k in range(1, 9))
    return ",\n".join([*ctes, f"{name} AS MATERIALIZED ({levels})"])


DENSE_SUPPORT_FILTER = "100 * freq >= 85 * n"
SPARSE_SUPPORT_FILTER = "freq >= 10 AND 200 * freq >= n"
DENSE_ITEMSETS_CTE = (
    f"{TRANSACTIONS_CTE}, {frequent_itemsets_cte('tx', DENSE_SUPPORT_FILTER)}"
)
SPARSE_ITEMSETS_CTE = (
    f"{BASKETS_CTE}, {frequent_itemsets_cte('b', SPARSE_SUPPORT_FILTER)}"
)
SELECT_ITEMSETS = "SELECT itemset, k, freq, support FROM frequent"
