"""Recommender and itemset mining jobs that read and write text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairwell.functions.itemsets import format_itemset_line
from pairwell.functions.ratings import format_recommendation_line
from pairwell.operators.itemsets.mining import MAX_SIZE, Search
from pairwell.operators.itemsets.resuming import mine_resumably
from pairwell.operators.itemsets.support import Support
from pairwell.operators.parsing import parse_transaction_lines, split_rating_lines
from pairwell.operators.recommender.scoring import recommend
from pairwell.plans import sql_parts as sql
from pairwell.plans.inputs import DENSE_SUPPORT
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import (
    overwrite_quarantine,
    overwrite_text,
    require_no_levels,
    write_raw_lines,
    write_itemset_levels,
)
from pairwell.sources.tables import read_table
from pairwell.sources.text import read_itemset_levels, read_lines, read_recommendations


def recommend_files(
    spark: SparkSession,
    training: str,
    output: str,
    strict: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Score every unrated item from rating files and write ``user:item:score`` lines to ``output``.

    Duplicate lines each count toward the co-occurrence matrix. Invalid lines are written to a
    Parquet table at ``quarantine``, by default next to the output. In ``strict`` mode they fail the
    run before anything is written. Returns the written lines.
    """
    ratings, rejected = split_rating_lines(read_lines(spark, training), strict)
    overwrite_quarantine(rejected, quarantine or f"{output.rstrip('/')}-quarantine")
    scores = recommend(ratings, count_repeats=True)
    overwrite_text(scores.select(format_recommendation_line()), output)
    return read_recommendations(spark, output)


def mine_files(
    spark: SparkSession,
    source: str,
    output: str,
    support: Support = DENSE_SUPPORT,
    max_size: int = MAX_SIZE,
    min_partitions: int = 0,
    resumable: bool = False,
) -> DataFrame:
    """Mine transaction files and write ``a,b:support`` lines to ``output/result-<size>``.

    Single-item counts include duplicates within a line, so their support can exceed 1. Fails
    without writing if a result directory exists, unless the run is ``resumable`` and continues a
    previous run on the same input. Resumable runs require one pass per itemset size.
    """
    lines = read_lines(spark, source, min_partitions)
    if resumable:
        return mine_resumably(lines, output, support, max_size, as_text=True)
    require_no_levels(spark, output, max_size)
    transactions = parse_transaction_lines(lines)
    itemsets = Search.at(transactions, support, counted="tokens").itemsets(
        support, max_size
    )
    write_itemset_levels(itemsets, output, max_size)
    return itemsets


def recommend_from_text(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Restore the archived rating lines to text files and run the recommender on them.

    Runs ``recommend_files`` end to end on the ``rating_lines`` table. Returns
    ``(user_id, item_id, score, out_line)``, read back from the text output.
    """
    output = output or new_temp_path(spark, "recommend-from-text")
    training = _restore_files(spark, tables, "rating_lines", output)
    return recommend_files(spark, training, f"{output}/recommendations")


RECOMMEND_FROM_TEXT_SQL = f"""
WITH {sql.RATING_LINES_CTE}, {sql.deduplicated_ratings_cte(source="parsed")}, {sql.matrix(term="a.n_rows * z.n_rows")},
{sql.scores()}
SELECT user_id, item_id, score, printf('%d:%d:%.1f', user_id, item_id, score) AS out_line
FROM scores
"""


def frequent_itemsets_from_text(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Restore the archived transaction lines to text files and mine them at 85% support.

    Runs ``mine_files`` end to end on the ``transaction_lines`` table. Returns the written itemsets
    as ``(itemset, k, freq, support)``.
    """
    output = output or new_temp_path(spark, "itemsets-from-text")
    require_no_levels(spark, output, MAX_SIZE)
    return mine_files(
        spark, _restore_files(spark, tables, "transaction_lines", output), output
    )


FREQUENT_ITEMSETS_FROM_TEXT_SQL = f"""
WITH {sql.DENSE_ITEMSETS_CTE},
occurrences AS (
    SELECT item, count(*) AS freq, (SELECT count(*) FROM tx) AS n
    FROM (SELECT unnest(tokens) AS item FROM tx) GROUP BY item)
{sql.SELECT_ITEMSETS} WHERE k > 1
UNION ALL SELECT [item], 1, freq, freq / n FROM occurrences WHERE {sql.DENSE_SUPPORT_FILTER}
"""


def frequent_itemsets_text_resume(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    first_run_size: int = 4,
    min_partitions: int = 0,
) -> DataFrame:
    """Mine the restored transaction files to text output in two runs, simulating a restart.

    The first run stops after level ``first_run_size``, and the second resumes from there. Returns
    the rows of ``frequent_itemsets_from_text``, each with the ``out_line`` written for it.
    """
    output = output or new_temp_path(spark, "itemsets-resumed")
    source = _restore_files(spark, tables, "transaction_lines", output)
    mine = partial(
        mine_files, spark, source, output, min_partitions=min_partitions, resumable=True
    )
    mine(max_size=first_run_size)
    return mine().withColumn("out_line", format_itemset_line())


FREQUENT_ITEMSETS_TEXT_RESUME_SQL = f"""
SELECT *, array_to_string(itemset, ',') || ':' || support AS out_line
FROM ({FREQUENT_ITEMSETS_FROM_TEXT_SQL})
"""


def itemset_lines(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run ``frequent_itemsets_from_text`` and read back its text output.

    Returns ``(k, items, support)``, one row per line, as a downstream consumer of the files would
    read it.
    """
    output = output or new_temp_path(spark, "itemset-lines")
    frequent_itemsets_from_text(spark, tables, output)
    return read_itemset_levels(spark, output, MAX_SIZE)


ITEMSET_LINES_SQL = f"""
SELECT k, array_to_string(itemset, ',') AS items, support FROM ({FREQUENT_ITEMSETS_FROM_TEXT_SQL})
"""


def _restore_files(spark: SparkSession, tables: str, name: str, output: str) -> str:
    text_dir = f"{output}/{name}"
    write_raw_lines(read_table(spark, tables, name), text_dir)
    return text_dir
