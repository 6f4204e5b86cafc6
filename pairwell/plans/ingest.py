"""Ingestion and data quality audits for rating and transaction files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, sort_array

from pairwell.operators import parsing
from pairwell.plans import sql_parts as sql
from pairwell.sources.folders import new_temp_path
from pairwell.sources.sinks import overwrite_quarantine, overwrite_table
from pairwell.sources.tables import read_table


def load_rating_lines(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Parse numbered lines into ``output/ratings``, routing invalid ones to ``output/quarantine``.

    Overwrites both tables. In ``strict`` mode, an invalid line fails the run before any write.
    """
    ratings, invalid_lines = parsing.split_rating_lines(lines, strict)
    overwrite_quarantine(invalid_lines, f"{output}/quarantine")
    return overwrite_table(ratings, f"{output}/ratings")


def load_transaction_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse numbered lines into IDs and item lists, and overwrite the table at ``output``."""
    transactions = parsing.parse_transaction_lines(lines).select(
        "line_id",
        "tid",
        sort_array("items").alias("item_codes"),
        size("tokens").alias("n_tokens"),
    )
    return overwrite_table(transactions, output)


def ratings_ingest(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the rating lines into a typed table and quarantine the invalid ones.

    Downstream jobs need not parse text, and malformed lines are retained without failing them.
    Returns ``(line_id, user_id, item_id, pref)`` for every valid line, including duplicates.
    """
    lines = read_table(spark, tables, "rating_lines")
    return load_rating_lines(lines, output or new_temp_path(spark, "ratings"), strict)


RATINGS_INGEST_SQL = f"""
WITH {sql.RATING_LINES_CTE} SELECT line_id, user_id, item_id, pref FROM parsed WHERE status = 'ok'
"""


def rating_files_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid and malformed lines in each rating file by parse status.

    Run this before a strict load. Returns ``(file_name, status, n_lines, first_line_id)``, where
    the status is ``ok`` or the line's first validation error.
    """
    return parsing.audit_rating_lines(read_table(spark, tables, "rating_lines"))


RATING_FILES_AUDIT_SQL = f"""
WITH {sql.RATING_LINES_CTE}
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM parsed GROUP BY ALL
"""


def transactions_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the transaction lines into a table of IDs and item lists.

    Blank lines also produce a row, because every line counts towards support. Returns
    ``(line_id, tid, item_codes, n_tokens)``, with the sorted distinct items and the item count
    including duplicates.
    """
    lines = read_table(spark, tables, "transaction_lines")
    return load_transaction_lines(lines, output or new_temp_path(spark, "transactions"))


TRANSACTIONS_INGEST_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT line_id, tid, items AS item_codes, len(tokens)::INT AS n_tokens FROM tx
"""


def transaction_files_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit transaction files for empty lines, empty or duplicate items, and duplicate IDs.

    None of these raises an error, but each affects the support of every itemset. Returns one row
    per file with line counts and the maximum number of tokens per line.
    """
    return parsing.audit_transaction_lines(
        read_table(spark, tables, "transaction_lines")
    )


TRANSACTION_FILES_AUDIT_SQL = f"""
WITH {sql.TRANSACTIONS_CTE}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (len(tokens) = 0) AS no_items,
    count(*) FILTER (list_contains(tokens, '')) AS empty_item,
    count(*) FILTER (len(items) < len(tokens)) AS repeated_item,
    count(*) FILTER (tid <> '' AND uses > 1) AS shared_tid,
    max(len(tokens))::INT AS max_tokens
FROM (SELECT *, count(*) OVER (PARTITION BY tid) AS uses FROM tx) GROUP BY ALL
"""
