"""The recommender's co-occurrence matrix: the number of users who rated each pair of items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from pairwell.scale.joins import many_to_many_join
from pairwell.scale.pairs import generate_group_pairs
from pairwell.scale.pinning import Materialized, pin, wrap_stored_table
from pairwell.sources.sinks import read_complete_table, overwrite_table

CELL_KEY = ["item_id", "other_id"]
MODEL_SCHEMA = "item_id bigint, other_id bigint, n bigint"

# Estimated pairs per item of a changed user, used to choose the number of tasks.
_PAIRS_PER_STEP = 4


def on_diagonal() -> Column:
    """Return a predicate for diagonal cells, whose count is the item's number of raters."""
    return col("item_id") == col("other_id")


def pair_counts(ratings: Materialized, diagonal: bool = False) -> DataFrame:
    """Compute the matrix's upper triangle (``item_id < other_id``), optionally with the diagonal."""
    pairs = generate_group_pairs(ratings, "user_id", col("item_id"), diagonal)
    return pairs.toDF(*CELL_KEY).groupBy(*CELL_KEY).agg(count("*").alias("n"))


def co_rating_terms(
    ratings: Materialized, value_col: str, diagonal: bool = False
) -> DataFrame:
    """Return one row per user and co-rated item pair; callers should aggregate by cell immediately.

    ``own`` and ``other`` hold the ``value_col`` values of the two ratings.
    """
    pairs = generate_group_pairs(
        ratings, "user_id", struct("item_id", value_col), diagonal
    )
    fields = ["low.item_id", "high.item_id", f"low.{value_col}", f"high.{value_col}"]
    return pairs.select(*fields).toDF(*CELL_KEY, "own", "other")


def symmetrize(triangle: DataFrame) -> DataFrame:
    """Expand one triangle into the full symmetric matrix in a single pass."""
    cell = struct("item_id", "other_id")
    transposed = struct(
        col("other_id").alias("item_id"), col("item_id").alias("other_id")
    )
    cells = when(on_diagonal(), array(cell)).otherwise(array(cell, transposed))
    return triangle.select(
        inline(cells), *[name for name in triangle.columns if name not in CELL_KEY]
    )


def cooccurrence(ratings: Materialized) -> DataFrame:
    """Compute the full co-occurrence matrix."""
    return symmetrize(pair_counts(ratings, diagonal=True))


def cooccurrence_with_repeats(ratings: Materialized) -> DataFrame:
    """Compute the matrix plus ``n_with_repeats``, which counts each rating ``n_rows`` times."""
    upper_triangle = (
        co_rating_terms(ratings, "n_rows", diagonal=True)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n"),
            F.sum(col("own") * col("other")).alias("n_with_repeats"),
        )
    )
    return symmetrize(upper_triangle)


def fit_model(ratings: Materialized) -> Materialized:
    """Build the matrix and materialize it for scoring."""
    return pin(cooccurrence(ratings))


def save_model(ratings: Materialized, path: str) -> None:
    """Build the matrix and write it to ``path``, overwriting any existing one."""
    overwrite_table(cooccurrence(ratings), path)


def load_model(spark: SparkSession, path: str) -> Materialized:
    """Load a saved matrix for scoring; fails if it is missing or partially written."""
    return wrap_stored_table(read_complete_table(spark, path, MODEL_SCHEMA))


def cooccurrence_delta(item_deltas: Materialized) -> DataFrame:
    """Compute the count delta for each cell when users add or remove items.

    ``item_deltas`` has one row ``(user_id, item_id, step)`` for every item of those users, with 1
    if added, -1 if removed and 0 if unchanged. Only pairs with an added or removed item are
    processed, so the cost scales with the size of the change. Unchanged cells are omitted.
    """
    delta = col("step")
    other_delta = col("other_step")
    changed_items = item_deltas.spread(_PAIRS_PER_STEP * item_deltas.rows).where(
        delta != 0
    )
    other_items = item_deltas.renamed(item_id="other_id", step="other_step")
    # Two items that were both added or both removed match twice in the join, so keep one ordering.
    # An added item and a removed item never co-occurred.
    should_count = (other_delta == 0) | (
        (other_delta == delta) & (col("item_id") <= col("other_id"))
    )
    upper_triangle = (
        many_to_many_join(changed_items, other_items, ["user_id"])
        .where(should_count)
        .groupBy(
            least(*CELL_KEY).alias("item_id"), greatest(*CELL_KEY).alias("other_id")
        )
        .agg(F.sum(delta).alias("n"))
    )
    return symmetrize(upper_triangle.where(col("n") != 0))
