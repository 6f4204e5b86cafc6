"""Grow frequent itemsets by *prefix class*: same-size itemsets that differ only in the last item.

Any larger frequent itemset is a class's common prefix plus several of its last items. A basket can
therefore be reduced to *branches* ``(path, rest, copies)``: a prefix that it contains, and the last
items that it also contains. Identical branches are merged, leaving far fewer rows than baskets, and
each pass narrows the branches of the previous pass instead of rescanning the baskets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from pairwell.functions.itemsets import slice_after, append_item, contains_all
from pairwell.scale.joins import many_to_many_join
from pairwell.scale.limits import ROWS_PER_TASK
from pairwell.scale.pinning import Materialized, pin

# A pass covers more itemset sizes while their total cost is within this multiple of the first's.
_LOOK_AHEAD_COST = 4
# Maximum number of itemset sizes covered by one pass.
_MAX_PASS_DEPTH = 6


def root_branches(deduped_baskets: Materialized, by: Sequence[str]) -> DataFrame:
    """Create one branch per item for each basket with more than two items."""
    baskets = deduped_baskets.spread(deduped_baskets.metrics["pairs"]).where(
        size("items") > 2
    )
    return baskets.withColumn("item", explode("items")).select(
        *by, array("item").alias("path"), col("items").alias("rest"), "copies"
    )


def narrow_branches(
    branches: DataFrame, path_length: int, level: Materialized, by: Sequence[str]
) -> Materialized:
    """Project branches with paths of ``path_length`` onto the prefix classes of a deeper ``level``.

    The result's metrics are ``longest``, the maximum size of ``rest``, and ``costs``, the number of
    combinations for each subsequent itemset size.
    """
    prefix = expr("slice(path, 1, size(path) - 1) AS prefix")
    # The size of a prefix class is bounded by the number of frequent items.
    last_items = sort_array(collect_list(element_at("path", -1))).alias("lasts")
    prefix_classes = (
        level.frame.groupBy(*by, "n", prefix)
        .agg(last_items)
        .where(size("lasts") > 1)
        .withColumn("path", F.slice("prefix", 1, path_length))
        .withColumn("onward", slice_after("prefix", lit(path_length - 1)))
    )
    extensions = array_intersect("lasts", "rest").alias("rest")
    narrowed = (
        many_to_many_join(
            branches.drop("n"), level.reduced_to(prefix_classes), [*by, "path"]
        )
        .where(contains_all("rest", "onward"))
        .select(*by, "n", col("prefix").alias("path"), extensions, "copies")
        .where(size("rest") > 1)
        .groupBy(*by, "n", "path", "rest")
        .agg(F.sum("copies").alias("copies"))
    )
    costs = [_count_combinations(depth + 1) for depth in range(1, _MAX_PASS_DEPTH + 1)]
    return pin(narrowed, costs=array(*costs), longest=F.max(size("rest")))


def choose_pass_depth(branches: Materialized) -> int:
    """Return how many sizes a pass can cover within budget, without one row overloading a task."""
    spark = branches.spark
    costs = branches.metrics["costs"]
    max_extensions = branches.metrics["longest"]
    rows_per_task = ROWS_PER_TASK.of(spark)
    budget = max(
        rows_per_task * spark.sparkContext.defaultParallelism,
        _LOOK_AHEAD_COST * costs[0],
    )
    max_depth = min(_MAX_PASS_DEPTH, max_extensions - 1)
    for depth in range(1, max_depth):
        if (
            sum(costs[: depth + 1]) > budget
            or math.comb(max_extensions, depth + 2) > rows_per_task
        ):
            return depth
    return max_depth


def expand_combinations(branches: DataFrame, max_items: int) -> DataFrame:
    """Extend ``path`` by every combination of up to ``max_items`` items of ``rest``, in order."""
    other_columns = [name for name in branches.columns if name not in ("path", "rest")]
    # The trailing null is a sentinel that stops the extension: it leaves ``rest`` empty.
    candidates = posexplode(append_item("rest", lit(None))).alias("position", "next")
    path = when(isnull("next"), col("path")).otherwise(append_item("path", "next"))
    updated_columns = [
        path.alias("path"),
        slice_after("rest", col("position")).alias("rest"),
    ]
    for _ in range(max_items):
        branches = branches.select("*", candidates).select(
            *other_columns, *updated_columns
        )
    return branches


def _count_combinations(k: int) -> Column:
    """Return an aggregate that sums the number of ``k``-item combinations of ``rest``."""
    factors = [f"((size(rest) - {i}) / {i + 1})" for i in range(k)]
    return expr(f"sum({' * '.join(factors)})")
