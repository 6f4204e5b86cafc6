"""Support thresholds, item counts and basket item filtering."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from pairwell.functions.itemsets import append_item
from pairwell.scale.joins import lookup_join
from pairwell.scale.limits import INLINE_ITEMS
from pairwell.scale.pinning import Materialized, pin


@dataclass(frozen=True)
class Support:
    """Minimum support as a ``share`` of the baskets and a count, ``at_least``; both must be met.

    The share is evaluated as an exact decimal, so 85% of 20 baskets is exactly 17.
    """

    share: float = 0.0
    at_least: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1 or self.at_least < 1:
            raise ValueError(
                f"{self} needs a share from 0 to 1 and a count of at least 1"
            )

    def min_count(self, n_baskets: int) -> int:
        """Return the minimum count needed to be frequent among ``n_baskets`` baskets."""
        return max(self.at_least, ceil(self._exact_share * n_baskets))

    def is_met(self) -> Column:
        """Return a predicate for whether ``freq`` meets the threshold among ``n`` baskets."""
        freq = col("freq")
        return (freq >= self.at_least) & (freq >= col("n") * self._exact_share)

    @property
    def _exact_share(self) -> Decimal:
        return Decimal(str(self.share))


def count_items_and_baskets(
    baskets: DataFrame, by: Sequence[str] = (), column: str = "items"
) -> DataFrame:
    """Compute ``(*by, item, freq)`` in one pass; the row with a null item holds the basket count."""
    exploded = baskets.select(
        *by, explode(append_item(column, lit(None))).alias("item")
    )
    return exploded.groupBy(*by, "item").agg(count("*").alias("freq"))


def item_counts(
    baskets: DataFrame, by: Sequence[str] = (), column: str = "items"
) -> DataFrame:
    """Return ``(*by, item, freq, n)`` for every item, where ``n`` is the group's basket count."""
    is_total = isnull("item")
    counts = pin(
        count_items_and_baskets(baskets, by, column),
        n=F.max(when(is_total, col("freq"))),
    )
    items = counts.frame.where(~is_total)
    if not by:
        return items.withColumn("n", lit(counts.metrics["n"]).cast("bigint"))
    group_sizes = counts.frame.where(is_total).select(*by, col("freq").alias("n"))
    return lookup_join(items, group_sizes, by)


def item_report(transactions: DataFrame, support: Support) -> DataFrame:
    """Count items in parsed lines with and without duplicates and flag those meeting ``support``."""
    is_total = isnull("item_code")
    # One array holds a null sentinel that counts the line, then the distinct items, then all tokens.
    combined = concat(array(lit(None)), "items", "tokens")
    entries = transactions.select(
        size("items").alias("distinct"), combined.alias("listed")
    )
    entries = entries.select(
        "distinct", posexplode_outer("listed").alias("at", "item_code")
    )
    is_token = col("at") > col("distinct")
    counts = pin(
        entries.groupBy("item_code").agg(
            count_if(~is_token).alias("freq"), count_if(is_token).alias("occurrences")
        ),
        n=F.max(when(is_total, col("freq"))),
    )
    n = counts.metrics["n"] or 0
    min_count = lit(support.min_count(n)).cast("bigint")
    return counts.frame.where(~is_total).select(
        "*",
        (col("freq") / n).alias("support"),
        min_count.alias("min_count"),
        (col("freq") >= min_count).alias("frequent"),
    )


def filter_items(
    baskets: DataFrame, vocabulary: Materialized, by: Sequence[str] = ()
) -> DataFrame:
    """Filter ``items`` to those in ``vocabulary``, a table of distinct ``(*by, item)``.

    All rows are preserved. A small vocabulary is inlined as a filter in the scan; only a large one
    requires exploding, joining and regrouping the baskets.
    """
    vocabulary = vocabulary.select(*by, "item")
    if (
        vocabulary.rows <= INLINE_ITEMS.of(vocabulary.spark)
        and vocabulary.fits_broadcast
    ):

        def lookup_key(item: Column) -> Column:
            return xxhash64(*by, item) if by else item

        known_keys = [
            row[0] for row in vocabulary.frame.select(lookup_key(col("item"))).collect()
        ]
        return baskets.withColumn(
            "items", F.filter("items", lambda item: lookup_key(item).isin(known_keys))
        )
    other_columns = [name for name in baskets.columns if name != "items"]
    with_row_id = baskets.withColumn("_row", monotonically_increasing_id())
    exploded = with_row_id.select(
        "_row", *other_columns, explode_outer("items").alias("item")
    )
    lookup = vocabulary.reduced_to(vocabulary.frame.withColumn("known", lit(True)))
    return (
        lookup_join(exploded, lookup, [*by, "item"], "left")
        .groupBy("_row", *other_columns)
        .agg(collect_list(when(col("known"), col("item"))).alias("items"))
        .select(*baskets.columns)
    )
