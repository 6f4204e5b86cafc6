"""Exact frequent itemset mining.

Items are counted first. Baskets are then filtered to the frequent items and deduplicated, and pairs
are counted. Larger itemsets are grown from the frequent pairs as described in ``branches``. Each
pass covers as many sizes as its cost budget allows, usually all the remaining ones.
"""

import logging
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, expr, lit, sort_array

from pairwell.operators.itemsets.branches import (
    choose_pass_depth,
    expand_combinations,
    narrow_branches,
    root_branches,
)
from pairwell.operators.itemsets.support import Support, item_counts, filter_items
from pairwell.scale.joins import lookup_join
from pairwell.scale.pairs import count_basket_pairs, deduplicate_baskets
from pairwell.scale.pinning import Materialized, pin

_log = logging.getLogger(__name__)

MAX_SIZE = 8
ITEMSET_SCHEMA = "itemset array<string>, k int, freq bigint, support double"

# Up to this length, counting all of a basket's pairs is cheaper than exploding and filtering it.
_SHORT_BASKET = 32


class Search:
    """A frequent itemset search over one set of baskets, run separately for each ``by`` group.

    ``items`` holds the ``item_counts`` rows to search. Each step produces a *level* with columns
    ``(*by, n, path, freq)``. A path lists the items of an itemset; itemsets with a common prefix
    list their remaining items in ascending order. If ``merged`` is set, the baskets are already
    deduplicated and have a ``copies`` count.
    """

    def __init__(
        self,
        baskets: DataFrame,
        items: Materialized,
        by: Sequence[str] = (),
        merged: bool = False,
    ):
        self._baskets = baskets.select(
            *by, "items", "copies" if merged else expr("1 AS copies")
        )
        self.items = items
        self.by = list(by)

    @classmethod
    def at(
        cls,
        baskets: DataFrame,
        support: Support,
        by: Sequence[str] = (),
        counted: str = "items",
    ) -> "Search":
        """Create a search over the items that are frequent in the array column ``counted``."""
        return cls(
            baskets, pin(item_counts(baskets, by, counted).where(support.is_met())), by
        )

    @classmethod
    def of_entries(cls, entries: DataFrame, support: Support) -> "Search":
        """Create a search from ``(basket, item)`` rows, with any number of rows per basket.

        Only frequent items are collected into arrays, so the array size is bounded by the mean
        basket length divided by the minimum relative support.
        """
        entries = pin(entries.distinct())
        n = lit(entries.frame.select("basket").distinct().count()).cast("bigint")
        counts = entries.frame.groupBy("item").agg(
            count("*").alias("freq"), n.alias("n")
        )
        items = pin(counts.where(support.is_met()))
        filtered = lookup_join(entries, items, ["item"], "left_semi").repartition(
            "basket"
        )
        return cls(
            filtered.groupBy("basket").agg(collect_list("item").alias("items")), items
        )

    @cached_property
    def reduced(self) -> Materialized:
        """The baskets, filtered to the searched items and deduplicated."""
        baskets = filter_items(self._baskets, self.items, self.by)
        return deduplicate_baskets(baskets, self.by, col("copies"))

    def itemsets(self, support: Support, max_size: int = MAX_SIZE) -> DataFrame:
        """Return all frequent itemsets as ``(*by, itemset, k, freq, support)``."""
        levels = [level for _, level in self.levels(support, max_size)]
        return self.as_itemsets(reduce(DataFrame.unionByName, levels))

    def levels(
        self, support: Support, max_size: int, stepwise: bool = False
    ) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(size reached, level)`` for each pass, with one size per pass if ``stepwise``."""
        if max_size < 1:
            raise ValueError(f"max_size must be at least 1, not {max_size}")
        yield 1, self.items.frame.select(
            *self.by, "n", array("item").alias("path"), "freq"
        )
        if max_size > 1:
            pairs = pin(self.pair_level(support))
            _log.info(
                "%d frequent items and %d frequent pairs", self.items.rows, pairs.rows
            )
            yield 2, pairs.frame
            yield from self.levels_above(pairs, 2, support, max_size, stepwise)

    def pair_level(self, support: Support) -> DataFrame:
        """Return the size-2 level. Paths start with the rarer item to keep prefix groups small."""
        path = "if(low_freq <= high_freq, array(low, high), array(high, low)) AS path"
        pairs = _count_frequent_pairs(self.reduced, self.items, support, self.by)
        return pairs.select(*self.by, "n", expr(path), "freq")

    def levels_above(
        self,
        level: Materialized,
        size: int,
        support: Support,
        max_size: int,
        stepwise: bool = False,
    ) -> Iterator[tuple[int, DataFrame]]:
        """Continue ``levels`` from all frequent itemsets of a given ``size`` (2 or more)."""
        branches = root_branches(self.reduced, self.by)
        path_length = 1
        while size < max_size:
            narrowed = narrow_branches(branches, path_length, level, self.by)
            if not narrowed.rows:
                return
            depth = 1 if stepwise else min(choose_pass_depth(narrowed), max_size - size)
            branches = narrowed.spread(sum(narrowed.metrics["costs"][:depth]))
            frequent = pin(
                expand_combinations(branches, depth + 1)
                .where(F.size("path") > size)
                .groupBy(*self.by, "n", "path")
                .agg(F.sum("copies").alias("freq"))
                .where(support.is_met()),
                largest=F.max(F.size("path")),
            )
            _log.info(
                "%d frequent sets of sizes %d to %d",
                frequent.rows,
                size + 1,
                size + depth,
            )
            size, path_length = size + depth, size - 1
            yield size, frequent.frame
            if (
                frequent.metrics["largest"] != size
                or narrowed.metrics["longest"] == depth + 1
            ):
                return
            level = frequent.where(F.size("path") == size)

    def as_itemsets(self, level: DataFrame) -> DataFrame:
        """Convert a level to ``(*by, itemset, k, freq, support)`` rows."""
        return level.select(
            *self.by,
            sort_array("path").alias("itemset"),
            F.size("path").alias("k"),
            "freq",
            (col("freq") / col("n")).alias("support"),
        )


def frequent_itemsets(
    baskets: DataFrame,
    support: Support,
    max_size: int = MAX_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, itemset, k, freq, support)`` for frequent itemsets up to ``max_size`` items.

    With ``by``, each group of baskets is mined separately; the grouping columns must not be null.
    """
    return Search.at(baskets, support, by).itemsets(support, max_size)


def frequent_pairs(
    baskets: DataFrame, items: Materialized, support: Support
) -> DataFrame:
    """Return ``(low, high, freq, low_freq, high_freq, n)`` for the frequent pairs among ``items``.

    Intended for thresholds so low that nearly all ``item_counts`` meet them. Filtering every basket
    would then gain nothing, so only long baskets are filtered.
    """
    baskets = baskets.select("items")
    is_short = F.size("items") <= _SHORT_BASKET
    filtered = baskets.where(is_short).union(
        filter_items(baskets.where(~is_short), items)
    )
    return _count_frequent_pairs(deduplicate_baskets(filtered), items, support)


def _count_frequent_pairs(
    merged: Materialized, items: Materialized, support: Support, by: Sequence[str] = ()
) -> DataFrame:
    counts = count_basket_pairs(merged, by).where(col("freq") >= support.at_least)
    low_counts = items.renamed(item="low", freq="low_freq")
    high_counts = items.select(*by, "item", "freq").renamed(
        item="high", freq="high_freq"
    )
    pairs = lookup_join(counts, low_counts, [*by, "low"]).where(support.is_met())
    return lookup_join(pairs, high_counts, [*by, "high"])
