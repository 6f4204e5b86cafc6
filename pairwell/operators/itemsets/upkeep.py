"""Incremental maintenance of stored frequent itemsets as batches of baskets arrive.

Counts are stored for the frequent itemsets and their *negative border*: the infrequent itemsets
whose proper subsets are all frequent. No other itemset can become frequent unless a border itemset
does (Thomas et al., 1997). A batch of any size is therefore counted on its own. Historical baskets
are read only if a border itemset becomes frequent, and then once, to find the few that contain one.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from pairwell.operators.itemsets.containment import join_contained_itemsets
from pairwell.operators.itemsets.lattice import generate_candidates
from pairwell.operators.itemsets.mining import ITEMSET_SCHEMA, MAX_SIZE, Search
from pairwell.operators.itemsets.support import (
    Support,
    filter_items,
    count_items_and_baskets,
)
from pairwell.scale.pairs import count_basket_pairs, deduplicate_baskets
from pairwell.scale.pinning import Materialized, pin
from pairwell.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

# The empty itemset's row holds the basket count and the metadata of this version's batch.
_COUNTS_SCHEMA = (
    "itemset array<string>, old_freq bigint, new_freq bigint, batch array<string>"
)


class _BatchMetadata(NamedTuple):
    """A batch's start time, the latest arrival time processed so far, and a digest of its baskets."""

    start: str = ""
    through: str = ""
    digest: str = ""


def itemset_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of frequent itemsets, with one full snapshot per batch."""
    return VersionedTable(spark, path, ITEMSET_SCHEMA)


class ItemsetStore:
    """Stores the frequent ``itemsets`` of all baskets so far, at a fixed support and maximum size."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        support: Support,
        max_size: int = MAX_SIZE,
    ):
        self.itemsets = itemset_table(spark, folder)
        self._counts = VersionedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)
        self._support, self._max_size = support, max_size

    def append(self, baskets: DataFrame, start: datetime) -> DataFrame:
        """Ingest the ``baskets`` whose ``received_at`` is ``start`` or later as one batch.

        Returns every itemset that is frequent before or after, with both counts and a status of
        ``kept``, ``added`` or ``dropped``. Baskets received between the last batch and this one
        are backfilled first. The last batch may be replayed: this is a no-op if its baskets are
        unchanged, and otherwise replaces that batch. Older batches must not change.
        """
        last_batch = self._last_batch()
        batch_start = str(start)
        received_at = col("received_at")
        is_new = received_at >= _timestamp_literal(batch_start)
        if batch_start != last_batch.start:
            if batch_start <= last_batch.through:
                raise ValueError(
                    f"a new batch must start after {last_batch.through}, not at {batch_start}"
                )
            is_unseen = (
                received_at > _timestamp_literal(last_batch.through)
                if last_batch.through
                else lit(True)
            )
            if not baskets.where(is_unseen & ~is_new).isEmpty():
                self._take_in(
                    baskets.where(~is_new).withColumn("is_new", is_unseen), "between"
                )
        self._take_in(
            baskets.withColumn("is_new", is_new),
            batch_start,
            again=batch_start == last_batch.start,
        )
        return self._publish()

    def _last_batch(self) -> _BatchMetadata:
        row = self._counts.read().where(isnotnull("batch")).first()
        return _BatchMetadata(*row.batch) if row else _BatchMetadata()

    def _take_in(self, baskets: DataFrame, start: str, again: bool = False) -> None:
        """Add the baskets flagged ``is_new`` to the counts and write them as one new version."""
        last_batch = self._last_batch()
        batch = baskets.where("is_new")
        hashes = xxhash64("received_at", sort_array("items")).cast("decimal(38,0)")
        digest, max_received_at = batch.agg(
            F.sum(hashes), F.max("received_at").cast("string")
        ).first()
        metadata = _BatchMetadata(
            start, max(max_received_at or "", last_batch.through), str(digest)
        )
        if metadata == last_batch:
            return
        old_freq = col("old_freq" if again else "new_freq").alias("old_freq")
        counts = self._with_batch(
            self._counts.read().select("itemset", old_freq), batch
        )
        updated = self._with_new_border(counts, baskets.select("is_new", "items"))
        metadata_column = when(F.size("itemset") == 0, lit(list(metadata)))
        self._counts.replace(
            self._counts.latest() + 1, updated.withColumn("batch", metadata_column)
        )

    def _with_batch(self, stored: DataFrame, batch: DataFrame) -> Materialized:
        """Return counts before and after the batch for the stored itemsets and all single items."""
        batch_counts = pin(count_items_and_baskets(batch))
        deltas = batch_counts.frame.select(
            array_compact(array("item")).alias("itemset"), "freq"
        )
        candidates = stored.where(F.size("itemset") > 1).select("itemset")
        vocabulary = pin(candidates.select(explode("itemset").alias("item")).distinct())
        if vocabulary.rows:
            deduplicated = deduplicate_baskets(
                filter_items(batch.select("items"), vocabulary)
            )
            deltas = deltas.union(
                _count_candidates(
                    deduplicated, candidates, batch_counts.where(isnotnull("item"))
                )
            )
        empty_set = batch.sparkSession.range(0, 1, 1, 1).select(array(), lit(0))
        combined = stored.unionByName(
            deltas.union(empty_set), allowMissingColumns=True
        ).fillna(0)
        return _with_totals(
            combined.groupBy("itemset").agg(
                F.sum("old_freq").alias("old_freq"),
                F.sum(col("old_freq") + col("freq")).alias("new_freq"),
            )
        )

    def _with_new_border(self, counts: Materialized, baskets: DataFrame) -> DataFrame:
        """Add counts for untracked itemsets that are now frequent or in the negative border.

        Each contains a promoted (newly frequent) itemset, so only baskets containing one are mined.
        """
        was_frequent, is_frequent = self._frequent(counts)
        size = F.size("itemset")
        promoted = counts.frame.where(
            is_frequent & ~was_frequent & (size < self._max_size)
        ).select("itemset")
        if promoted.isEmpty():
            return counts.frame
        _log.info(
            "a set of the border has become frequent; reading the earlier baskets"
        )
        n = lit(counts.metrics["new_n"]).cast("bigint")
        singletons = counts.frame.where(is_frequent & (size == 1))
        items = pin(
            singletons.select(get("itemset", 0), "new_freq", n).toDF(
                "item", "freq", "n"
            )
        )
        affected_baskets = deduplicate_baskets(filter_items(baskets, items), ["is_new"])
        if counts.metrics["old_n"]:
            matches = (
                join_contained_itemsets(affected_baskets, promoted, items)
                .drop("itemset")
                .distinct()
            )
            affected_baskets = deduplicate_baskets(matches, ["is_new"], col("copies"))
        mined = Search(affected_baskets.frame, items, merged=True).itemsets(
            self._support, self._max_size
        )
        frequent = mined.select("itemset").union(
            counts.frame.where(is_frequent).select("itemset")
        )
        candidates = generate_candidates(
            frequent.where(size < self._max_size).distinct()
        )
        untracked = candidates.where("NOT pruned").join(
            counts.frame, "itemset", "left_anti"
        )
        untracked = pin(untracked.select("itemset")).frame
        joined = untracked.join(
            _count_candidates(affected_baskets, untracked, items, ["is_new"]),
            "itemset",
            "left",
        )
        old_freq = F.sum(when(~col("is_new"), col("freq")))
        new_counts = joined.groupBy("itemset").agg(
            old_freq.alias("old"), F.sum("freq").alias("new")
        )
        return counts.frame.union(new_counts.fillna(0))

    def _publish(self) -> DataFrame:
        """Publish the frequent itemsets from the latest counts, unless already published."""
        counts = _with_totals(self._counts.read().drop("batch"))
        was_frequent, is_frequent = self._frequent(counts)
        current = counts.frame.where(is_frequent).withColumnRenamed("new_freq", "freq")
        derived_columns = {
            "k": F.size("itemset"),
            "support": col("freq") / counts.metrics["new_n"],
        }
        self.itemsets.replace(
            self._counts.latest(), current.withColumns(derived_columns)
        )
        status = (
            when(was_frequent & is_frequent, "kept")
            .when(is_frequent, "added")
            .otherwise("dropped")
        )
        return counts.frame.where(was_frequent | is_frequent).withColumn(
            "status", status
        )

    def _frequent(self, counts: Materialized) -> list[Column]:
        """Return predicates for whether an itemset is frequent before and after the batch."""
        return [
            (F.size("itemset") > 0)
            & (
                col(f"{prefix}_freq")
                >= self._support.min_count(counts.metrics[f"{prefix}_n"])
            )
            for prefix in ("old", "new")
        ]


def _with_totals(counts: DataFrame) -> Materialized:
    return pin(counts, old_n=F.max("old_freq"), new_n=F.max("new_freq"))


def _count_candidates(
    baskets: Materialized,
    candidates: DataFrame,
    items: Materialized,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, itemset, freq)``. Pairs dominate the border, so they are counted in bulk."""
    pair = array("low", "high").alias("itemset")
    pair_counts = count_basket_pairs(baskets, by).select(*by, pair, "freq")
    matches = join_contained_itemsets(
        baskets, candidates.where(F.size("itemset") > 2), items
    )
    itemset_counts = matches.groupBy(*by, "itemset").agg(F.sum("copies").alias("freq"))
    return itemset_counts.unionByName(
        pair_counts.join(candidates, "itemset", "left_semi")
    )


def _timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from a string to avoid time zone conversion in Python."""
    return lit(text).cast("timestamp_ntz")
