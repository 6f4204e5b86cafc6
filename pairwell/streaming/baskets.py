"""Streaming jobs for transactions and baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, size, sort_array, unix_date

from pairwell.functions.calendar import period_start
from pairwell.functions.itemsets import to_basket
from pairwell.operators.itemsets.containment import count_itemsets
from pairwell.operators.itemsets.mining import ITEMSET_SCHEMA, Search
from pairwell.operators.itemsets.support import Support, count_items_and_baskets
from pairwell.operators.parsing import parse_transaction_lines
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pinning import pin
from pairwell.sources.versioned import merge_sum_by_key
from pairwell.streaming.job import StreamJob


class LiveFrequentItems(StreamJob):
    """Computes frequent items from transaction lines and publishes them after each micro-batch.

    Spark's state store holds every item's count, and only updated counts are emitted. The threshold
    never decreases, so only updated or previously frequent items can appear in the next result.
    """

    reads = "transaction_lines"
    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str, support: Support):
        super().__init__(spark, state_dir)
        self._support = support
        self.published = self._table(
            "items", "item_code string, freq bigint, support double"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return count_items_and_baskets(
            parse_transaction_lines(stream)
        ).withColumnRenamed("item", "item_code")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = pin(batch_df, n=F.max("freq"))
        if not updated_counts.rows:
            return
        previous_items = self.published.read(batch_id - 1).select("item_code", "freq")
        frequent_items = (
            previous_items.unionByName(updated_counts.frame.dropna())
            .groupBy("item_code")
            .agg(
                F.max("freq").alias("freq"), lit(updated_counts.metrics["n"]).alias("n")
            )
            .where(self._support.is_met())
        )
        self.published.replace(
            batch_id, frequent_items.withColumn("support", col("freq") / col("n"))
        )

    def result(self) -> DataFrame:
        return self.published.read()


class LiveWatchedSupport(StreamJob):
    """Tracks the monthly support of the itemsets from ``to_watch_list`` over a basket stream."""

    reads = "baskets"

    def __init__(self, spark: SparkSession, state_dir: str, watch_list: DataFrame):
        super().__init__(spark, state_dir)
        self._watches = watch_list
        self.counts = self._table(
            "counts",
            "month_start date, itemset array<string>, freq bigint",
            merge_sum_by_key("month_start", "itemset"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col("sold_at").isNotNull()).select(
            period_start("sold_at", "month").alias("month_start"),
            to_basket("item_codes").alias("items"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(
            batch_id, count_itemsets(batch_df, self._watches, by=["month_start"])
        )

    def result(self) -> DataFrame:
        counts = self.counts.read()
        monthly_totals = (
            counts.where(size("itemset") == 0).drop("itemset").toDF("month_start", "n")
        )
        counts_with_totals = lookup_join(counts, monthly_totals, ["month_start"])
        return many_to_many_join(counts_with_totals, self._watches, ["itemset"]).select(
            "watch_id", "month_start", "freq", (col("freq") / col("n")).alias("support")
        )


class RecentItemsets(StreamJob):
    """Mines frequent itemsets over a sliding window of ``days`` days ending at the latest sale.

    Each micro-batch appends its distinct baskets with their counts, and its daily item counts.
    Frequent items are derived from the item counts, so mining scans the stored baskets only once.
    Expired days are evicted from both tables in the batch that advances the window past them.
    """

    reads = "baskets"

    def __init__(
        self, spark: SparkSession, state_dir: str, support: Support, days: int
    ):
        super().__init__(spark, state_dir)
        self._support, self._days = support, days
        self.window = self._table(
            "window", "day int, items array<string>, copies bigint"
        )
        self.counts = self._table(
            "counts",
            "day int, item string, freq bigint",
            merge_sum_by_key("day", "item"),
        )
        self.published = self._table("itemsets", ITEMSET_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        day = unix_date(col("sold_at").cast("date")).alias("day")
        return stream.dropna(subset="sold_at").select(
            day, to_basket("item_codes").alias("items")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_days = (
            self.counts.read(batch_id - 1)
            .where(isnull("item"))
            .select("day", lit(True))
        )
        days = stored_days.union(batch_df.select("day", lit(False))).toDF(
            "day", "is_stored"
        )
        min_stored_day, max_day = days.agg(
            expr("min(day) FILTER (WHERE is_stored)"), F.max("day")
        ).first()
        if max_day is None:
            return
        in_window = col("day") > max_day - self._days
        new_baskets = batch_df.where(in_window)
        basket_counts = new_baskets.groupBy(
            "day", sort_array("items").alias("items")
        ).count()
        for table, delta_df in (
            (self.window, basket_counts.withColumnRenamed("count", "copies")),
            (self.counts, count_items_and_baskets(new_baskets, ["day"])),
        ):
            if min_stored_day is not None and min_stored_day <= max_day - self._days:
                table.replace(
                    batch_id,
                    table.read(batch_id - 1).where(in_window).unionByName(delta_df),
                )
            else:
                table.append(batch_id, delta_df)
        self.published.replace(batch_id, self._search(batch_id).itemsets(self._support))

    def result(self) -> DataFrame:
        return self.published.read()

    def _search(self, batch_id: int) -> Search:
        totals = (
            self.counts.read(batch_id).groupBy("item").agg(F.sum("freq").alias("freq"))
        )
        totals = pin(totals, n=F.max("freq"))
        item_counts = totals.frame.dropna().withColumn(
            "n", lit(totals.metrics["n"]).cast("bigint")
        )
        frequent_items = pin(item_counts.where(self._support.is_met()))
        return Search(self.window.read(batch_id), frequent_items, merged=True)
