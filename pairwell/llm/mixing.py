"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. To fill the remainder,
each document gets an exponential sampling key divided by its quality (Efraimidis and Spirakis,
2006). Documents are sorted by key within each source, and their sizes accumulated up to the budget.
This gives one cutoff key per source, so the mix can be applied without sorting or shuffling texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pairwell.llm.expressions import text_or_empty, word_count
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, FrameLike, pin
from pairwell.scale.ranking import with_running_total

# Documents without a positive quality score are sampled after practically all others.
_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class SourceMix:
    """Result of ``mix_sources``: how many times each document is sampled."""

    _docs: DataFrame
    _key: Column
    _draws: Materialized
    _sources: Materialized

    def report(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every row."""
        df = self._with_copies(self._draws)
        sampled_size = (col("copies") * col("size")).alias("taken")
        size_cols = ["size", "source_size", "target"]
        return df.select("doc_id", "origin.source", *size_cols, "copies", sampled_size)

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        df = self._docs.select(
            struct("*").alias("row"), _null_safe_source_key(), self._key
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(df).select("row", repeats).select("row.*")

    def _with_copies(self, df: FrameLike) -> DataFrame:
        is_sampled = coalesce(col("key") <= col("cutoff"), lit(False))
        joined = lookup_join(df, self._sources, ["origin"])
        return joined.withColumn("copies", col("epochs") + is_sampled.cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    size: Column | None = None,
    total_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> SourceMix:
    """Allocate ``total_share`` of the corpus size across sources by ``weights (source, weight)``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. ``size`` defaults to the word count and ``quality`` to
    ``prose_ratio``. Documents are never split, so a source misses its target by at most half a
    document. The result is deterministic for the same rows and ``seed``, regardless of row order.

    Null text has size 0, and a null source is treated as a regular source. Sources without a
    positive weight are excluded; multiple weights for one source are summed. Rows with the same
    source, id, text and quality get the same key and are sampled or dropped together. Empty input
    returns an empty mix.
    """
    text = text_or_empty()
    sampling_key = _exponential_key(
        prose_ratio(text) if quality is None else quality, seed
    )
    size = greatest((word_count(text) if size is None else size).cast("bigint"), lit(0))
    doc_keys = pin(
        docs.select("doc_id", _null_safe_source_key(), size.alias("size"), sampling_key)
    )
    source_sizes = doc_keys.frame.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", _clip_lower("weight", 0.0)
    )
    sources = pin(weighted, total=coalesce(F.sum("source_size"), lit(0)))
    targets = _with_targets(sources, total_share * sources.metrics["total"], max_epochs)
    return SourceMix(
        docs, sampling_key, doc_keys, pin(_with_cutoffs(targets, doc_keys))
    )


def prose_ratio(text: Column) -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    non_prose_count = regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]"))
    return 1 - non_prose_count / greatest(length(text), lit(1))


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _clip_lower(value: Column | str, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``, also replacing null and NaN with the bound."""
    return greatest(nanvl(value, lit(lower_bound)), lit(lower_bound))


def _exponential_key(quality: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    return (-log((bits + 0.5) / 2.0**52) / _clip_lower(quality, _MIN_QUALITY)).alias(
        "key"
    )


def _with_targets(sources: Materialized, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size, iteratively redistributing the excess of capped sources."""
    weight = col("weight")
    cap = (col("source_size") * max_epochs).cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        capped_size, uncapped_weight = sources.frame.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.frame.withColumn(
                "target", least(weight * size_per_weight, cap)
            )
        size_per_weight = next_size_per_weight


def _with_cutoffs(targets: DataFrame, doc_keys: Materialized) -> DataFrame:
    """Add each source's full ``epochs`` and ``cutoff``, the largest key in its partial epoch.

    The running total is computed globally over range partitions, so a very large source is spread
    across many tasks. Subtracting the size of preceding sources gives the per-source running total.
    """
    size = col("size")
    source_size = col("source_size")
    epochs = coalesce(floor(try_divide("target", source_size)), lit(0))
    source_totals = with_running_total(targets, ["origin"], source_size, "through")
    sources = pin(source_totals.withColumn("epochs", epochs))
    key_sizes = doc_keys.frame.groupBy("origin", "key").agg(F.sum(size).alias("size"))
    running_totals = with_running_total(key_sizes, ["origin", "key"], size, "running")
    midpoint = col("running") - (col("through") - source_size) - size / 2
    within_budget = midpoint < col("target") - col("epochs") * source_size
    sampled = lookup_join(running_totals, sources, ["origin"]).where(within_budget)
    cutoffs = sampled.groupBy("origin").agg(F.max("key").alias("cutoff"))
    return sources.frame.join(cutoffs, "origin", "left").drop("weight", "through")
