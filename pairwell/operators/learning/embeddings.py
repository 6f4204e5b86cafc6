"""Low-dimensional item embeddings, similar for items that appear in similar baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    greatest,
    least,
    lit,
    sqrt,
    stack,
    transform,
)

from pairwell.functions.vectors import hashed_vector, weighted_vector_sum
from pairwell.operators.itemsets.mining import frequent_pairs
from pairwell.operators.itemsets.support import Support, item_counts
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import pin

# Subtracted from every pair count, since a single co-occurrence is weak evidence.
_DISCOUNT = 0.75
# Lower bound on a pair's excess count, so that every observed pair contributes to the embeddings.
_MIN_EXCESS = 0.05
# Added to both item counts, so that rare items do not get large edge weights by chance.
_SMOOTHING = 20


def embed_items(
    baskets: DataFrame, min_baskets: int, dimensions: int, iterations: int = 3
) -> DataFrame:
    """Return ``(item_code, freq, embedding)`` with L2-normalized embeddings.

    An edge is weighted by the two items' co-occurrence count in excess of chance, normalized by
    their frequencies. Each embedding is initialized randomly and repeatedly replaced by the
    weighted sum over its edges, an iterated random projection (Chen et al., 2019).
    """
    vocabulary = pin(item_counts(baskets).where(col("freq") >= min_baskets))
    items = vocabulary.frame
    pairs = frequent_pairs(baskets, vocabulary, Support())
    freq = col("freq")
    low_freq = col("low_freq").cast("double")
    high_freq = col("high_freq")
    excess = greatest(
        freq - _DISCOUNT - low_freq * high_freq / col("n"), lit(_MIN_EXCESS)
    )
    weight = excess / sqrt((low_freq + _SMOOTHING) * (high_freq + _SMOOTHING))
    both_directions = stack(lit(2), "low", "high", "high", "low").alias(
        "item", "target"
    )
    pair_edges = pin(pairs.select(both_directions, weight.alias("weight"))).frame
    degrees = pair_edges.groupBy("item").agg(F.sum("weight").alias("company"))
    # Cap the self-loop weight so an item's random initial vector never outweighs all its neighbours.
    self_weight = least(freq / (freq + _SMOOTHING), "company")
    self_loops = items.join(degrees, "item", "left").select("item", "item", self_weight)
    edges = pin(pair_edges.union(self_loops))

    vectors = items.select("item", hashed_vector("item", dimensions).alias("embedding"))
    total = weighted_vector_sum("embedding", col("weight"), dimensions).alias("total")
    norm = sqrt(aggregate("total", lit(0.0), lambda acc, value: acc + value * value))
    unit_vector = transform("total", lambda value: value / col("length"))
    for _ in range(iterations):
        totals = lookup_join(edges, vectors, ["item"]).groupBy("target").agg(total)
        vectors = totals.withColumn("length", norm).select("target", unit_vector)
        vectors = vectors.toDF("item", "embedding")
    return items.join(vectors, "item").select(
        col("item").alias("item_code"), "freq", "embedding"
    )
