"""Find users with near-identical sets of rated items using MinHash LSH instead of a cross join.

Identical item sets are deduplicated by a 128-bit digest. MinHash banding generates candidate pairs
of distinct sets. A parity bitmap filter prunes most candidates below the threshold, with no false
negatives, and the rest are verified with their exact Jaccard similarity.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from pairwell.operators.recommender.ratings import USER_ITEM_KEY
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.limits import task_count
from pairwell.scale.pairs import generate_group_pairs
from pairwell.scale.pinning import Materialized, pin

# Probability that MinHash misses a pair exactly at the similarity threshold.
_MISS_PROBABILITY = 0.001
# Assumed Jaccard similarity of two unrelated active users, used to size the bands.
_BACKGROUND_JACCARD = 0.3

_SET_KEY = ["size", "digest0", "digest1"]
_PARITY_COLUMNS = ["parity0", "parity1"]
_SET_PAIR_KEY = ["set_id", "other_set_id"]


def similar_users(
    ratings: Materialized, min_items: int, min_jaccard: float
) -> DataFrame:
    """Return ``(user_id, other_user_id, n_shared, jaccard)`` for users with >= ``min_items``."""
    digests = [bit_xor(xxhash64(lit(n), "item_id")).alias(f"digest{n}") for n in (0, 1)]
    users = ratings.frame.groupBy("user_id").agg(count("*").alias("size"), *digests)
    active_users = pin(users.where(col("size") >= min_items))
    distinct_sets = pin(
        active_users.frame.groupBy(*_SET_KEY).agg(
            F.min("user_id").alias("set_id"), count("*").alias("copies")
        ),
        equal_pairs=F.sum(F.pow("copies", 2)),
        items=F.sum("size"),
    )
    entries = lookup_join(
        ratings.select(*USER_ITEM_KEY).renamed(user_id="set_id"),
        distinct_sets,
        ["set_id"],
    )
    by_set = entries.repartition(
        task_count(ratings.spark, distinct_sets.metrics["items"] or 0), "set_id"
    )
    items = collect_list("item_id").alias("items")
    item_sets = pin(
        by_set.groupBy("set_id", "size").agg(items, *_parity_aggregates()),
        items=F.sum("size"),
    )

    scored_pairs = _exact_jaccard(
        _lsh_candidate_pairs(item_sets, min_jaccard),
        item_sets.select("set_id", "items"),
    )
    exact_matches = distinct_sets.frame.where(col("copies") > 1).select(
        "set_id", "set_id", "size", lit(1.0)
    )
    set_pairs = scored_pairs.where(col("jaccard") >= min_jaccard).union(exact_matches)
    set_users = pin(
        lookup_join(active_users, distinct_sets, _SET_KEY).select("set_id", "user_id")
    )
    return _expand_to_user_pairs(
        set_pairs, set_users, distinct_sets.metrics["equal_pairs"] or 0
    )


def _parity_aggregates() -> list[Column]:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the number of unshared items."""
    bit = f"pmod(xxhash64(item_id), {64 * len(_PARITY_COLUMNS)})"
    return [
        expr(
            f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0)) AS {name}"
        )
        for word, name in enumerate(_PARITY_COLUMNS)
    ]


def _lsh_candidate_pairs(item_sets: Materialized, min_jaccard: float) -> Materialized:
    """Return pairs of sets that share an LSH bucket and could reach ``min_jaccard``.

    The band size grows with the number of sets to keep random collisions proportional to it.
    """
    band_size = max(
        4, math.ceil(math.log(max(item_sets.rows, 1), 1 / _BACKGROUND_JACCARD))
    )
    n_bands = math.ceil(-math.log(_MISS_PROBABILITY) / min_jaccard**band_size)
    minhashes = [
        F.min(xxhash64(lit(seed), "band", "item_id")) for seed in range(band_size)
    ]
    set_attributes = [F.max(name).alias(name) for name in ("size", *_PARITY_COLUMNS)]
    n_partitions = task_count(
        item_sets.spark, (item_sets.metrics["items"] or 0) * n_bands
    )
    buckets = pin(
        item_sets.frame.repartition(n_partitions, "set_id")
        .select("set_id", "size", *_PARITY_COLUMNS, explode("items").alias("item_id"))
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("set_id", "band")
        .agg(xxhash64(*minhashes).alias("bucket"), *set_attributes)
        .drop("band")
    )
    bucket_pairs = generate_group_pairs(
        buckets, "bucket", struct("size", "set_id", *_PARITY_COLUMNS)
    )
    total_size = col("low.size") + col("high.size")
    hamming_distance = sum(
        expr(f"bit_count(low.{name} ^ high.{name})") for name in _PARITY_COLUMNS
    )
    min_unshared = greatest(hamming_distance, col("high.size") - col("low.size"))
    candidates = bucket_pairs.where(
        (total_size - min_unshared) / (total_size + min_unshared) >= min_jaccard
    )
    pairs = candidates.select("low.set_id", "high.set_id", "low.size").toDF(
        *_SET_PAIR_KEY, "size"
    )
    return pin(pairs.distinct(), items=F.sum("size")).select(*_SET_PAIR_KEY)


def _exact_jaccard(candidates: Materialized, item_sets: Materialized) -> DataFrame:
    """Compute the exact ``(set_id, other_set_id, n_shared, jaccard)`` for each candidate pair."""
    with_items = lookup_join(
        candidates.spread(candidates.metrics["items"] or 0), item_sets, ["set_id"]
    )
    other_sets = item_sets.renamed(set_id="other_set_id", items="other_items")
    n_shared = size(array_intersect("items", "other_items")).cast("bigint")
    jaccard = n_shared / (size("items") + size("other_items") - n_shared)
    return lookup_join(with_items, other_sets, ["other_set_id"]).select(
        *_SET_PAIR_KEY, n_shared.alias("n_shared"), jaccard.alias("jaccard")
    )


def _expand_to_user_pairs(
    set_pairs: DataFrame, set_users: Materialized, expected_pairs: float
) -> DataFrame:
    """Expand pairs of item sets, including self-pairs, into pairs of their users."""
    with_users = pin(many_to_many_join(set_pairs, set_users, ["set_id"]))
    other_users = set_users.renamed(set_id="other_set_id", user_id="other_user_id")
    user_pairs = many_to_many_join(
        with_users.spread(with_users.rows + expected_pairs),
        other_users,
        ["other_set_id"],
    )
    user_cols = ["user_id", "other_user_id"]
    return user_pairs.where("set_id != other_set_id OR user_id < other_user_id").select(
        least(*user_cols).alias("user_id"),
        greatest(*user_cols).alias("other_user_id"),
        "n_shared",
        "jaccard",
    )
