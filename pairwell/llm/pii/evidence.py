"""Distinguish support from independent documents from repetition across near-duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from pairwell.llm.expressions import WORD_PATTERN, let
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import Materialized, pin

_SHINGLE_WORDS = 3


def filter_by_independent_support(
    occurrences: DataFrame,
    keys: Sequence[str],
    docs: Materialized,
    min_support: int,
    threshold: float,
) -> DataFrame:
    """Return the ``keys`` found in at least ``min_support`` documents, counting near-duplicates once.

    ``occurrences`` has the ``row_id`` of each document for each key, and ``docs`` has its ``text``.
    Each iteration counts the first document per key and drops all whose shingles have a Jaccard
    similarity of at least ``threshold`` with it, so a cluster of near-duplicates takes linear time.
    Documents are ordered by text hash, which is independent of row order and partitioning.
    """
    content_hash = xxhash64("text").alias("content")
    hashed = lookup_join(
        occurrences, docs.frame.select("row_id", content_hash), ["row_id"]
    )
    remaining = pin(hashed.select(*keys, "content").distinct())
    distinct_hashes = remaining.frame.select("content").distinct()
    texts = lookup_join(
        docs.frame.select(content_hash, "text"), distinct_hashes, ["content"]
    ).distinct()
    shingles = pin(texts.select("content", _shingle_hashes(col("text")).alias("own")))
    for _ in range(min_support - 1):
        representatives = remaining.frame.groupBy(*keys).agg(
            F.min("content").alias("first")
        )
        candidates = pin(
            lookup_join(remaining, representatives, keys).where(
                col("content") != col("first")
            )
        )
        pairs = candidates.frame.select("content", "first").distinct()
        pairs = lookup_join(pairs, shingles, ["content"])
        pairs = lookup_join(
            pairs, shingles.renamed(content="first", own="other"), ["first"]
        )
        overlap = size(array_intersect("own", "other"))
        dissimilar = pairs.where(
            overlap * (1 + threshold) < threshold * (size("own") + size("other"))
        )
        non_duplicates = lookup_join(
            candidates, dissimilar.select("content", "first"), ["content", "first"]
        )
        remaining = pin(non_duplicates.drop("first"))
    return remaining.frame.select(*keys).distinct()


def _shingle_hashes(text: Column) -> Column:
    """Return the distinct word shingle hashes. Text shorter than a shingle produces one hash."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )

    return array_distinct(
        let(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0), hash_shingles)
    )
