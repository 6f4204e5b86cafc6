"""Shared helpers for models that alternate between fitting user and item parameters."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count_distinct

from pairwell.scale.joins import repeated_lookup
from pairwell.scale.pinning import Materialized

Lookup = Callable[[DataFrame], DataFrame]


class RatingStats(NamedTuple):
    """The mean ``pref`` and the distinct user and item counts."""

    mean: float
    users: int
    items: int


def compute_rating_stats(ratings: Materialized) -> RatingStats:
    """Compute summary statistics for the ratings. The mean is 0 if there are none."""
    counts = [count_distinct("user_id"), count_distinct("item_id")]
    mean, n_users, n_items = ratings.frame.agg(avg("pref"), *counts).first()
    return RatingStats(mean or 0.0, n_users, n_items)


@contextmanager
def alternating_lookups(
    ratings: Materialized, extent: RatingStats, words: int, iterations: int
) -> Iterator[tuple[Lookup, Lookup]]:
    """Yield a ``repeated_lookup`` for users and one for items, each with ``words`` values per key.

    User values are broadcast only if their total size over all ``iterations`` is small. A shuffle
    join is cheap for them, since the per-item aggregation that follows produces few rows.
    """
    n_users = extent.users
    with (
        repeated_lookup(
            ratings, "user_id", "item_id", n_users, words, iterations
        ) as user_lookup,
        repeated_lookup(
            ratings, "item_id", "user_id", extent.items, words
        ) as item_lookup,
    ):
        yield user_lookup, item_lookup
