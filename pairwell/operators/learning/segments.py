"""User segmentation: k-means on users' item sets, with the centroids stored as a table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    sqrt,
    when,
)

from pairwell.functions.vectors import vector_elements
from pairwell.operators.learning.alternating import (
    alternating_lookups,
    compute_rating_stats,
)
from pairwell.operators.recommender.ratings import USER_ITEM_KEY
from pairwell.scale.pinning import Materialized, pin

_log = logging.getLogger(__name__)

# Centroids are fixed-point values in units of 1 / _SCALE. This makes their sums independent of row
# order, so users with the same items always get the same segment.
_SCALE = float(2**40)


def segment_users(
    ratings: Materialized,
    n_segments: int,
    max_iterations: int = 10,
    min_improvement: float = 0.01,
) -> DataFrame:
    """Cluster users and return ``(user_id, n_items, segment, sq_distance)``.

    Each user is an L2-normalized indicator vector of their items, and ``sq_distance`` is its
    squared distance to the assigned centroid. Segments are initialized with random hyperplanes.
    Lloyd's algorithm then runs until the relative decrease in total squared distance is at most
    ``min_improvement``, or ``max_iterations`` is reached.
    """
    pairs = ratings.select(*USER_ITEM_KEY)
    projections = [F.sum(F.hash(lit(index), "item_id")) for index in range(n_segments)]
    assignments = _assign_segments(pairs.frame, projections)
    lookups = alternating_lookups(
        pairs, compute_rating_stats(ratings), n_segments + 2, max_iterations + 1
    )
    with lookups as (join_assignments, join_centroids):
        centroids = _compute_centroids(join_assignments(assignments.frame), assignments)
        for _ in range(max_iterations):
            previous_distance = _total_distance(assignments, centroids)
            assignments = _assign_segments(
                join_centroids(centroids.frame), _squared_distances(centroids)
            )
            centroids = _compute_centroids(
                join_assignments(assignments.frame), assignments
            )
            if (
                _total_distance(assignments, centroids)
                >= (1 - min_improvement) * previous_distance
            ):
                break
        else:
            _log.warning(
                "the segments were still improving after %d iterations", max_iterations
            )
        distances = join_centroids(centroids.frame).groupBy("user_id")
        distances = pin(
            distances.agg(array(*_squared_distances(centroids)).alias("distances"))
        ).frame
    sq_distance = greatest(lit(0.0), get("distances", col("segment")))
    return assignments.frame.join(distances, "user_id").select(
        "user_id", "n_items", "segment", sq_distance.alias("sq_distance")
    )


def _assign_segments(user_items: DataFrame, costs: list[Column]) -> Materialized:
    """Assign each user to the segment whose aggregate in ``costs`` is smallest."""
    users = user_items.groupBy("user_id").agg(
        count("*").cast("int").alias("n_items"), array(*costs).alias("costs")
    )
    segment = (array_position("costs", array_min("costs")) - 1).cast("int")
    sizes = [count_if(col("segment") == index) for index in range(len(costs))]
    return pin(
        users.select("user_id", "n_items", segment.alias("segment")),
        sizes=array(*sizes),
    )


def _compute_centroids(
    user_items: DataFrame, assignments: Materialized
) -> Materialized:
    """Compute each item's coordinate in every centroid.

    The ``lengths`` metric holds the centroids' squared norms.
    """
    sizes = assignments.metrics["sizes"]
    coordinate = _SCALE / sqrt("n_items")
    means = [
        floor(
            F.sum(when(col("segment") == index, coordinate).otherwise(0.0))
            / max(size, 1)
        )
        for index, size in enumerate(sizes)
    ]
    sq_norms = [
        F.sum(F.pow(value / _SCALE, 2))
        for value in vector_elements("centre", len(sizes))
    ]
    centroids = user_items.groupBy("item_id").agg(array(*means).alias("centre"))
    return pin(
        centroids, lengths=array(*[coalesce(sq_norm, lit(0.0)) for sq_norm in sq_norms])
    )


def _squared_distances(centroids: Materialized) -> list[Column]:
    """Return aggregates over a user's items that give the squared distance to each centroid."""
    sq_norms = centroids.metrics["lengths"]
    cross_term_scale = 2 / _SCALE / sqrt(count("*"))
    return [
        1 + sq_norm - cross_term_scale * F.sum(value)
        for sq_norm, value in zip(sq_norms, vector_elements("centre", len(sq_norms)))
    ]


def _total_distance(assignments: Materialized, centroids: Materialized) -> float:
    sizes = assignments.metrics["sizes"]
    sq_norms = centroids.metrics["lengths"]
    return sum(size * (1 - sq_norm) for size, sq_norm in zip(sizes, sq_norms))
