"""Equi-joins that broadcast a table if its measured size allows and otherwise salt hot keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from pairwell.scale.limits import BROADCAST_BYTES, task_count
from pairwell.scale.pinning import (
    WORD_BYTES,
    Materialized,
    FrameLike,
    as_dataframe,
    ensure_materialized,
)
from pairwell.scale.salting import Salting


def lookup_join(
    df: FrameLike, lookup: FrameLike, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a lookup table that has one row per key, handling key skew in ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    lookup = ensure_materialized(lookup)
    if lookup.fits_broadcast:
        return as_dataframe(df).join(broadcast(lookup.frame), list(keys), how)
    df = ensure_materialized(df)
    salting = Salting.for_lookups(df, keys)
    return salting.join(salting.place_left(df), lookup.frame, how)


def tiered_lookup_join(
    df: DataFrame,
    lookup: Materialized,
    keys: Sequence[str],
    demand: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run an inner ``lookup_join`` on a ``df`` too large to materialize, evaluating it only once.

    ``demand`` names the lookup column that estimates each key's frequency. If the lookup is too
    large to broadcast, only its hot keys are broadcast, so the shuffle join for the rest is not
    skewed. Before that shuffle, ``pre_aggregate`` may combine rows that have already matched
    (those with a non-null ``demand``).
    """
    if lookup.fits_broadcast:
        return lookup_join(df, lookup, keys)
    max_broadcast_rows = lookup.rows * BROADCAST_BYTES.of(lookup.spark) / lookup.bytes
    # Fewer than N rows can each exceed 1/N of the total demand, so the hot keys fit in a broadcast.
    is_hot_key = (
        col(demand) * max_broadcast_rows > lookup.frame.agg(F.sum(demand)).first()[0]
    )
    hot_joined = pre_aggregate(
        df.join(broadcast(lookup.frame.where(is_hot_key)), list(keys), "left")
    )
    salt = when(isnull(demand), 0).otherwise(xxhash64(*hot_joined.columns))
    value_cols = [name for name in lookup.frame.columns if name not in keys]
    cold_lookup = lookup.frame.where(~is_hot_key).select(
        *keys, expr("0L"), struct(*value_cols)
    )
    joined = hot_joined.withColumn("_lane", salt).join(
        cold_lookup.toDF(*keys, "_lane", "_partner"), [*keys, "_lane"], "left"
    )
    filled = joined.withColumns(
        {name: coalesce(name, f"_partner.{name}") for name in value_cols}
    )
    return filled.where(isnotnull(demand)).drop("_lane", "_partner")


def many_to_many_join(
    left: FrameLike, right: FrameLike, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two tables whose join keys may be heavily skewed on both sides."""
    right = ensure_materialized(right)
    if right.fits_broadcast:
        return as_dataframe(left).join(broadcast(right.frame), list(keys))
    left = ensure_materialized(left)
    salting = Salting.for_fan_out(left, right, keys)
    return salting.join(salting.place_left(left), right.frame)


@contextmanager
def repeated_lookup(
    edges: Materialized,
    source: str,
    target: str,
    sources: int,
    words_per_source: int = 1,
    uses: int = 1,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare a reusable join for an iterative job that sums ``source`` values per ``target``.

    Yields a function that joins the edges with a table of at most ``sources`` rows, one per source,
    each holding ``words_per_source`` numbers. The edges are partitioned once and cached until the
    context exits, so each iteration transfers only the values. Materialize the result with ``pin``
    before exiting the context.

    Broadcasts are collected on the driver, so all ``uses`` iterations share one size limit.
    """
    if uses * sources * (words_per_source + 2) * WORD_BYTES <= BROADCAST_BYTES.of(
        edges.spark
    ):
        # A target has at most one edge per source, so its edges fit in one task. Partitioning by
        # target also avoids another shuffle for the aggregation.
        by_target = edges.frame.repartition(task_count(edges.spark, edges.rows), target)
        with _cached(by_target):
            yield lambda values: by_target.join(broadcast(values), source)
    else:
        salting = Salting.for_lookups(edges, [source])
        by_source = salting.place_left(edges)
        with _cached(by_source):
            yield lambda values: salting.join(by_source, values)


@contextmanager
def _cached(frame: DataFrame) -> Iterator[None]:
    frame.persist()
    try:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        frame.write.format("noop").mode("append").save()
        yield
    finally:
        frame.unpersist()
