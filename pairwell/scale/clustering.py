"""Cluster tables by key so that selective reads benefit from data skipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from pairwell.scale.limits import INLINE_ITEMS
from pairwell.scale.pinning import Materialized

# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_LIST = 10
# Planning and compiling a filter for more keys than this takes seconds.
_MAX_PUSHDOWN_KEYS = 256


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort so that each output file, row group and page covers a key range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def filter_by_keys(df: DataFrame, keys: Materialized) -> DataFrame:
    """Filter to rows that match a single-column table of integer keys, ahead of any shuffle.

    Small key sets are pushed down to the scan. Larger ones use a semi join, broadcast if they fit.
    """
    (key,) = keys.frame.columns
    if keys.rows <= min(_MAX_PUSHDOWN_KEYS, INLINE_ITEMS.of(keys.spark)):
        return df.where(
            _build_key_predicate(key, sorted(row[0] for row in keys.frame.collect()))
        )
    return df.join(keys.hinted, key, "left_semi")


def _build_key_predicate(key: str, values: list[int]) -> Column:
    """Build a binary search predicate over sorted values that can be pushed down to Parquet."""

    def build_sql(chunk: list[int]) -> str:
        if len(chunk) <= _VALUES_PER_LIST:
            return f"`{key}` IN ({', '.join(f'{value:d}L' for value in chunk)})"
        lower = chunk[: len(chunk) // 2]
        upper = chunk[len(chunk) // 2 :]
        lower_predicate = f"`{key}` <= {lower[-1]:d}L AND {build_sql(lower)}"
        return f"({lower_predicate} OR `{key}` >= {upper[0]:d}L AND {build_sql(upper)})"

    return expr(build_sql(values)) if values else lit(False)
