"""Salted shuffle joins that spread skewed keys across tasks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from pairwell.scale.limits import ROWS_PER_TASK, task_count
from pairwell.scale.pinning import Materialized, pin, estimate_row_bytes

_log = logging.getLogger(__name__)

# Expected number of sampled rows for a key that fills one task, used in hot key detection.
_SAMPLES_PER_TASK = 1_000
# Baseline row size. Wider rows, such as those with arrays, count as multiple rows.
_BASE_ROW_BYTES = 32
_SIZE_COLUMNS = ["left_rows", "left_bytes", "right_rows", "right_bytes"]
_SALT_COLUMNS = ["_grid_row", "_grid_column"]


class Salting:
    """Splits each hot key's join output into a grid of salt buckets joined in separate tasks.

    A left row is replicated across one grid row and a right row across one grid column, so each
    pair is matched exactly once. A key is hot if its output exceeds one task's share of the total;
    there are therefore fewer hot keys than tasks, and the list of them can be broadcast.
    """

    def __init__(self, sizes: DataFrame, keys: Sequence[str]):
        """Size the salt grids from each key's row and byte counts on both sides of the join."""
        key_stats = pin(
            sizes.withColumn(
                "output", expr("left_bytes * right_rows + right_bytes * left_rows")
            ),
            total=F.sum("output"),
            peak=F.max("output"),
        )
        total_bytes = key_stats.metrics["total"] or 0
        max_key_bytes = key_stats.metrics["peak"] or 0
        self._keys = list(keys)
        self._tasks = task_count(key_stats.spark, total_bytes / _BASE_ROW_BYTES)
        self._grids = None
        bytes_per_task = total_bytes / self._tasks
        if max_key_bytes > bytes_per_task:
            num_buckets = ceil(col("output") / bytes_per_task)
            # Replication is lowest when each bucket gets the same number of bytes from both sides.
            balanced_columns = ceil(
                sqrt(num_buckets * col("right_bytes") / col("left_bytes"))
            )
            num_columns = least(num_buckets, balanced_columns, "right_rows").cast(
                "bigint"
            )
            hot_keys = key_stats.frame.where(col("output") > bytes_per_task)
            grids = hot_keys.select(
                struct(*keys), ceil(num_buckets / num_columns), num_columns
            )
            self._grids = pin(grids.toDF("_hot_key", *_SALT_COLUMNS))
            _log.info("salting %d hot keys of %s", self._grids.rows, keys)

    @classmethod
    def for_lookups(cls, left: Materialized, keys: Sequence[str]) -> "Salting":
        """Plan salting for a many-to-one join, where a sample is enough to detect hot keys."""
        fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK.of(left.spark))
        estimated_rows = count("*") / fraction
        sizes = (
            left.frame.sample(fraction, seed=0)
            .groupBy(*keys)
            .agg(
                estimated_rows,
                estimated_rows * (left.bytes / max(left.rows, 1)),
                lit(1),
                lit(1),
            )
        )
        return cls(sizes.toDF(*keys, *_SIZE_COLUMNS), keys)

    @classmethod
    def for_fan_out(
        cls, left: Materialized, right: Materialized, keys: Sequence[str]
    ) -> "Salting":
        """Plan salting for a many-to-many join.

        Uses exact counts, because the product of two modest sizes can still make a key hot.
        """
        one, zero = lit(1), lit(0)
        left_df = left.frame.select(
            *keys, one, estimate_row_bytes(left.frame), zero, zero
        )
        right_df = right.frame.select(
            *keys, zero, zero, one, estimate_row_bytes(right.frame)
        )
        # Unmatched keys are still shuffled, so count them as having one match.
        totals = [greatest(F.sum(name), lit(1.0)).alias(name) for name in _SIZE_COLUMNS]
        return cls(
            left_df.union(right_df)
            .toDF(*keys, *_SIZE_COLUMNS)
            .groupBy(*keys)
            .agg(*totals),
            keys,
        )

    def place_left(self, left: Materialized) -> DataFrame:
        """Salt, repartition and sort the left side as ``join`` requires."""
        return self._placed(left.frame, *_SALT_COLUMNS).sortWithinPartitions(
            *self._join_keys
        )

    def join(
        self, salted_left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the join keys and, for hot keys, on the salt columns."""
        salted_right = self._placed(right, *reversed(_SALT_COLUMNS)).hint("merge")
        return salted_left.join(salted_right, self._join_keys, how).drop(*_SALT_COLUMNS)

    @property
    def _join_keys(self) -> list[str]:
        return self._keys if self._grids is None else [*self._keys, *_SALT_COLUMNS]

    def _placed(self, df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt and replicate the rows of hot keys, then repartition by the join keys.

        The salt comes from a row's position in its checkpoint, so it is stable across task retries.
        """
        if self._grids is not None:
            indexed = df.withColumn("_position", monotonically_increasing_id())
            join_cond = [
                col(key).eqNullSafe(col("_hot_key")[key]) for key in self._keys
            ]
            joined = indexed.join(
                broadcast(self._grids.frame), join_cond, "left"
            ).fillna(1, _SALT_COLUMNS)
            salt = pmod(xxhash64("_position"), col(salt_col))
            replica_id = explode(sequence(lit(0), col(replica_col) - 1))
            df = joined.select(
                *df.columns, salt.alias(salt_col), replica_id.alias(replica_col)
            )
        return df.repartition(self._tasks, *self._join_keys)
