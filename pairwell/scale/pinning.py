"""Reliable checkpoints with size statistics.

Any DataFrame that is read more than once is materialized with ``pin``: it is computed once into the
shared checkpoint directory, where it survives executor loss. Statistics are collected during the
write, so later steps can choose between a broadcast and a shuffle from observed sizes instead of
optimizer estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pairwell.scale.limits import BROADCAST_BYTES, task_count
from pairwell.sources.folders import (
    FolderTracker,
    new_temp_path,
    ensure_checkpoint_root,
)

# In memory, a number takes one word; a string, array or struct takes two words plus its content.
WORD_BYTES = 8
_HEADER_BYTES = 2 * WORD_BYTES


@dataclass(frozen=True)
class Materialized:
    """A DataFrame persisted to shared storage, with the statistics collected during the write."""

    frame: DataFrame
    rows: int
    bytes: int
    partitions: int
    metrics: Mapping[str, Any]

    @property
    def spark(self) -> SparkSession:
        """The DataFrame's Spark session."""
        return self.frame.sparkSession

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.bytes <= BROADCAST_BYTES.of(self.spark)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, for joins without key skew."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def reduced_to(self, frame: DataFrame) -> Materialized:
        """Wrap a derived DataFrame that is no larger, keeping the statistics as upper bounds."""
        return replace(self, frame=frame)

    def where(self, condition: Column) -> Materialized:
        """Filter rows by ``condition``."""
        return self.reduced_to(self.frame.where(condition))

    def select(self, *columns: str) -> Materialized:
        """Select a subset of the columns."""
        return self.reduced_to(self.frame.select(*columns))

    def renamed(self, **renames: str) -> Materialized:
        """Rename columns simultaneously, given as ``old="new"``."""
        columns = [renames.get(name, name) for name in self.frame.columns]
        return self.reduced_to(self.frame.toDF(*columns))

    def spread(self, output_rows: float) -> DataFrame:
        """Repartition if there are too few partitions for a step producing ``output_rows`` rows."""
        num_tasks = task_count(self.spark, output_rows)
        return (
            self.frame
            if 2 * self.partitions > num_tasks
            else self.frame.repartition(num_tasks)
        )


FrameLike = DataFrame | Materialized


def pin(frame: DataFrame, **metrics: Column) -> Materialized:
    """Materialize ``frame`` as a reliable checkpoint.

    The row count, size in bytes and aggregates given as ``metrics`` are collected in the same pass.
    """
    ensure_checkpoint_root(frame.sparkSession)
    return _materialize_with_metrics(frame, lambda df: df.checkpoint(), metrics)


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Callable[..., Materialized]]:
    """Yield a Parquet-backed ``pin`` for loops in which each iteration replaces the previous state.

    A checkpoint inherits the optimizer's size estimate, which an iterative self-join squares on
    every iteration until planning stalls. Reading from Parquet resets the estimate to the real size.
    Each table is deleted once the next is written, and the last one when the context exits, so
    ``pin`` anything that is needed afterwards.
    """
    tracker, temp_paths = FolderTracker(spark), []

    def write_step(df: DataFrame) -> DataFrame:
        path = new_temp_path(spark, "step")
        tracker.claim(path)
        temp_paths.append(path)
        df.write.parquet(path)
        if len(temp_paths) > 1:
            tracker.release(temp_paths.pop(0))
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield lambda frame, **metrics: _materialize_with_metrics(
            frame, write_step, metrics
        )
    finally:
        for path in temp_paths:
            tracker.release(path)


def wrap_stored_table(table: DataFrame) -> Materialized:
    """Wrap a stored numeric table without copying it, sizing it from its Parquet footers alone."""
    row_count = table.count()
    row_bytes = WORD_BYTES * (len(table.columns) + 1)
    return Materialized(
        table, row_count, row_count * row_bytes, max(len(table.inputFiles()), 1), {}
    )


def ensure_materialized(data: FrameLike) -> Materialized:
    """Materialize ``data`` unless it is already materialized."""
    return data if isinstance(data, Materialized) else pin(data)


def as_dataframe(data: FrameLike) -> DataFrame:
    """Return ``data`` as a DataFrame, unwrapping it if necessary."""
    return data.frame if isinstance(data, Materialized) else data


def estimate_row_bytes(frame: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    size_exprs = [
        _size_estimate_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    ]
    return F.expr(" + ".join([f"{WORD_BYTES}L", *size_exprs]))


def _materialize_with_metrics(
    frame: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    metrics: Mapping[str, Column],
) -> Materialized:
    size_metrics = {
        "_rows": F.expr("count(*)"),
        "_bytes": F.sum(estimate_row_bytes(frame)),
        "_last_partition": F.expr("max(spark_partition_id())"),
    }
    observation = Observation()
    metric_exprs = [
        metric.alias(name) for name, metric in {**size_metrics, **metrics}.items()
    ]
    stored_df = materialize(frame.observe(observation, *metric_exprs))
    observed = dict(observation.get)
    row_count, size_bytes, last_partition = (
        observed.pop(name) or 0 for name in size_metrics
    )
    return Materialized(stored_df, row_count, size_bytes, last_partition + 1, observed)


def _size_estimate_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        size_sql = f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        size_sql = " + ".join(
            _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        element_size = _size_estimate_sql("entry", dtype.elementType)
        if element_size.isdigit():
            size_sql = f"array_size({expr}) * {element_size}L"
        else:
            size_sql = (
                f"aggregate({expr}, 0L, (total, entry) -> total + {element_size})"
            )
    else:
        return str(WORD_BYTES)
    return f"{_HEADER_BYTES} + coalesce({size_sql}, 0)"
