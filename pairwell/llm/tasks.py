"""Run NumPy code inside Spark tasks, on batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.group import GroupedData

from pairwell.llm.arrays import run_offsets
from pairwell.llm.expressions import text_or_empty
from pairwell.scale.limits import Limit, task_count
from pairwell.scale.workers import configure_worker_pythonpath

# Bytes of text that a task holds in memory at a time. A soft limit: documents are never split.
BATCH_BYTES = Limit("spark.pairwell.llm.batchBytes", 4 * 1024 * 1024)
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.RecordBatch], pa.RecordBatch]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null) to avoid column name collisions."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size if it is unset.

    By default Spark sends 10,000 documents per batch. It buffers them twice off-heap, and the
    worker holds a third copy.
    """
    configure_worker_pythonpath(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES.default)


def map_texts(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of whole rows containing about ``BATCH_BYTES`` of ``text``."""
    prepare_workers(df.sparkSession)
    batch_bytes = BATCH_BYTES.of(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], batch_bytes):
                yield func(batch[chunk])
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as Arrow scalars. Intended for rows of packed arrays."""
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.concat_batches([func(*row) for row in zip(*batch.columns)])

    return df.mapInArrow(map_partition, schema)


def group_by_shard(df: DataFrame, n_values: int) -> GroupedData:
    """Group by ``shard``, assigned round-robin to enough partitions for ``n_values`` packed values."""
    return df.repartitionById(task_count(df.sparkSession, n_values), "shard").groupBy(
        "shard"
    )


def text_slices(texts: pa.Array, batch_bytes: int) -> list[slice]:
    """Return slices that split the array into batches of whole texts of about ``batch_bytes``."""
    offsets = run_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // batch_bytes, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]
