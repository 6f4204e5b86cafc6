"""Size limits read from the session config. They affect how work is split, never the results."""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer session setting and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table, in bytes.
BROADCAST_BYTES = Limit("spark.pairwell.broadcastBytes", 64 * 1024 * 1024)
# Target number of output rows per task in a fan-out stage.
ROWS_PER_TASK = Limit("spark.pairwell.rowsPerTask", 1_000_000)
# Maximum number of tasks per stage.
MAX_TASKS = Limit("spark.pairwell.mostTasks", 200_000)
# Number of group members held in one array during pair counting.
BLOCK_SIZE = Limit("spark.pairwell.blockSize", 512)
# Number of matrix cells a task holds in memory while scoring a block of users.
TILE_CELLS = Limit("spark.pairwell.tileCells", 4_000_000)
# Maximum number of items to inline in a filter instead of using a join.
INLINE_ITEMS = Limit("spark.pairwell.inlineItems", 2_000)
# Number of appends to a versioned table that are compacted into one subdirectory.
COMPACT_EVERY = Limit("spark.pairwell.compactEvery", 16)

# To use idle cores, tasks may be smaller than ``ROWS_PER_TASK`` by up to this factor.
_MAX_SPLIT_FACTOR = 20


def task_count(spark: SparkSession, output_rows: float) -> int:
    """Return the number of tasks for a stage that produces ``output_rows`` rows.

    Adaptive query execution sizes tasks by input bytes, which gives too few tasks for a stage with
    small input and large output.
    """
    cores = spark.sparkContext.defaultParallelism
    max_tasks = MAX_TASKS.of(spark)
    full_tasks = output_rows / ROWS_PER_TASK.of(spark)
    return min(
        max_tasks,
        math.ceil(max(1, full_tasks, min(cores, _MAX_SPLIT_FACTOR * full_tasks))),
    )
