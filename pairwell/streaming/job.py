"""Base class for streaming jobs with a state directory and exactly-once micro-batch updates."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairwell.scale.clustering import cluster_by_key
from pairwell.sources.folders import is_complete
from pairwell.sources.sinks import overwrite_table
from pairwell.sources.tables import TEXT_TABLES, stream_table
from pairwell.sources.text import stream_lines
from pairwell.sources.versioned import MergeFunction, VersionedTable

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``state_dir``.

    Each micro-batch writes one version of the job's tables, using the batch ID as the version. On
    restart, Spark replays the unfinished batch with the same ID and already committed versions are
    skipped, so no row is lost or counted twice.
    """

    # Name of the input table that the job streams.
    reads: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.folder = state_dir
        self._tables: list[VersionedTable] = []

    def watch(self, landing_dir: str, files_per_batch: int) -> DataFrame:
        """Return the job's input stream, read from files arriving in ``landing_dir``."""
        if self.reads in TEXT_TABLES:
            return stream_lines(self.spark, landing_dir, files_per_batch)
        return stream_table(self.spark, landing_dir, self.reads, files_per_batch)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results published so far."""

    def start(self, stream: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return writer.foreachBatch(self.apply).trigger(**trigger_options).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if obsolete_paths := self.leftovers():
            _log.warning(
                "earlier runs left folders that can be removed: %s",
                " ".join(obsolete_paths),
            )
        return self.result()

    def leftovers(self) -> list[str]:
        """Return obsolete table subdirectories. A run deletes its own, but not those of earlier runs."""
        return [path for table in self._tables for path in table.superseded()]

    def _table(
        self,
        name: str,
        schema: str,
        merge: MergeFunction | None = None,
        cluster_by: str | None = None,
    ) -> VersionedTable:
        path = f"{self.folder}/{name}"
        self._tables.append(
            VersionedTable(self.spark, path, schema, merge, cluster_by=cluster_by)
        )
        return self._tables[-1]

    def _fixed_table(
        self, name: str, key: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a static table, built on the first run and clustered by ``key`` for point lookups."""
        path = f"{self.folder}/{name}"
        if not is_complete(self.spark, path):
            return overwrite_table(cluster_by_key(build(), key), path)
        return self.spark.read.parquet(path)
