"""Versioned Parquet tables with atomic, idempotent updates."""

import logging
import math
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from pairwell.scale.clustering import cluster_by_key
from pairwell.scale.limits import COMPACT_EVERY
from pairwell.sources import folders
from pairwell.sources.tables import empty_table

_log = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame], DataFrame]

_PART_NAME = re.compile(r"(full|delta|run[0-9]+)-([0-9]+)")


class _Part(NamedTuple):
    """A subdirectory covering ``span`` versions, up to and including ``version``."""

    version: int
    span: float

    @classmethod
    def named(cls, kind: str, version: str) -> "_Part":
        span = {"full": math.inf, "delta": 1}.get(kind) or int(kind.removeprefix("run"))
        return cls(int(version), span)

    @property
    def name(self) -> str:
        kind = {math.inf: "full", 1: "delta"}.get(self.span, f"run{self.span}")
        return f"{kind}-{self.version:010d}"


class VersionedTable:
    """A merge-on-read table stored as one Parquet subdirectory per update.

    ``append`` writes a delta and ``replace`` writes a full snapshot. Readers load the latest
    snapshot and all later deltas and combine them with ``merge``, which has access to each row's
    ``version``; without a merge function the table is an append-only log. Rows matching the
    ``deleted`` predicate are filtered out.

    Every ``COMPACT_EVERY`` deltas are compacted into one subdirectory, and those are compacted in
    turn by the same factor. Read and write amplification therefore grow only logarithmically with
    the number of updates. Rows are stored sorted by ``cluster_by``, if given.

    A subdirectory becomes visible only once its write commits, and a committed version is never
    rewritten. An interrupted writer therefore leaves either the old or the new version, and
    replaying a micro-batch is a no-op. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
        cluster_by: str | None = None,
        deleted: str = "false",
    ):
        self.spark = spark
        self.path = path
        self._schema = f"{schema}, version bigint"
        self._merge = merge or (lambda df: df)
        self._compact_every = max(2, COMPACT_EVERY.of(spark))
        self._cluster_by = cluster_by
        self._deleted = deleted
        self._own = folders.FolderTracker(spark)
        self._columns = StructType.fromDDL(schema).names

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.version for part in self._current_parts()), default=-1)

    def read(
        self,
        version: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``key_filter`` is applied before the merge, so only rows with the selected keys are shuffled.
        """
        parts = self._current_parts(version)
        df = key_filter(self._load(parts)) if key_filter else self._load(parts)
        if any(part.span < math.inf for part in parts):
            df = self._merge(df).where(f"NOT ({self._deleted})")
        return df.select(*self._columns)

    def has_history_from(self, version: int) -> bool:
        """Return whether ``version`` and all later deltas still exist, with none lost to compaction."""
        parts = self._parts()
        deltas = (
            _Part(delta_version, 1)
            for delta_version in range(version + 1, self.latest() + 1)
        )
        return any(part.version == version for part in parts) and set(parts).issuperset(
            deltas
        )

    def appended_after(self, version: int) -> DataFrame:
        """Return the unmerged rows of all committed deltas after ``version``."""
        deltas = [
            part for part in self._parts() if part.version > version and part.span == 1
        ]
        return self._load([part for part in deltas if self._is_complete(part)]).drop(
            "version"
        )

    def append(self, version: int, df: DataFrame) -> None:
        """Write ``df`` as a delta, and run a compaction if one is due."""
        self._write(_Part(version, 1), df)
        span = 1
        while (version + 1) % (span * self._compact_every) == 0:
            span *= self._compact_every
        if span > 1:
            parts = [
                part
                for part in self._current_parts(version)
                if part.version > version - span
            ]
            if parts[-1].span == math.inf:
                self._write(_Part(version, math.inf), self.read(version))
            else:
                self._write(_Part(version, span), self._merge(self._load(parts)))
        self._release_superseded()

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a full snapshot."""
        self._write(_Part(version, math.inf), df)
        self._release_superseded()

    def superseded(self) -> list[str]:
        """Return the subdirectories that neither the latest nor the previous version needs.

        This instance deletes only those it wrote itself; those from earlier runs are left in place.
        """
        latest = self.latest()
        retained = self._current_parts(latest - 1)
        obsolete = (
            part
            for part in self._parts()
            if part.version < latest and part not in retained
        )
        return [self._folder(part) for part in obsolete]

    def _release_superseded(self) -> None:
        for part_path in self.superseded():
            self._own.release(part_path)

    def _write(self, part: _Part, df: DataFrame) -> None:
        part_path = self._folder(part)
        if self._is_complete(part):
            _log.info("%s was finished before and stays as it is", part_path)
            return
        self._own.claim(part_path)
        df = df.select(
            *self._columns, lit(part.version).cast("bigint").alias("version")
        )
        if key := self._cluster_by:
            df = (
                cluster_by_key(df, key)
                if part.span > 1
                else df.sortWithinPartitions(key)
            )
        df.write.mode("overwrite").parquet(part_path)
        _log.info("wrote %s", part_path)

    def _load(self, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*map(self._folder, parts))

    def _current_parts(self, version: int | None = None) -> list[_Part]:
        """Return the minimal set of committed parts needed to read ``version``, newest first."""
        parts = []
        max_version = math.inf if version is None else version
        for part in sorted(self._parts(), reverse=True):
            if part.version <= max_version and self._is_complete(part):
                parts.append(part)
                max_version = part.version - part.span
        return parts

    def _parts(self) -> list[_Part]:
        matches = map(_PART_NAME.fullmatch, folders.list_folder(self.spark, self.path))
        return [_Part.named(*match.groups()) for match in matches if match]

    def _is_complete(self, part: _Part) -> bool:
        return folders.is_complete(self.spark, self._folder(part))

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.name}"


def merge_latest_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the latest record for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*[name for name in df.columns if name not in keys])
        latest_df = df.groupBy(*keys).agg(max_by(values, "version").alias("newest"))
        return latest_df.select(*keys, "newest.*")

    return merge


def merge_sum_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that sums the value columns across all updates for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "version")]
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_cols])

    return merge
