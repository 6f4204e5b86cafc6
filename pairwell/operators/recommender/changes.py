"""Incremental updates to the stored ratings, matrix and recommendation lists from a change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from pairwell.functions.ratings import has_ids, is_finite
from pairwell.operators.recommender.cooccurrence import (
    CELL_KEY,
    MODEL_SCHEMA,
    cooccurrence,
    cooccurrence_delta,
)
from pairwell.operators.recommender.ratings import (
    USER_ITEM_KEY,
    ratings_of,
    distinct_users,
)
from pairwell.scale.pinning import Materialized, pin
from pairwell.sources.tables import SCHEMAS
from pairwell.sources.versioned import (
    VersionedTable,
    merge_latest_by_key,
    merge_sum_by_key,
)

_STATE_SCHEMA = (
    "user_id bigint, item_id bigint, pref double, deleted boolean, changed_at timestamp_ntz,"
    " change_id bigint, loaded boolean"
)


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid changes, and the rejected changes with a ``reason``.

    A valid change has both ids and is exactly a ``delete``, or an ``upsert`` with a finite pref.
    """
    op = col("op")
    reason = (
        when(~has_ids(), "missing_id")
        .when((op == "delete") | ((op == "upsert") & is_finite("pref")), None)
        .when(op == "upsert", "bad_pref")
        .otherwise("bad_op")
    )
    rejected = changes.withColumn("reason", reason).where(col("reason").isNotNull())
    return changes.where(reason.isNull()), rejected


class RatingStore:
    """Versioned store of the current rating per user and item: an initial load plus changes.

    The latest change per key wins, ordered by ``changed_at`` and then ``change_id``, and deletes
    are kept as tombstones. Late, out-of-order and duplicate changes are therefore safe to apply.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.states = VersionedTable(
            spark, f"{base_path}/ratings", _STATE_SCHEMA, _get_latest_states
        )
        self.quarantine = VersionedTable(
            spark,
            f"{base_path}/quarantine",
            f"{SCHEMAS['rating_changes']}, reason string",
            merge_latest_by_key("change_id"),
        )

    def load(self, ratings: DataFrame) -> None:
        """Store the initial ratings as version 0. Any change takes precedence over them."""
        self.states.replace(
            0,
            ratings.withColumns(
                {
                    "deleted": lit(False),
                    "changed_at": lit(None).cast("timestamp_ntz"),
                    "change_id": lit(None).cast("bigint"),
                    "loaded": lit(True),
                }
            ),
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply the valid changes and quarantine the rest, by default as the next version."""
        if version is None:
            version = self.states.latest() + 1
        valid, rejected = split_changes(changes)
        is_delete = col("op") == "delete"
        states = valid.withColumns(
            {
                "deleted": is_delete,
                "pref": when(~is_delete, col("pref")),
                "loaded": lit(False),
            }
        )
        self.quarantine.append(version, rejected)
        self.states.append(version, _get_latest_states(states))

    def ratings(
        self, version: int | None = None, users: Materialized | None = None
    ) -> DataFrame:
        """Return the active ratings, with an ``origin`` of ``kept``, ``updated`` or ``inserted``."""
        origin = (
            when(isnull("change_id"), "kept")
            .when(col("loaded"), "updated")
            .otherwise("inserted")
        )
        states = self.states.read(
            version, partial(ratings_of, users=users) if users else None
        )
        return states.where(~col("deleted")).select(
            *USER_ITEM_KEY, "pref", origin.alias("origin")
        )

    def steps(self, old_version: int, new_version: int) -> DataFrame:
        """Build the ``cooccurrence_delta`` input for users with changes between two versions."""
        if not self.states.has_history_from(old_version):
            raise LookupError(
                f"the changes since version {old_version} were compacted; build afresh"
            )
        users = distinct_users(self.states.appended_after(old_version))
        before, after = (
            self.ratings(version, users).select(*USER_ITEM_KEY, lit(step).alias("step"))
            for version, step in ((old_version, -1), (new_version, 1))
        )
        return (
            before.union(after).groupBy(*USER_ITEM_KEY).agg(F.sum("step").alias("step"))
        )


def matrix_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned matrix table that sums appended deltas and drops cells that reach 0."""

    def merge(cells: DataFrame) -> DataFrame:
        return merge_sum_by_key(*CELL_KEY)(cells).where(col("n") != 0)

    return VersionedTable(spark, path, MODEL_SCHEMA, merge)


def update_matrix(matrix: VersionedTable, store: RatingStore) -> DataFrame:
    """Update ``matrix`` to the version of ``store``; return ``old_n`` and ``new_n`` per changed cell.

    Only users with changes are processed, and only changed cells are written. If the matrix does
    not exist yet, it is built in full and no changes are returned.
    """
    matrix_version = matrix.latest()
    target_version = store.states.latest()
    if matrix_version < 0:
        matrix.replace(
            target_version,
            cooccurrence(pin(store.ratings(target_version).select(*USER_ITEM_KEY))),
        )
    elif matrix_version < target_version:
        matrix.append(
            target_version,
            cooccurrence_delta(pin(store.steps(matrix_version, target_version))),
        )
    deltas = matrix.appended_after(matrix_version).withColumnRenamed("n", "shift")
    old_n = coalesce("n", lit(0))
    old_cells = matrix.read(
        matrix_version, lambda cells: cells.join(deltas, CELL_KEY, "left_semi")
    )
    return deltas.join(old_cells, CELL_KEY, "left").select(
        *CELL_KEY, old_n.alias("old_n"), (old_n + col("shift")).alias("new_n")
    )


def serving_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a versioned table of recommendations, keyed by ``user_id`` and ``place``.

    An appended row is an upsert, or a delete if its ``item_id`` is null.
    """
    schema = "user_id bigint, place int, item_id bigint, score double"
    merge = merge_latest_by_key("user_id", "place")
    return VersionedTable(spark, path, schema, merge, deleted="item_id IS NULL")


def apply_differences(serving: VersionedTable, differences: DataFrame) -> None:
    """Apply the output of ``diff_lists`` to a serving table as upserts and deletes."""
    entries = differences.withColumnsRenamed(
        {"new_item_id": "item_id", "new_score": "score"}
    )
    serving.append(serving.latest() + 1, entries)


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest = F.max(struct("changed_at", "change_id", "deleted", "pref"))
    return (
        states.groupBy(*USER_ITEM_KEY)
        .agg(latest.alias("latest"), F.max("loaded").alias("loaded"))
        .select(*USER_ITEM_KEY, "latest.*", "loaded")
    )
