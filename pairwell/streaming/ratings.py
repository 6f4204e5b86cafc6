"""Structured Streaming jobs for rating data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    make_dt_interval,
    sort_array,
    struct,
    unix_date,
)

from pairwell.functions.calendar import period_start
from pairwell.operators.parsing import split_rating_lines
from pairwell.operators.recommender.changes import RatingStore, matrix_table
from pairwell.operators.recommender.cooccurrence import cooccurrence_delta, fit_model
from pairwell.operators.recommender.lists import top_lists
from pairwell.operators.recommender.ratings import (
    USER_ITEM_KEY,
    kept_ratings,
    requested_pairs,
    filter_timestamped_ratings,
    filter_valid_ratings,
    distinct_users,
)
from pairwell.operators.recommender.scoring import score_requests
from pairwell.scale.clustering import filter_by_keys
from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import pin, wrap_stored_table
from pairwell.sources.tables import SCHEMAS
from pairwell.sources.versioned import merge_latest_by_key, merge_sum_by_key
from pairwell.streaming.job import StreamJob

_PAIR_SCHEMA = "user_id bigint, item_id bigint"
_RATING_SCHEMA = f"{_PAIR_SCHEMA}, pref double"


class LineIngest(StreamJob):
    """Parse rating lines into one row per user and item; invalid lines go to ``quarantine``."""

    reads = "rating_lines"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.ratings = self._table(
            "ratings", f"{_RATING_SCHEMA}, n_lines bigint", self._merged
        )
        self.quarantine = self._table(
            "quarantine", "file_name string, raw_line string, reason string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings_df, rejected_df = split_rating_lines(batch_df)
        self.quarantine.append(batch_id, rejected_df)
        self.ratings.append(
            batch_id, self._merged(ratings_df.withColumn("n_lines", lit(1)))
        )

    def result(self) -> DataFrame:
        return self.ratings.read()

    @staticmethod
    def _merged(df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_ITEM_KEY).agg(
            F.max("pref").alias("pref"), F.sum("n_lines").alias("n_lines")
        )


class ChangeMerge(StreamJob):
    """Merge a CDC stream into the latest state of each rating, including tombstones."""

    reads = "rating_changes"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.store = RatingStore(spark, base_path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.states.read().select(
            *USER_ITEM_KEY, "pref", "deleted", "change_id"
        )


class LiveCooccurrence(StreamJob):
    """Update the co-occurrence matrix by pairing each new item with its user's full history.

    History is stored in a table instead of per-user state, so it scales to highly active users.
    """

    reads = "ratings"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.history = self._table("history", _PAIR_SCHEMA, cluster_by="user_id")
        self.matrix = matrix_table(spark, f"{base_path}/matrix")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = filter_valid_ratings(batch_df).select(
            *USER_ITEM_KEY, lit(1).alias("step")
        )
        existing_df = filter_by_keys(
            self.history.read(batch_id - 1), distinct_users(incoming_df)
        )
        combined_df = incoming_df.union(existing_df.select(*USER_ITEM_KEY, lit(0)))
        deltas = pin(
            combined_df.groupBy(*USER_ITEM_KEY).agg(F.min("step").alias("step"))
        )
        self.history.append(batch_id, deltas.frame.where(col("step") == 1))
        self.matrix.append(batch_id, cooccurrence_delta(deltas))

    def result(self) -> DataFrame:
        return self.matrix.read()


class _ScoringJob(StreamJob):
    """Base class for jobs that score against a static ``ratings_df`` and a model fitted on it.

    Both are written when the job first starts, clustered by their lookup keys. Each micro-batch
    then reads only the ratings for its users and the matrix entries for its items.
    """

    reads = "test_ratings"

    def __init__(
        self, spark: SparkSession, base_path: str, ratings_df: DataFrame, model_key: str
    ):
        super().__init__(spark, base_path)
        self._ratings = self._fixed_table(
            "fixed-ratings", "user_id", lambda: kept_ratings(ratings_df)
        )
        self._model = self._fixed_table(
            "fixed-model",
            model_key,
            lambda: fit_model(wrap_stored_table(self._ratings)).frame,
        )


class LivePredictions(_ScoringJob):
    """Emit one prediction per request, using static ratings and a static model."""

    def __init__(self, spark: SparkSession, base_path: str, ratings_df: DataFrame):
        super().__init__(spark, base_path, ratings_df, model_key="other_id")
        self.answers = self._table("answers", f"{_PAIR_SCHEMA}, score double")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = pin(requested_pairs(batch_df)).frame
        target_items = pin(
            requests_df.select(col("item_id").alias("other_id")).distinct()
        )
        profiles = pin(filter_by_keys(self._ratings, distinct_users(requests_df)))
        scores = score_requests(
            requests_df, profiles, pin(filter_by_keys(self._model, target_items))
        )
        self.answers.append(
            batch_id,
            lookup_join(batch_df.select(*USER_ITEM_KEY), scores, USER_ITEM_KEY, "left"),
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class LiveTopLists(_ScoringJob):
    """Refresh the top-N recommendations of users with new ratings, using a static model."""

    _ENTRIES = "array<struct<place:int, item_id:bigint, score:double, weight:bigint>>"

    def __init__(self, spark: SparkSession, base_path: str, ratings_df: DataFrame):
        super().__init__(spark, base_path, ratings_df, model_key="item_id")
        self.history = self._table(
            "history", _RATING_SCHEMA, kept_ratings, cluster_by="user_id"
        )
        self.serving = self._table(
            "serving",
            f"user_id bigint, entries {self._ENTRIES}",
            merge_latest_by_key("user_id"),
            "user_id",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.append(batch_id, kept_ratings(batch_df))
        users = distinct_users(self.history.appended_after(batch_id - 1))
        history_df = self.history.read(batch_id, lambda df: filter_by_keys(df, users))
        profiles = pin(
            kept_ratings(history_df.unionByName(filter_by_keys(self._ratings, users)))
        )
        rated_items = pin(profiles.frame.select("item_id").distinct())
        top_n_df = top_lists(profiles, pin(filter_by_keys(self._model, rated_items)))
        entries = sort_array(
            collect_list(struct("place", "item_id", "score", "weight"))
        )
        entries_df = top_n_df.groupBy("user_id").agg(entries.alias("entries"))
        # Left join so that users with no recommendations still get a row, clearing their old list.
        self.serving.append(batch_id, users.frame.join(entries_df, "user_id", "left"))

    def result(self) -> DataFrame:
        return self.serving.read().select("user_id", inline("entries"))


class WeeklyActivity(StreamJob):
    """Aggregate deduplicated ratings by item and week, routing late rows to ``late``.

    Lateness is determined by each row's ``rated_at`` and ``received_at``. A watermark would make it
    depend on arrival order, so rows are deduplicated against an events table instead. That table is
    clustered by day, and each micro-batch reads only the days for which it has events.
    """

    reads = "ratings"
    _EVENT = [*USER_ITEM_KEY, "pref", "rated_at", "day"]

    def __init__(
        self, spark: SparkSession, base_path: str, late_after_hours: int = 168
    ):
        super().__init__(spark, base_path)
        self._late_after_hours = late_after_hours
        self.late = self._table("late", SCHEMAS["ratings"])
        self.events = self._table(
            "events",
            f"{_RATING_SCHEMA}, rated_at timestamp_ntz, day bigint",
            cluster_by="day",
        )
        self.weeks = self._table(
            "weeks",
            "item_id bigint, week_start date, n_events bigint, pref_sum double",
            merge_sum_by_key("item_id", "week_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deadline = col("rated_at") + make_dt_interval(hours=lit(self._late_after_hours))
        return filter_timestamped_ratings(stream_df).withColumn(
            "is_late", col("received_at") > deadline
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.append(batch_id, batch_df.where("is_late"))
        day = unix_date(col("rated_at").cast("date")).cast("bigint")
        incoming_df = (
            batch_df.where("NOT is_late").withColumn("day", day).select(*self._EVENT)
        )
        existing_df = filter_by_keys(
            self.events.read(batch_id - 1), pin(incoming_df.select("day").distinct())
        )
        self.events.append(
            batch_id, incoming_df.distinct().join(existing_df, self._EVENT, "left_anti")
        )
        weekly_df = (
            self.events.appended_after(batch_id - 1)
            .groupBy("item_id", period_start("rated_at", "week").alias("week_start"))
            .agg(count("*").alias("n_events"), F.sum("pref").alias("pref_sum"))
        )
        self.weeks.append(batch_id, weekly_df)

    def result(self) -> DataFrame:
        mean_pref = (col("pref_sum") / col("n_events")).alias("mean_pref")
        return self.weeks.read().select("item_id", "week_start", "n_events", mean_pref)
