"""Sessionize the rating log and count item-to-item transitions within sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lit,
    make_dt_interval,
    when,
)

from pairwell.operators.recommender.ratings import filter_timestamped_ratings
from pairwell.scale.joins import many_to_many_join, lookup_join
from pairwell.scale.pinning import Materialized
from pairwell.scale.ranking import top_n_per_group, with_running_total


def sessionize(log: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Return ``(session, step, item_id)``, where a step groups a user's ratings at one timestamp.

    Sessions and steps are numbered with global running totals instead of a per-user window, which
    avoids skew from high-volume users such as shared accounts.
    """
    step_key = ["user_id", "rated_at"]
    steps = (
        filter_timestamped_ratings(log)
        .groupBy(*step_key)
        .agg(collect_set("item_id").alias("items"))
    )
    steps = with_running_total(steps, step_key, lit(1), "step")
    session_expiry = col("rated_at") + make_dt_interval(mins=lit(max_gap_minutes))
    previous_steps = steps.select(
        "user_id", (col("step") + 1).alias("step"), session_expiry.alias("deadline")
    )
    is_new_session = (
        when(col("rated_at") <= col("deadline"), 0).otherwise(1).alias("opens")
    )
    flagged_steps = steps.join(previous_steps, ["user_id", "step"], "left").select(
        "step", "items", is_new_session
    )
    sessions = with_running_total(flagged_steps, ["step"], col("opens"), "session")
    return sessions.select("session", "step", explode("items").alias("item_id"))


def get_top_next_items(steps: Materialized, top_n: int) -> DataFrame:
    """Return each item's top next items in ``sessionize`` output, counted once per session."""
    next_steps = steps.frame.select("session", col("step") - 1, "item_id")
    next_steps = steps.reduced_to(next_steps.toDF("session", "step", "next_item_id"))
    transition_counts = (
        many_to_many_join(steps, next_steps, ["session", "step"])
        .where(col("item_id") != col("next_item_id"))
        .groupBy("item_id", "next_item_id")
        .agg(count_distinct("session").alias("n_sessions"))
    )
    ranked = top_n_per_group(
        transition_counts, ["item_id"], [desc("n_sessions"), "next_item_id"], top_n
    )
    session_counts = steps.frame.groupBy("item_id").agg(
        count_distinct("session").alias("holding")
    )
    share = (col("n_sessions") / col("holding")).alias("share")
    joined = lookup_join(ranked, session_counts, ["item_id"])
    return joined.select("item_id", "place", "next_item_id", "n_sessions", share)
