"""Approximate distinct rater counts per item using HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from pairwell.functions.calendar import period_start
from pairwell.operators.recommender.ratings import filter_timestamped_ratings

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(log: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the raters for each item and month."""
    return (
        filter_timestamped_ratings(log)
        .groupBy("item_id", period_start("rated_at", "month").alias("month_start"))
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct raters per item from ``build_monthly_sketches``."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("item_id").orderBy("month_start")
    )
    return sketches.select(
        "item_id",
        "month_start",
        hll_sketch_estimate("sketch").alias("est_raters"),
        hll_sketch_estimate(cumulative_sketch).alias("est_raters_to_date"),
    )
