"""Top-N rankings and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, row_number, spark_partition_id

from pairwell.scale.pinning import pin


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark plans this filter as a window group limit for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``: each task keeps only its local top rows,
    which shrinks skewed groups before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= n)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of ``value``; ``order_by`` must define a unique ordering.

    The rows are range-partitioned. Each partition computes its own cumulative sum, offset by the
    total of all preceding partitions.
    """
    partitioned = pin(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(partitioned.frame.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(partitioned.partitions)), initial=0
    )
    partition_cumsum = F.sum(value).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    running_total = get(lit(list(offsets)), "_range") + partition_cumsum
    return partitioned.frame.select(*df.columns, running_total.alias(output_col))
