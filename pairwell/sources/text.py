"""Readers that load text files as DataFrames with one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
)

from pairwell.scale.joins import lookup_join
from pairwell.scale.pinning import pin
from pairwell.scale.ranking import with_running_total
from pairwell.sources.sinks import level_folder


def read_lines(spark: SparkSession, path: str, min_partitions: int = 0) -> DataFrame:
    """Read every line of the files under ``path`` as ``(file_name, raw_line)``.

    The result is repartitioned to ``min_partitions`` if the scan produces fewer partitions.
    """
    lines = _select_line_columns(spark.read.text(path))
    needs_repartition = min_partitions and lines.rdd.getNumPartitions() < min_partitions
    return lines.repartition(min_partitions) if needs_repartition else lines


def stream_lines(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream new text files from ``landing_dir`` with the same schema as ``read_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _select_line_columns(reader.text(landing_dir))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a 1-based ``line_id`` across all files in path order.

    This avoids sorting the lines: Spark assigns consecutive IDs within a file split, so only each
    split's line offset has to be computed.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = pin(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in ("file_name", *split_keys)],
            col("value").alias("raw_line"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    splits = lines.frame.groupBy(*split_keys)
    splits = splits.agg(count("*").alias("lines"), F.max("serial").alias("last"))
    split_ends = with_running_total(splits, split_keys, col("lines"), "last_line_id")
    offsets = split_ends.select(
        *split_keys, (col("last_line_id") - col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, split_keys).select(
        (col("serial") + col("shift")).alias("line_id"), "file_name", "raw_line"
    )


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Parse a directory of ``user:item:score`` lines into ``(user_id, item_id, score, out_line)``."""
    fields = split("value", ":")
    return spark.read.text(path).select(
        fields[0].cast("bigint").alias("user_id"),
        fields[1].cast("bigint").alias("item_id"),
        fields[2].cast("double").alias("score"),
        col("value").alias("out_line"),
    )


def read_itemset_levels(
    spark: SparkSession, output_dir: str, max_size: int
) -> DataFrame:
    """Parse the ``a,b:support`` lines in each level's directory into ``(k, items, support)``.

    ``items`` is left as a single string, because an item may itself contain commas and colons.
    """
    lines = spark.read.text(
        [level_folder(output_dir, size) for size in range(1, max_size + 1)]
    )
    return lines.select(
        regexp_extract("_metadata.file_path", "([0-9]+)/[^/]*$", 1)
        .cast("int")
        .alias("k"),
        regexp_replace("value", ":[0-9.E]+$", "").alias("items"),
        substring_index("value", ":", -1).cast("double").alias("support"),
    )


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", col("value").alias("raw_line"))
