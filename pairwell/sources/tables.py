"""Schemas and readers for the input tables, each stored as ``<input_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "ratings": (
        "user_id bigint, item_id bigint, pref double, rated_at timestamp_ntz,"
        " received_at timestamp_ntz"
    ),
    "test_ratings": "user_id bigint, item_id bigint, pref double, rated_at timestamp_ntz",
    "rating_changes": (
        "change_id bigint, op string, user_id bigint, item_id bigint, pref double,"
        " changed_at timestamp_ntz"
    ),
    "rating_lines": _LINES_SCHEMA,
    "transaction_lines": _LINES_SCHEMA,
    "baskets": (
        "tid string, item_codes array<string>, shop_id bigint, sold_at timestamp_ntz,"
        " received_at timestamp_ntz"
    ),
    "watched_itemsets": "watch_id bigint, item_codes array<string>",
}

# Tables that archive raw text lines. Their streaming sources are text files rather than Parquet.
TEXT_TABLES = ("rating_lines", "transaction_lines")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer prunes from any plan."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").where(lit(False))


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream new Parquet files from ``landing_dir`` using the schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
