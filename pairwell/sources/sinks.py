"""Writers for Parquet and text output."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from pairwell.functions.itemsets import format_itemset_line
from pairwell.sources import folders

_log = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_PARTITION = 2**33


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table.

    ``compression`` defaults to the session's Parquet codec.
    """
    _require_safe_overwrite(df.sparkSession, path)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Overwrite the quarantine table with the rejected rows, and log a warning if there are any."""
    if count := overwrite_table(rejected_df, path).count():
        _log.warning("set %d invalid lines aside in %s", count, path)


def read_complete_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, raising an error if it is missing or only partially written."""
    if not folders.is_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or only partly written")
    return spark.read.schema(schema).parquet(path)


def overwrite_text(lines: DataFrame, path: str) -> None:
    """Overwrite the text output at ``path`` with a single string column."""
    _require_safe_overwrite(lines.sparkSession, path)
    lines.write.mode("overwrite").text(path)


def write_raw_lines(lines: DataFrame, path: str) -> None:
    """Write the ``raw_line`` column as text files that round-trip exactly.

    Readers strip a byte order mark (BOM) at the start of a file, so an extra one is prepended if
    a file's first line starts with that character.
    """
    line = col("raw_line")
    is_first_line = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    bom_prefix = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    _require_safe_overwrite(lines.sparkSession, path)
    writer = lines.select(concat(bom_prefix, line)).write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite").text(path)


def level_folder(output_dir: str, size: int) -> str:
    """Return the output directory for itemsets of the given size."""
    return f"{output_dir}/result-{size}"


def require_no_levels(spark: SparkSession, output_dir: str, max_size: int) -> None:
    """Raise if any level's output directory exists, so a run can fail before doing any work."""
    for size in range(1, max_size + 1):
        if folders.exists(spark, level_folder(output_dir, size)):
            raise FileExistsError(f"{level_folder(output_dir, size)} exists already")


def write_itemset_levels(itemsets: DataFrame, output_dir: str, max_size: int) -> None:
    """Write itemsets as text to one new directory per size, including sizes with no itemsets."""
    for size in range(1, max_size + 1):
        lines = itemsets.where(col("k") == size).select(format_itemset_line())
        lines.write.mode("errorifexists").text(level_folder(output_dir, size))


def _require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, to guard against a mistyped path."""
    for name in folders.list_folder(spark, path):
        if not (
            name.startswith(("part-", ".part-", "_", "._", ".spark-staging"))
            or "=" in name
        ):
            raise FileExistsError(
                f"{path} holds {name}, which is not the output of an earlier run"
            )
