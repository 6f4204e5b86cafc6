"""Resumable mining: one folder per itemset size, so an interrupted run keeps its finished levels."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, xxhash64

from pairwell.functions.itemsets import format_itemset_line
from pairwell.operators.itemsets.mining import ITEMSET_SCHEMA, MAX_SIZE, Search
from pairwell.operators.itemsets.support import Support
from pairwell.operators.parsing import parse_transaction_lines
from pairwell.scale.pinning import pin
from pairwell.sources import folders
from pairwell.sources.sinks import (
    level_folder,
    read_complete_table,
    overwrite_table,
    overwrite_text,
    require_no_levels,
)
from pairwell.sources.tables import empty_table


class RunMismatchError(ValueError):
    """The output folder belongs to a run with a different input, support or output format."""


def mine_resumably(
    lines: DataFrame,
    output: str,
    support: Support,
    max_size: int = MAX_SIZE,
    as_text: bool = False,
) -> DataFrame:
    """Mine transaction lines into the folders ``output/result-<size>`` and return all itemsets.

    The output is Parquet or, with ``as_text``, ``a,b:support`` lines, in which case single items are
    counted by occurrence. These lines cannot be parsed back if items contain commas, so the
    itemsets are then also stored under ``output/levels``.

    Each level is written before the next starts. Levels completed by an earlier run are reused
    unchanged, and a partially written one is recomputed. The first run records its settings and a
    digest of the input; a later run with different values raises ``RunMismatchError``.
    """
    spark = lines.sparkSession
    n = _register_or_validate_run(
        lines, output, f"at {support}{' as text' * as_text}", max_size
    )
    table_root = f"{output}/levels" if as_text else output
    paths = {size: level_folder(table_root, size) for size in range(1, max_size + 1)}
    missing = [
        size for size, path in paths.items() if not folders.is_complete(spark, path)
    ]
    completed_size = min(missing, default=max_size + 1) - 1
    item_column = "tokens" if as_text else "items"
    levels = _mine_remaining_levels(
        parse_transaction_lines(lines), item_column, n, support, paths, completed_size
    )
    for size, path in paths.items():
        level = (
            next(levels, empty_table(spark, ITEMSET_SCHEMA))
            if size > completed_size
            else None
        )
        if size in missing:
            overwrite_table(level, path)
        if as_text and not folders.is_complete(spark, level_folder(output, size)):
            itemsets = read_complete_table(spark, path, ITEMSET_SCHEMA)
            overwrite_text(
                itemsets.select(format_itemset_line()), level_folder(output, size)
            )
    return spark.read.schema(ITEMSET_SCHEMA).parquet(*paths.values())


def _mine_remaining_levels(
    baskets: DataFrame,
    item_column: str,
    n: int,
    support: Support,
    paths: dict[int, str],
    completed_size: int,
) -> Iterator[DataFrame]:
    """Lazily yield the itemsets of each size above ``completed_size``."""

    def read_level(size: int) -> DataFrame:
        level = read_complete_table(baskets.sparkSession, paths[size], ITEMSET_SCHEMA)
        return level.select(lit(n).cast("bigint"), "itemset", "freq").toDF(
            "n", "path", "freq"
        )

    if completed_size:
        search = Search(
            baskets,
            pin(read_level(1).select("n", get("path", 0).alias("item"), "freq")),
        )
    else:
        search = Search.at(baskets, support, counted=item_column)
    if completed_size < 2:
        levels = search.levels(support, len(paths), stepwise=True)
    else:
        last_level = pin(read_level(completed_size))
        levels = search.levels_above(
            last_level, completed_size, support, len(paths), stepwise=True
        )
    yield from (
        search.as_itemsets(level) for size, level in levels if size > completed_size
    )


def _register_or_validate_run(
    lines: DataFrame, output: str, settings: str, max_size: int
) -> int:
    """Write or validate the run metadata in ``output`` and return the number of input lines."""
    spark = lines.sparkSession
    n, digest = lines.agg(
        count("*"), F.sum(xxhash64("raw_line").cast("decimal(38,0)"))
    ).first()
    description = f"{n} lines of digest {digest} {settings}"
    metadata_path = f"{output}/run-info"
    if not folders.is_complete(spark, metadata_path):
        require_no_levels(spark, output, max(max_size, MAX_SIZE))
        overwrite_table(
            spark.range(0, 1, 1, 1).select(lit(description).alias("run")), metadata_path
        )
    elif (
        recorded := read_complete_table(spark, metadata_path, "run string").first().run
    ) != description:
        raise RunMismatchError(
            f"{output} was begun with {recorded}, not with {description}"
        )
    return n
