"""Parsing, validation and data quality audits for rating and transaction lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    isnull,
    lit,
    rtrim,
    size,
    split,
    struct,
    trim,
    when,
)

from pairwell.functions.ratings import is_finite, parse_id, parse_pref, split_fields

VALID = "ok"


class InvalidLinesError(ValueError):
    """Raised in strict mode when a rating line cannot be parsed."""


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``pref`` and a ``status`` with the first validation error.

    Each line holds ``user``, ``item`` and ``pref``. Any extra fields are ignored.
    """
    # Spark does not inline a generator into downstream filters, so exploding single-element
    # arrays ensures that each line is split and matched only once.
    fields = split_fields("raw_line", limit=4)
    values = struct(
        parse_id(get("fields", 0)).alias("user_id"),
        parse_id(get("fields", 1)).alias("item_id"),
        parse_pref(get("fields", 2)).alias("pref"),
    )
    status = (
        when(trim("raw_line") == "", "blank")
        .when(size("fields") < 3, "too_few_fields")
        .when(isnull("user_id"), "bad_user")
        .when(isnull("item_id"), "bad_item")
        .when(is_finite("pref"), VALID)
        .otherwise("bad_pref")
    )
    return (
        lines.withColumn("fields", explode(array(fields)))
        .select("*", inline(array(values)))
        .withColumn("status", status)
        .drop("fields")
    )


def split_rating_lines(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return valid lines as typed ratings, and rejected lines unchanged with a ``reason``.

    With ``strict``, an invalid line raises ``InvalidLinesError`` instead.
    """
    parsed = parse_rating_lines(lines)
    status = col("status")
    ratings = parsed.where(status == VALID).drop("file_name", "raw_line", "status")
    rejected = parsed.where(status != VALID).select(
        *lines.columns, status.alias("reason")
    )
    if strict and (line := rejected.first()):
        raise InvalidLinesError(f"{line.file_name}: {line.reason}: {line.raw_line!r}")
    return ratings, rejected


def audit_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id for each file and status."""
    return (
        parse_rating_lines(lines)
        .groupBy("file_name", "status")
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def parse_transaction_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with ``tid``, the remaining ``tokens`` and the deduplicated ``items``.

    Every line is a transaction, including blank lines. Trailing spaces are trimmed and each
    remaining space is a delimiter, so two consecutive spaces produce an empty item.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    tokenized = lines.select(
        *passthrough_cols, split(rtrim("raw_line"), " ").alias("words")
    )
    tokens = F.slice("words", 2, size("words"))
    parsed = tokenized.select(
        *passthrough_cols, get("words", 0).alias("tid"), tokens.alias("tokens")
    )
    return parsed.withColumn("items", array_distinct("tokens"))


def audit_transaction_lines(lines: DataFrame) -> DataFrame:
    """Per file, count the lines that distort support without causing an error."""
    parsed = parse_transaction_lines(lines)
    n_tokens = size("tokens")
    has_tid = col("tid") != ""
    issue_counts = parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(n_tokens == 0).alias("no_items"),
        count_if(array_contains("tokens", "")).alias("empty_item"),
        count_if(size("items") < n_tokens).alias("repeated_item"),
        count_if(has_tid).alias("with_tid"),
        F.max(n_tokens).alias("max_tokens"),
    )
    # A tid that occurs once belongs to one file. Counting those avoids a possibly skewed join on tid.
    unique_tid_counts = (
        parsed.where(has_tid)
        .groupBy("tid")
        .agg(count("*").alias("uses"), F.min("file_name").alias("file_name"))
        .where(col("uses") == 1)
        .groupBy("file_name")
        .agg(count("*").alias("unshared"))
    )
    return issue_counts.join(unique_tid_counts, "file_name", "left").select(
        "file_name",
        "n_lines",
        "no_items",
        "empty_item",
        "repeated_item",
        (col("with_tid") - coalesce("unshared", lit(0))).alias("shared_tid"),
        "max_tokens",
    )
