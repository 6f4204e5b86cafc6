"""Synthetic test documents and helpers for checking results."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row content node label key size count token target spans term origin bucket length start"
    " quality fingerprint block row_key row_id copies group best"
).split()

# Null, empty, blank and one-word texts, unusual whitespace and Unicode, a duplicate row, a null ID.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "  oNE\n"),
    (9006, "ÉCOLE\u00a0Straße İ ΟΔΟΣ 日本語 😀 e\u0301 a\x00b\u2028c"),
    (9007, "the same row comes twice in this table"),
    (9007, "the same row comes twice in this table"),
    (None, "a row without an id"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random lowercase words."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    numbers = " ".join(str(rng.randrange(vocabulary)) for _ in range(num_words))
    return numbers.translate(digits_to_letters)


def replace_random_words(rng: random.Random, text: str, num_changes: int) -> str:
    """Return the text with randomly chosen words replaced."""
    words = text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = "x" + random_text(rng, 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow()).coalesce(
        3
    )
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_input_tables(tmp_path: Path, **tables: DataFrame) -> str:
    """Write the tables as Parquet in the layout that the jobs expect."""
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def read_stored_rows(tables: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table: pa.Table = pq.read_table(
        f"{tables}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def split_words(text: str | None) -> list[bytes]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def word_shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return the distinct ``width``-word shingles; a shorter text with any words yields one."""
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def is_jvm_only(plans: list[str]) -> bool:
    """Return whether plans were captured and all of them run entirely in the JVM."""
    return bool(plans) and not any(
        node in plan for plan in plans for node in ("Python", "InArrow", "InPandas")
    )


def brute_force_components(ids: list, are_linked) -> list[tuple]:
    """Return ``(component_id, n_links)`` for each row by testing all pairs of row indices."""
    neighbours = [set() for _ in ids]
    for i in range(len(ids)):
        for j in range(i):
            if are_linked(i, j):
                neighbours[i].add(j)
                neighbours[j].add(i)
    components = []
    for node in range(len(ids)):
        visited, frontier = {node}, {node}
        while frontier:
            frontier = set().union(*(neighbours[i] for i in frontier)) - visited
            visited |= frontier
        component_id = min(
            (ids[i] for i in visited if ids[i] is not None), default=None
        )
        components.append((component_id, len(neighbours[node])))
    return components
