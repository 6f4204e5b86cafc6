"""Assertions that compare a DataFrame with a DuckDB query result or with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from pairwell.sources.tables import SCHEMAS


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB statement with the input tables in ``tables_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(path_glob)).to_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected = run_sql(statement, tables_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, _to_tuples(expected))


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding errors."""
    actual = collect_sorted(df)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        is_match = got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
        assert is_match, f"{got} instead of {wanted}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(_to_tuples(df.toArrow()), key=_sort_key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
