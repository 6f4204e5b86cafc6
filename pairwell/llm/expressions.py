"""Text and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
    translate,
    when,
)

# A word is a sequence of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression inlined in a ``transform`` or ``filter`` lambda would be re-evaluated for every
    element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass, giving O(n log n) work; appending to an array in ``aggregate``
    would be O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)
