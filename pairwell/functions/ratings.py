"""Column expressions for ratings: parsing fields, rounding to half stars and formatting output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    replace,
    split,
    when,
)

# Field delimiters in a rating line: a comma, a tab or two colons.
_DELIMITERS = (",", "\t", "::")

# Possessive quantifiers prevent backtracking, so matching is linear in the field length.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Floating-point error can put a mean just below a rounding tie, depending on summation order.
TIE_TOLERANCE = 1e-12
# Doubles of this magnitude lack the precision to round to tenths.
_WHOLE_NUMBER_THRESHOLD = 1e15
# Spark formats doubles of this magnitude or more in scientific notation.
_SCI_NOTATION_THRESHOLD = 1e7


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``item_id`` are non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def split_fields(line: str, limit: int) -> Column:
    """Split a rating line into up to ``limit`` fields, normalising delimiters to avoid a regex."""
    separator, *other_delimiters = _DELIMITERS
    normalised = col(line)
    for delimiter in other_delimiters:
        normalised = replace(normalised, lit(delimiter), lit(separator))
    return split(normalised, separator, limit)


def parse_id(field: Column) -> Column:
    """Parse a 64-bit integer from an optional sign and ASCII digits; return null if invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_pref(field: Column) -> Column:
    """Parse an ASCII decimal with optional surrounding spaces; return null if invalid.

    Values that overflow a double become infinite.
    """
    return when(field.rlike(_DECIMAL_PATTERN), field.try_cast("double"))


def round_to_half_star(mean: Column) -> Column:
    """Round to tenths, ties upwards, and then up to a multiple of 0.5: 3.04 -> 3.0, 3.05 -> 3.5."""
    tenths = floor(mean * 10 + (0.5 + TIE_TOLERANCE))
    return when(F.abs(mean) < _WHOLE_NUMBER_THRESHOLD, ceil(tenths / 5) / 2).otherwise(
        mean
    )


def format_recommendation_line() -> Column:
    """Format a row as ``user:item:score``, with the score to one decimal place."""
    score = col("score")
    text = when(F.abs(score) < _SCI_NOTATION_THRESHOLD, score.cast("string")).otherwise(
        format_string("%.1f", score)
    )
    return concat_ws(":", "user_id", "item_id", text)
