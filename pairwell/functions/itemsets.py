"""Column expressions for itemsets, which are arrays of distinct items in ascending order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    format_number,
    get,
    lit,
    rtrim,
    sort_array,
    when,
)

# Spark formats doubles below this magnitude in scientific notation.
_SCI_NOTATION_THRESHOLD = 1e-3


def to_basket(items: Column | str) -> Column:
    """Return the distinct non-null items in no particular order; null becomes an empty array."""
    return coalesce(array_except(items, array(lit(None))), array())


def to_itemset(items: Column | str) -> Column:
    """Return the distinct non-null items in ascending order; strings sort by code point."""
    return sort_array(to_basket(items))


def contains_all(items: str, itemset: str) -> Column:
    """Return whether ``itemset`` is a subset of ``items``."""
    size = F.size(itemset)
    # Checking the first and last items short-circuits most rows before a hash set is built.
    has_first, has_last = (
        array_contains(items, get(itemset, i)) for i in (0, size - 1)
    )
    has_middle = (size <= 2) | (F.size(array_except(itemset, items)) == 0)
    return (size == 0) | (has_first & has_last & has_middle)


def append_item(items: Column | str, item: Column | str) -> Column:
    """Append ``item`` to the ``items`` array."""
    return concat(items, array(item))


def slice_after(items: Column | str, position: Column) -> Column:
    """Return the elements after the zero-based ``position``."""
    return F.slice(items, position + 2, F.size(items))


def format_itemset_line() -> Column:
    """Format a row as ``a,b:support``, with the support as a plain decimal in full precision."""
    support = col("support")
    support_str = support.cast("string")
    padded = format_number(support_str.try_cast("decimal(38,36)"), 36)
    text = when(support >= _SCI_NOTATION_THRESHOLD, support_str).otherwise(
        rtrim(padded, lit("0"))
    )
    return concat(array_join("itemset", ","), lit(":"), text)
