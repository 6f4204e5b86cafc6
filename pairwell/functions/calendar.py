"""Calendar period expressions for timestamps without a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def period_start(timestamp: str, period: str) -> Column:
    """Return the first day of the ``week`` (a Monday), ``month`` or ``quarter``.

    Casting to date first makes the result independent of the session time zone.
    """
    return trunc(col(timestamp).cast("date"), period)
