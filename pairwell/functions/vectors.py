"""Column expressions for short dense vectors, stored as fixed-length arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, xxhash64


def vector_elements(vector: str, length: int) -> list[Column]:
    """Return one expression per element. Unlike higher-order functions, these support codegen."""
    return [col(vector)[index] for index in range(length)]


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two vector columns."""
    return sum(
        a * b
        for a, b in zip(vector_elements(left, length), vector_elements(right, length))
    )


def weighted_vector_sum(vector: str, weight: Column, length: int) -> Column:
    """Aggregate vectors into their element-wise weighted sum."""
    return array(*[F.sum(value * weight) for value in vector_elements(vector, length)])


def hashed_vector(key: str, length: int) -> Column:
    """Hash the key to pseudorandom values between -1 and 1, so retries are deterministic."""
    return array(*[xxhash64(lit(index), key) / float(2**63) for index in range(length)])
