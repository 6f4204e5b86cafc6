"""Loaders that prepare the input tables for the operators, and default support thresholds."""

from pyspark.sql import DataFrame, SparkSession

from pairwell.functions.itemsets import to_basket
from pairwell.operators.itemsets.containment import to_watch_list
from pairwell.operators.itemsets.support import Support
from pairwell.operators.parsing import parse_transaction_lines
from pairwell.operators.recommender.cooccurrence import fit_model
from pairwell.operators.recommender.ratings import kept_ratings, requested_pairs
from pairwell.scale.pinning import Materialized, pin
from pairwell.sources.tables import read_table

# Transaction lines are dense: most of them share most of their items.
DENSE_SUPPORT = Support(0.85)
# Shopping baskets are sparse.
SPARSE_SUPPORT = Support(0.005, at_least=10)


def ratings(spark: SparkSession, tables: str) -> Materialized:
    """Load and materialize the training ratings, deduplicated by user and item."""
    return pin(kept_ratings(read_table(spark, tables, "ratings")))


def load_ratings_and_model(
    spark: SparkSession, tables: str
) -> tuple[Materialized, Materialized]:
    """Load the training ratings and build their co-occurrence matrix."""
    train_ratings = ratings(spark, tables)
    return train_ratings, fit_model(train_ratings)


def load_test_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Load the held-out ratings, deduplicated by user and item."""
    return kept_ratings(read_table(spark, tables, "test_ratings"))


def load_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load the held-out user-item pairs to predict, including those with no known rating."""
    return requested_pairs(read_table(spark, tables, "test_ratings"))


def load_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Load and parse the transaction lines."""
    return parse_transaction_lines(read_table(spark, tables, "transaction_lines"))


def load_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Load the shopping baskets, with their distinct item codes as ``items``."""
    baskets = read_table(spark, tables, "baskets")
    return baskets.withColumn("items", to_basket("item_codes")).drop("item_codes")


def load_watched_itemsets(spark: SparkSession, tables: str) -> DataFrame:
    """Load the analysts' watch list of itemsets to count."""
    return to_watch_list(read_table(spark, tables, "watched_itemsets"))
