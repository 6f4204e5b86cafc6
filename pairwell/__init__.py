"""Pairwell: a co-occurrence recommender and a frequent itemset miner for Spark."""

from pairwell.functions.itemsets import to_basket
from pairwell.operators.itemsets.mining import frequent_itemsets
from pairwell.operators.itemsets.support import Support
from pairwell.operators.recommender.scoring import recommend

__all__ = ["Support", "frequent_itemsets", "recommend", "to_basket"]
