"""Frequent itemset mining and the operators built on it.

Throughout, *baskets* have a column ``items`` and *itemsets* a column ``itemset``; both are arrays
of distinct non-null items, and an itemset is sorted in ascending order. ``freq`` is the number of
baskets that contain the whole itemset, and ``n`` is the total number of baskets.
"""
