"""Models fitted to ratings and baskets. State that scales with users or items stays in DataFrames."""
