"""Exact Jaccard self-join on word shingles using a token-group matrix (Li et al., 2021)."""

from pairwell.llm.jaccard.join import drop_near_duplicates, jaccard_join

__all__ = ["drop_near_duplicates", "jaccard_join"]
