"""Task-local operations on a group of similar sets: token union, overlap bounds and exact links."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pairwell.llm.arrays import (
    distinct,
    lookup_sorted,
    list_scalar_to_numpy,
    run_indices,
    positions_in_runs,
)
from pairwell.llm.classes import Block, summarize_links

GROUP_TYPE = (
    "struct<nodes array<bigint>, copies array<bigint>, sizes array<bigint>, tokens array<bigint>,"
    " cells array<int>>"
)

# Overlaps are summed in chunks of this many tokens to limit the size of the dense matrices.
_TOKENS_PER_STEP = 8_192


class TokenGroup(NamedTuple):
    """Token sets of the given ``sizes``, concatenated in ``cells`` as indices into their union."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, nodes: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]
    ) -> TokenGroup:
        """Build the group from the token sets of its members."""
        tokens, cells = np.unique(np.concatenate(sets), return_inverse=True)
        return cls(
            nodes, copies, np.array([len(s) for s in sets]), tokens, cells.astype("i4")
        )

    @classmethod
    def read(cls, serialized: pa.StructScalar) -> TokenGroup:
        """Deserialize a group from a ``GROUP_TYPE`` value."""
        return cls(*(list_scalar_to_numpy(serialized[name]) for name in cls._fields))

    def stored(self) -> pa.StructArray:
        """Serialize the group as a single-row ``GROUP_TYPE`` column."""
        fields = [pa.ListArray.from_arrays([0, len(field)], field) for field in self]
        return pa.StructArray.from_arrays(fields, self._fields)

    def probes(
        self, shared_tokens: np.ndarray, counts: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the prefix-filter tokens used to find candidate matches in other groups.

        ``shared_tokens`` holds the sorted tokens that occur in multiple groups, and ``counts`` the
        number of groups containing each. With all tokens ordered by ascending frequency, two linked
        sets must share a token among the first ``size - minimum overlap + 1`` of both.
        """
        frequencies = lookup_sorted(shared_tokens, counts, self.tokens, default=1)
        owners = run_indices(self.sizes)
        rarest_first = self.cells[
            np.lexsort((self.cells, frequencies[self.cells], owners))
        ]
        max_unmatched = self.sizes - self._least_overlaps(threshold)
        prefixes = distinct(
            rarest_first[positions_in_runs(self.sizes) <= max_unmatched[owners]]
        )
        return self.tokens[prefixes[frequencies[prefixes] > 1]]

    def overlap_bounds(self, other: TokenGroup) -> np.ndarray:
        """Count each member's tokens that occur in the token union of ``other``.

        This is an upper bound on its overlap with any single member of ``other``.
        """
        in_other = np.isin(self.tokens, other.tokens, assume_unique=True, kind="sort")
        return np.bincount(
            run_indices(self.sizes)[in_other[self.cells]], minlength=len(self.sizes)
        )

    def links_within(self, threshold: Fraction) -> pa.RecordBatch:
        """Summarize the links between members of this group."""
        all_members = np.arange(len(self.sizes))
        shared_tokens = self.tokens[np.bincount(self.cells) > 1]
        linked = np.triu(self._linked(all_members, self, shared_tokens, threshold), 1)
        return summarize_links(self._block, self._block, *np.nonzero(linked))

    def links_with(self, other: TokenGroup, threshold: Fraction) -> pa.RecordBatch:
        """Summarize the links to ``other``, pruning members whose overlap bound is too low."""
        queries = np.flatnonzero(
            self.overlap_bounds(other) >= self._least_overlaps(threshold)
        )
        rows = columns = queries
        if len(queries):
            shared_tokens = np.intersect1d(
                self.tokens, other.tokens, assume_unique=True
            )
            rows, columns = np.nonzero(
                self._linked(queries, other, shared_tokens, threshold)
            )
        return summarize_links(self._block, other._block, queries[rows], columns)

    @property
    def _block(self) -> Block:
        return Block(self.nodes, self.copies)

    def _least_overlaps(self, threshold: Fraction) -> np.ndarray:
        return -(-self.sizes * threshold.numerator // threshold.denominator)

    def _linked(
        self,
        queries: np.ndarray,
        other: TokenGroup,
        shared_tokens: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        overlaps = np.zeros((len(queries), len(other.sizes)), np.int64)
        for start in range(0, len(shared_tokens), _TOKENS_PER_STEP):
            chunk = shared_tokens[start : start + _TOKENS_PER_STEP]
            overlaps += (
                self._incidence(chunk)[queries] @ other._incidence(chunk).T
            ).astype(np.int64)
        unions = self.sizes[queries, None] + other.sizes - overlaps
        return overlaps * threshold.denominator >= unions * threshold.numerator

    def _incidence(self, tokens: np.ndarray) -> np.ndarray:
        """Build the member-by-token incidence matrix. All ``tokens`` must be in the union."""
        token_to_column = np.full(len(self.tokens), -1)
        token_to_column[np.searchsorted(self.tokens, tokens)] = np.arange(len(tokens))
        columns = token_to_column[self.cells]
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        matrix[run_indices(self.sizes)[columns >= 0], columns[columns >= 0]] = 1
        return matrix
