"""Document fingerprints using one-permutation b-bit MinHash and only Spark built-in functions.

Each shingle is hashed once. The high bits of the hash select its bin, and each bin keeps its
minimum hash (Li, Owen and Zhang, 2012). An empty bin probes the others in its own random order and
copies the first non-empty one (optimal densification; Shrivastava, 2017). Only a few low bits of
each bin are stored, packed into 64-bit words, and similarity estimates correct for the resulting
random collisions (Li and König, 2010).
"""

import json
from dataclasses import dataclass
from functools import reduce
from itertools import count

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    expr,
    from_json,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairwell.llm.expressions import WORD_PATTERN, let, text_or_empty


@dataclass(frozen=True)
class Fingerprinter:
    """Computes ``bins * bits``-bit fingerprints from lowercased shingles of ``width`` words.

    ``bins`` and ``bits`` must be powers of two. With the defaults, a fingerprint takes 64 bytes and
    the standard error of a similarity estimate is at most 0.05.
    """

    bins: int = 128
    bits: int = 4
    width: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError("bins and bits must be powers of two, and bits at most 32")
        if self.bins * self.bits < 64 or self.width < 1:
            raise ValueError(
                "a fingerprint needs 64 bits and shingles of one word at least"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a whole text as an array of 64-bit words.

        A text with fewer than ``width`` words, including none, forms a single shingle, so null,
        empty and blank texts all have the same fingerprint.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
        minima = let(sort_array(let(words, self._shingle_hashes)), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
        mismatches = aggregate(
            zip_with(left, right, self._differing_bins), lit(0), _add
        )
        collision_prob = 0.5**self.bits
        estimate = (1 - mismatches / self.bins - collision_prob) / (1 - collision_prob)
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - self.width + 1, lit(1)))
        seed = lit(self.seed)
        return transform(
            starts, lambda pos: xxhash64(seed, F.slice(words, pos, self.width))
        )

    def _bin_of(self, value: Column) -> Column:
        return shiftrightunsigned(value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Map each non-empty bin to its minimum hash. Sorted hashes are contiguous by bin."""

        def is_first_in_bin(value: Column, i: Column) -> Column:
            return ~self._bin_of(value).eqNullSafe(
                self._bin_of(get(sorted_hashes, i - 1))
            )

        minima = F.filter(sorted_hashes, is_first_in_bin)
        return map_from_entries(transform(minima, lambda x: struct(self._bin_of(x), x)))

    def _densified(self, minima: Column) -> Column:
        # Use a single JSON literal, which Spark constant-folds, instead of bins² literals.
        probe_orders = json.dumps(
            [self._probe_order(bin_id) for bin_id in range(self.bins)]
        )

        def fill_empty_bins(filled_bins: Column) -> Column:
            return transform(
                from_json(lit(probe_orders), "array<array<int>>"),
                lambda order, bin_id: coalesce(
                    minima[bin_id], minima[array_intersect(order, filled_bins)[0]]
                ),
            )

        return let(map_keys(minima), fill_empty_bins)

    def _probe_order(self, bin_id: int) -> list[int]:
        """Return all bins in the order that hashing ``(bin_id, attempt)`` first selects them."""
        order: dict[int, None] = {}
        for attempt in count():
            order[
                xxhash.xxh64_intdigest(f"{bin_id},{attempt}".encode(), self.seed)
                % self.bins
            ] = None
            if len(order) == self.bins:
                return list(order)

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits

        def append(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_word)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_word), expr("0L"), append
            ),
        )

    def _differing_bins(self, left: Column, right: Column) -> Column:
        shifted = (
            shiftrightunsigned(left.bitwiseXOR(right), i) for i in range(self.bits)
        )
        low_bit_mask = (
            sum(1 << pos for pos in range(0, 64, self.bits)) if self.bits > 1 else -1
        )
        return bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    Preserves all rows, including duplicates, and all columns except an existing ``fingerprint``.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(text_or_empty()))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0"))
    return lower(array_join(digits, ""))


def _add(total: Column, value: Column) -> Column:
    return total + value
