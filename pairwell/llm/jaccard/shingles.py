"""Documents represented as sets of *tokens*: the 64-bit hashes of their word shingles."""

import numpy as np
import pyarrow as pa
import xxhash

from pairwell.llm.arrays import distinct
from pairwell.llm.words import TokenizedTexts, ngram_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields one hash, and a text with no words yields none.
    """
    tokenized = TokenizedTexts.of(texts)
    hashes_by_level = ngram_hashes(tokenized.vocabulary_hashes()[tokenized.ids], width)
    sets = []
    for end, length in zip(
        np.cumsum(tokenized.lengths).tolist(), tokenized.lengths.tolist()
    ):
        level = min(max(length, 1), width) - 1
        sets.append(
            distinct(hashes_by_level[level][end - length + level : end].view(np.int64))
        )
    return sets


def set_digest(tokens: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a token set."""
    return xxhash.xxh3_128_digest(tokens)
