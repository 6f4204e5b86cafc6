"""Word tokenization and n-gram hashing for batches of texts, using NumPy arrays."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from pairwell.llm.arrays import run_offsets

# An odd multiplier that makes the hash of an n-gram depend on the order of its words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def make_byte_table(separators: bytes, lower: bool) -> bytes:
    """Build a table mapping a regex class of ASCII ``separators`` to spaces, and optionally A-Z to a-z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if lower else table)


CASE_PRESERVING_TABLE = make_byte_table(rb"[\x20\x09-\x0D]", lower=False)
LOWER_CASE_TABLE = make_byte_table(rb"[\x20\x09-\x0D]", lower=True)


class TokenizedTexts(NamedTuple):
    """The concatenated words of a text batch, as ``ids`` into a ``vocabulary`` of byte strings."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = LOWER_CASE_TABLE) -> TokenizedTexts:
        """Split texts on the bytes that ``table`` maps to spaces. Texts must not be null."""
        raw = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([*raw, b""]).translate(table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != 0x20, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = map(
            pa.py_buffer, (run_offsets(ends - starts), data.translate(None, b" "))
        )
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        encoded = words.dictionary_encode()
        text_starts = run_offsets(
            np.array([len(text) + 1 for text in raw], dtype=np.int64)
        )
        lengths = np.diff(np.searchsorted(starts, text_starts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(word_hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each position, for n from 1 to ``max_n``.

    The first n - 1 positions of a text have no complete n-gram, so their values must be ignored.
    """
    hashes = [word_hashes]
    while len(hashes) < max_n:
        hashes.append(np.roll(hashes[-1], 1) * _HASH_MULTIPLIER + word_hashes)
    return hashes
