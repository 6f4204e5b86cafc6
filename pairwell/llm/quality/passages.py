"""Split texts into passages and extract numeric features from each."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairwell.llm.arrays import distinct, run_offsets, run_indices, positions_in_runs
from pairwell.llm.words import CASE_PRESERVING_TABLE, TokenizedTexts

PASSAGE_WORDS = 64

# Byte classes whose relative frequencies are features; all other bytes form one extra class.
_BYTE_CLASSES = (
    rb"[a-z]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[\x80-\xff]",
    rb"[.,;:]",
    rb"[!?]",
    rb"['\"()-]",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                i
                for i, pattern in enumerate(_BYTE_CLASSES, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    ]
)
# Bin edges of the word length histogram, in bytes.
_LENGTH_BIN_EDGES = (2, 4, 7, 11, 20)
_WORD_BUCKETS = 32

NUM_FEATURES = (
    (len(_BYTE_CLASSES) + 1) + (len(_LENGTH_BIN_EDGES) + 1) + _WORD_BUCKETS + 3
)


class Bags(NamedTuple):
    """Passage ``features`` for a batch of documents, with ``sizes`` passages per document."""

    features: np.ndarray
    sizes: np.ndarray

    def take(self, doc_idx: np.ndarray) -> "Bags":
        """Select the bags of the documents at the given indices."""
        sizes = self.sizes[doc_idx]
        rows = np.repeat(run_offsets(self.sizes)[doc_idx], sizes) + positions_in_runs(
            sizes
        )
        return Bags(self.features[rows], sizes)


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words and featurize them.

    Features are the relative frequencies of byte classes, word lengths and hashed words, plus
    repetition rates and passage length. A square-root transform amplifies small values. An empty
    text yields one passage.
    """
    words = TokenizedTexts.of(texts, CASE_PRESERVING_TABLE)
    sizes = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    doc_idx = run_indices(words.lengths)
    n_passages = sizes.sum()
    local_passage_idx = (
        positions_in_runs(words.lengths) * sizes[doc_idx] // words.lengths[doc_idx]
    )
    passage_idx = run_offsets(sizes)[doc_idx] + local_passage_idx

    def sum_by_passage(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(passage_idx, values, n_passages)

    def histogram(word_bins: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_idx * n_bins + word_bins[words.ids], minlength=n_passages * n_bins
        )
        return counts.reshape(n_passages, n_bins)

    class_counts = _count_byte_classes(words.vocabulary)
    byte_counts = np.column_stack(
        [sum_by_passage(counts[words.ids]) for counts in class_counts.T]
    )
    vocab_size = max(len(words.vocabulary), 1)
    passage_word_keys = passage_idx * vocab_size + words.ids
    word_counts = np.column_stack(
        [
            histogram(
                np.digitize(class_counts.sum(axis=1), _LENGTH_BIN_EDGES),
                len(_LENGTH_BIN_EDGES) + 1,
            ),
            histogram(
                (words.vocabulary_hashes() % _WORD_BUCKETS).astype(int), _WORD_BUCKETS
            ),
            sum_by_passage(np.diff(passage_word_keys, prepend=-1) == 0),
            sum_by_passage()
            - np.bincount(
                distinct(passage_word_keys) // vocab_size, minlength=n_passages
            ),
        ]
    )
    n_words = sum_by_passage()[:, None]
    ratios = [
        byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        word_counts / np.maximum(n_words, 1),
        n_words / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(ratios)).astype(np.float32), sizes)


def _count_byte_classes(vocabulary: pa.Array) -> np.ndarray:
    """Count the bytes of each class in each vocabulary word."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    n_classes = len(_BYTE_CLASSES) + 1
    data = np.frombuffer(b"".join(vocabulary.to_numpy(zero_copy_only=False)), np.uint8)
    flat_idx = run_indices(lengths) * n_classes + _BYTE_TO_CLASS[data]
    return np.bincount(flat_idx, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
