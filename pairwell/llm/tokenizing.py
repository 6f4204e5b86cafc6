"""Encode batches of texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pairwell.llm.arrays import run_offsets
from pairwell.llm.words import CASE_PRESERVING_TABLE, TokenizedTexts

_IDS = pa.large_list(pa.uint32())
# Each worker caches token ids by word until the cache reaches this many bytes.
_MEMO_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 2_000


class Vocabulary(NamedTuple):
    """A tokenizer file that every executor can read, and the end-of-document token id.

    Set ``wordwise`` only if the tokenizer drops whitespace and never merges across it. Each
    distinct word is then tokenized once, which gives the same ids many times faster.
    """

    path: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def word_bpe(cls, folder: str | None = None) -> "Vocabulary":
        """Return the BPE vocabulary with end-of-word markers in ``folder`` (default ``TOKENIZER_DIR``)."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        return cls(path, end_id=2, wordwise=True)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        encoder = _get_encoder(self.path)
        ids, ends = encoder.by_word(texts) if self.wordwise else encoder.by_text(texts)
        return np.insert(ids, ends, self.end_id), np.diff(ends, prepend=0) + 1


class _Encoder:
    """Tokenizer wrapper whose public methods return concatenated ids and each text's end offset."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.large_binary())
        self._word_ids = pa.chunked_array([], _IDS)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.tolist()
        )
        ids = pa.array((encoding.ids for encoding in encodings), _IDS)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts, CASE_PRESERVING_TABLE)
        ids = self._ids_of(words.vocabulary).take(words.ids)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[np.cumsum(words.lengths)]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, tokenizing only cache misses."""
        batch_idx = pc.index_in(self._words, words)
        cached_idx = batch_idx.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[cached_idx] = False
        new_words = words.filter(is_new)
        starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_chunks = [
            self._tokenized(new_words[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        cached_ids = self._word_ids.filter(batch_idx.is_valid())
        ids = pa.chunked_array([*cached_ids.chunks, *new_chunks], _IDS).combine_chunks()
        if new_chunks and self._words.nbytes + self._word_ids.nbytes < _MEMO_BYTES:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._word_ids = pa.chunked_array(
                [*self._word_ids.chunks, *new_chunks], _IDS
            )
        return ids.take(
            np.argsort(np.concatenate([cached_idx, np.flatnonzero(is_new)]))
        )

    def _tokenized(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            run_offsets(lengths), np.array(encoding.ids, np.uint32)
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
