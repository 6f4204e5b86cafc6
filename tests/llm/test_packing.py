"""Tests for sequence packing: concatenated chunks reproduce the tokenizer's token IDs exactly."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairwell.llm import tokenizing
from pairwell.llm.jobs import packing_manifest
from pairwell.llm.packing import bucket_sequences, split_into_pieces, write_buckets
from pairwell.llm.tokenizing import Vocabulary
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_DOCS, write_input_tables, random_text, table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(Vocabulary.word_bpe().path)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    texts = [random_text(rng, num_words) for num_words in (1, 2, 30, 700, 30_000)]
    texts += ["a " * 4095, "a " * 4096, "it's <|endoftext|>x \u0301e 1984's"]
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def expected_chunks(docs, tokenizer, end_id, max_length):
    for doc_id, text in docs:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield doc_id, start, length, len(token_ids), np.array(
                token_ids[start:][:length], "<u4"
            ).tobytes()
            start += length


def test_manifest_covers_each_token_exactly_once(
    spark, tmp_path, docs, tokenizer, any_limits
):
    manifest_df = packing_manifest(
        spark, write_input_tables(tmp_path, documents=table(spark, docs))
    )
    expected = [
        (*row[:4], zlib.crc32(row[4]), 0)
        for row in expected_chunks(docs, tokenizer, 2, 4096)
    ]
    assert_rows(
        manifest_df.select(
            "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
        ),
        expected,
    )
    sequence_ids, buckets, lengths = zip(
        *sorted(collect_sorted(manifest_df["sequence_id", "bucket", "length"]))
    )
    assert len(set(sequence_ids)) == len(sequence_ids) and list(buckets) == sorted(
        buckets
    )
    assert [2**bucket for bucket in buckets] == list(lengths)


def test_supports_whitespace_preserving_tokenizer(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    chunks_df = split_into_pieces(
        table(spark, docs), Vocabulary(path, end_id=50256), max_length=64
    )
    assert_rows(
        chunks_df, list(expected_chunks(docs, Tokenizer.from_file(path), 50256, 64))
    )


def test_output_is_partitioned_by_bucket_with_deterministic_ids(spark, tmp_path, docs):
    chunks_df = split_into_pieces(table(spark, docs), Vocabulary.word_bpe())
    write_buckets(bucket_sequences(chunks_df.repartition(5)), str(tmp_path / "buckets"))
    sequences_df = bucket_sequences(chunks_df)
    written_df = spark.read.parquet(str(tmp_path / "buckets")).select(
        sequences_df.columns
    )
    assert Counter(collect_sorted(written_df)) == Counter(collect_sorted(sequences_df))
    assert (tmp_path / "buckets" / "bucket=12").is_dir()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aΣİ's1 \n\x1c\x85\u00a0\u0301\u1100\u1161"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, lengths = Vocabulary.word_bpe().encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 0)
    text = "unheard-of wordings the unheard-of"
    for _ in range(2):
        token_ids, _ = Vocabulary.word_bpe().encode(pa.array([text]))
        assert (
            token_ids[:-1].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_accepts_empty_input_and_rejects_non_power_of_two_length(spark):
    assert not collect_sorted(
        bucket_sequences(split_into_pieces(table(spark, []), Vocabulary.word_bpe()))
    )
    with pytest.raises(ValueError, match="power of two"):
        split_into_pieces(table(spark, []), Vocabulary.word_bpe(), max_length=3000)
