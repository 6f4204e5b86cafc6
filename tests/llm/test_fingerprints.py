"""Test MinHash fingerprints against a reference implementation and as Jaccard estimators."""

import random
from itertools import count
from statistics import mean

import pytest
import xxhash
from pyspark.sql.functions import col, lit, transform, xxhash64

from pairwell.llm.fingerprints import Fingerprinter, as_hex, with_fingerprints
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    replace_random_words,
    random_text,
    is_jvm_only,
    word_shingles,
    table,
)
from tests.sessions import executed_plans


def reference_fingerprint(hashes, scheme):
    minima = {}
    for value in sorted(value % 2**64 for value in hashes):
        minima.setdefault(value * scheme.bins >> 64, value)
    packed = 0
    for bin_id in range(scheme.bins):
        probes = (
            xxhash.xxh64_intdigest(f"{bin_id},{n}".encode()) % scheme.bins
            for n in count()
        )
        source_bin = (
            bin_id
            if bin_id in minima
            else next(probe for probe in probes if probe in minima)
        )
        packed = packed << scheme.bits | minima[source_bin] % 2**scheme.bits
    return f"{packed:0{scheme.bins * scheme.bits // 4}x}"


@pytest.mark.parametrize(
    "scheme", [Fingerprinter(), Fingerprinter(64, 1), Fingerprinter(8, 32, 2)]
)
def test_densification_and_bit_packing_match_reference(spark, scheme):
    texts = [
        random_text(random.Random(num_words), num_words)
        for num_words in (1, 5, 6, 40, 900)
    ]
    docs = [
        (
            text,
            [
                [word.decode() for word in shingle]
                for shingle in word_shingles(text, scheme.width)
            ],
        )
        for text in texts
    ]
    df = with_fingerprints(
        table(spark, docs, "text string, sets array<array<string>>"), scheme
    )
    hashes = transform("sets", lambda shingle: xxhash64(lit(0), shingle))
    fingerprint = col("fingerprint")
    rows = collect_sorted(
        df.select(
            as_hex(fingerprint), hashes, scheme.likeness(fingerprint, fingerprint)
        )
    )
    for actual, hash_values, self_similarity in rows:
        assert (actual, self_similarity) == (
            reference_fingerprint(hash_values, scheme),
            1,
        )


@pytest.mark.parametrize(
    ("scheme", "words", "changes"),
    [
        (Fingerprinter(), 400, 25),
        (Fingerprinter(), 24, 1),
        (Fingerprinter(bits=1), 400, 20),
    ],
)
def test_jaccard_estimate_is_unbiased(spark, scheme, words, changes):
    rng, pairs = random.Random(1), []
    for _ in range(120):
        original = random_text(rng, words)
        edited = replace_random_words(rng, original, changes)
        a = word_shingles(original)
        b = word_shingles(edited)
        pairs.append((original, edited, len(a & b) / len(a | b)))
    similarity = scheme.likeness(
        *(scheme.fingerprint(col(name)) for name in ("one", "two"))
    )
    df = table(spark, pairs, "one string, two string, exact double")
    errors = [
        error for (error,) in collect_sorted(df.select(similarity - col("exact")))
    ]
    assert abs(mean(errors)) < 0.02 and mean(map(abs, errors)) < 0.08


def test_fingerprints_edge_case_and_long_texts_in_jvm(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 50_000)
    df = table(
        spark,
        [*EDGE_CASE_DOCS, (1, prefix), (2, f"{prefix} {random_text(rng, 50_000)}")],
    )
    with executed_plans(spark) as plans:
        result_df = with_fingerprints(df)
        rows = collect_sorted(result_df.select("doc_id", as_hex(col("fingerprint"))))
    actual = dict(rows)
    assert is_jvm_only(plans) and "Exchange" not in plans[0]
    assert len(rows) == df.count() and result_df.columns == df.columns
    assert actual[9001] == actual[9002] == actual[9003] != actual[9004] == actual[9005]
    assert actual[1] != actual[2] and {
        len(fingerprint) for fingerprint in actual.values()
    } == {128}


def test_handles_empty_input_and_rejects_invalid_bin_count(spark):
    assert not collect_sorted(with_fingerprints(table(spark, [])))
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
