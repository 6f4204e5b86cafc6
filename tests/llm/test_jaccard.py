"""Test that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pairwell.llm.jaccard import drop_near_duplicates, jaccard_join, join
from pairwell.llm.jaccard.groups import TokenGroup
from pairwell.llm.jaccard.shingles import shingle_sets
from pairwell.llm.jobs import near_duplicate_classes
from pairwell.scale.limits import BLOCK_SIZE
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    brute_force_components,
    replace_random_words,
    random_text,
    word_shingles,
    read_stored_rows,
    table,
)
from tests.sessions import settings


def expected_components(docs, threshold_pct=80, width=5):
    shingles = [word_shingles(text, width) for _, text in docs]

    def are_linked(i, j):
        overlap = len(shingles[i] & shingles[j])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in docs], are_linked)
    return [
        (doc[0], len(doc_shingles), *component)
        for doc, doc_shingles, component in zip(docs, shingles, components)
    ]


@pytest.fixture(scope="module")
def docs():
    """Build near-duplicate clusters, a transitive chain, borderline pairs and a shared passage."""
    rng = random.Random(1)
    texts = []
    for length, num_copies in ((150, 40), (60, 12), (12, 6), (700, 4)):
        original = random_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randrange(4))
            for _ in range(num_copies)
        ]
    source_words = random_text(rng, 400).split()
    texts += [
        " ".join(source_words[start : start + 104]) for start in range(0, 290, 10)
    ]
    for prefix_length in (84, 83):
        words = random_text(rng, 104).split()
        texts += [" ".join(words), " ".join(words[:prefix_length]).upper()]
    passage = random_text(rng, 70)
    texts += [
        f"{random_text(rng, num_words)} {passage}" for num_words in range(0, 40, 2)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (3, "another text under an id that is in use"),
    ]


def test_links_match_brute_force(spark, docs, any_limits):
    assert_rows(jaccard_join(table(spark, docs)), expected_components(docs))


def test_custom_threshold_and_shingle_width(spark):
    rng = random.Random(2)
    docs = [
        (i, random_text(rng, rng.randrange(1, 25), vocabulary=5)) for i in range(120)
    ]
    assert_rows(
        jaccard_join(table(spark, docs), 0.5, width=2), expected_components(docs, 50, 2)
    )


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    original = random_text(rng, 60_000)
    texts = [
        original,
        replace_random_words(rng, original, 300),
        f"{original} {random_text(rng, 30_000)}",
    ]
    docs = list(enumerate(texts))
    assert_rows(jaccard_join(table(spark, docs)), expected_components(docs))


def test_sample_corpus_matches_brute_force(spark, small_tables):
    docs = read_stored_rows(small_tables, "documents", "doc_id", "text")
    assert_rows(near_duplicate_classes(spark, small_tables), expected_components(docs))


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, docs):
    docs = [*docs, (None, "twice without an id"), (None, "twice without an id")]
    df = table(spark, docs)
    deduped_df = drop_near_duplicates(df)
    expected = {
        doc for doc, row in zip(docs, expected_components(docs)) if doc[0] == row[2]
    }
    assert deduped_df.columns == df.columns
    assert_rows(deduped_df.select("doc_id", "text"), list(expected))


@pytest.fixture
def compared(monkeypatch):
    """Return a list that records the number of group pairs compared by each join."""
    counts = []
    original_group_pairs = join._group_pairs

    def spy_group_pairs(*args):
        pairs = original_group_pairs(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(join, "_group_pairs", spy_group_pairs)
    return counts


def test_dedup_skips_group_comparisons_within_dense_cluster(spark, compared):
    original = random_text(random.Random(4), 300)
    docs = [(i, f"{original} ending{i}") for i in range(640)]
    with settings(spark, {BLOCK_SIZE.key: "16"}):
        assert_rows(drop_near_duplicates(table(spark, docs)).select("doc_id"), [(0,)])
    assert compared == [0]


def test_dedup_preserves_sparse_links_out_of_dense_clusters(spark, tight_limits):
    """Windows of 104 words match at offsets of up to 11 words, or 10 with a unique suffix."""
    source_words = random_text(random.Random(5), 200).split()

    def make_window(start, *suffix):
        return " ".join([*source_words[start : start + 104], *suffix])

    texts = [
        make_window(start, f"end{start}-{i}")
        for start in (11, 22, 34)
        for i in range(44)
    ]
    texts += [make_window(start) for start in (0, 11, 22, 34, 46)]
    docs = list(enumerate(texts))
    component_ids = {(row[2],) for row in expected_components(docs)}
    assert len(component_ids) == 3
    assert_rows(
        drop_near_duplicates(table(spark, docs)).select("doc_id"), list(component_ids)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_sorted(jaccard_join(table(spark, rows))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(table(spark, []), threshold=0)


@given(
    st.lists(st.text("aAb \né", max_size=30), min_size=1, max_size=5), st.integers(1, 5)
)
def test_token_overlap_matches_shingle_overlap(texts, width):
    actual = [set(tokens.tolist()) for tokens in shingle_sets(pa.array(texts), width)]
    expected = [word_shingles(text, width) for text in texts]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(actual[i] & actual[j]) == len(expected[i] & expected[j])


_SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=5)


@given(_SETS, _SETS)
def test_overlap_bounds_and_probes_have_no_false_negatives(left, right):
    left_group, right_group = (
        TokenGroup.of(
            np.arange(len(sets)),
            np.ones(len(sets)),
            [np.array(sorted(s)) for s in sets],
        )
        for sets in (left, right)
    )
    for left_set, bound in zip(left, left_group.overlap_bounds(right_group)):
        assert bound >= max(len(left_set & right_set) for right_set in right)
    if any(5 * len(a & b) >= 4 * len(a | b) for a in left for b in right):
        shared_tokens = np.intersect1d(left_group.tokens, right_group.tokens)
        probes = (
            group.probes(shared_tokens, 2 + shared_tokens % 3, Fraction(4, 5))
            for group in (left_group, right_group)
        )
        assert len(np.intersect1d(*probes))
