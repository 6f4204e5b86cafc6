"""Test LSH embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from pairwell.llm.embedding_dedup import Tables, find_embedding_duplicates
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import brute_force_components, table

SCHEMA = "vec_id bigint, embedding array<double>"


def test_clusters_and_chains_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.standard_normal((4, 16)), (60, 12, 5, 2), axis=0)
    arc = np.zeros((10, 16))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(10) * 0.35), np.sin(np.arange(10) * 0.35)
    noisy = centres + 0.28 * rng.standard_normal(centres.shape)
    vectors = rng.permutation(
        np.vstack([noisy, noisy[:9], arc, rng.standard_normal((60, 16))])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    components = brute_force_components(
        list(range(len(unit_vectors))),
        lambda i, j: unit_vectors[i] @ unit_vectors[j] >= 0.9,
    )
    df = table(spark, list(enumerate(vectors.tolist())), SCHEMA)
    expected = [
        (i, n_links, min_id, i == min_id)
        for i, (min_id, n_links) in enumerate(components)
    ]
    assert_rows(find_embedding_duplicates(df, miss_rate=1e-6), expected)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(2), []
    for pair_id in range(1000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.9 + (1e-9 if pair_id % 2 else -1e-9)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, base.tolist()),
            (2 * pair_id + 1, (7 * rotated).tolist()),
        ]
    actual = find_embedding_duplicates(table(spark, rows, SCHEMA)).collect()
    linked_pairs = [row.vec_id // 2 for row in actual if row.n_links]
    assert (
        all(pair_id % 2 for pair_id in linked_pairs)
        and len(linked_pairs) >= 0.99 * 1000
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (23, [-1.0, -1.0]),
    ]
    expected = [(i, 0, i, True) for i in (*range(12), 22)] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert_rows(find_embedding_duplicates(table(spark, rows, SCHEMA)), expected)


def test_handles_empty_input(spark):
    assert not collect_sorted(find_embedding_duplicates(table(spark, [], SCHEMA)))


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**9])
def test_lsh_sizing_meets_target_miss_rate(vectors):
    lsh_tables = Tables.sized_for(vectors, 0.9, 1e-3, seed=0)
    assert (
        1 - (1 - math.acos(0.9) / math.pi) ** lsh_tables.bits
    ) ** lsh_tables.count <= 1e-3
    assert vectors / 2**lsh_tables.bits <= 1024
