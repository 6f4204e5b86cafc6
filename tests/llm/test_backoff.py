"""Test backoff scores against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from pairwell.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from pairwell.llm.jobs import backoff_scores
from pairwell.scale.limits import BLOCK_SIZE
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    random_text,
    read_stored_rows,
    table,
    split_words,
)
from tests.sessions import executed_plans, settings


def counted(docs, order):
    """Count all n-grams up to the given order. The empty tuple maps to the total word count."""
    counts = Counter()
    for _, text in docs:
        words = tuple(split_words(text))
        for end in range(1, len(words) + 1):
            counts.update(
                words[end - size : end] for size in range(min(order, end) + 1)
            )
    return counts


def reference_score(doc, counts, order, held_out=Counter()):
    words = tuple(split_words(doc[1]))
    log_score = 0.0
    backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        while ngram and counts[ngram] == held_out[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        ngram_count = counts[ngram] - held_out[ngram] if ngram else 1
        log_score += math.log(
            ngram_count / max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
        )
    log_score += backoffs * math.log(0.4)
    return (
        doc[0],
        len(words),
        backoffs,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def leave_one_out_scores(docs, order):
    counts = counted(docs, order)
    return [reference_score(doc, counts, order, counted([doc], order)) for doc in docs]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randrange(80), vocabulary=rng.choice((4, 30, 900)))
        for _ in range(90)
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCS,
        (500, random_text(rng, 20_000, vocabulary=200)),
    ]


def test_score_matches_hand_computed_value(spark):
    model = count_ngrams(table(spark, [(1, "a b c"), (2, "a b d b")]))
    factors = [2 / 7, 2 / 2, 1 / 2, 0.4 * 0.4 * 3 / 7, 0.4 * 1 / 3, 0.4**3 / 7]
    actual = score_documents(table(spark, [(3, "A b c b d z")]), model).first()
    assert (actual.n_backoffs, actual.log_score) == (
        6,
        pytest.approx(math.log(math.prod(factors))),
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(spark, docs, any_limits, order):
    assert_rows(
        score_leave_one_out(table(spark, docs), order),
        leave_one_out_scores(docs, order),
    )


def test_multiple_relay_levels_preserve_scores(spark, docs, tight_limits):
    with settings(spark, {BLOCK_SIZE.key: "1"}), executed_plans(spark) as plans:
        assert_rows(
            score_leave_one_out(table(spark, docs)), leave_one_out_scores(docs, 3)
        )
    assert plans[-1].count("_answered_by_relay") == 3


@pytest.mark.parametrize("training", [0, 40])
def test_trained_model_scores_match_reference(spark, docs, tight_limits, training):
    model = count_ngrams(table(spark, docs[:training]))
    counts = counted(docs[:training], 3)
    expected = [reference_score(doc, counts, 3) for doc in docs]
    assert_rows(score_documents(table(spark, docs), model), expected)


def test_sample_corpus_scores_match_reference(spark, small_tables):
    docs = read_stored_rows(small_tables, "documents", "doc_id", "text")
    assert_rows(backoff_scores(spark, small_tables), leave_one_out_scores(docs, 3))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_leave_one_out_handles_no_training_data(spark, rows):
    assert_rows(score_leave_one_out(table(spark, rows)), leave_one_out_scores(rows, 3))
