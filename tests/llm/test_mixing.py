"""Tests for source mixing: targets match exact arithmetic and sampling follows the weights."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from pairwell.llm.jobs import source_mix
from pairwell.llm.mixing import mix_sources
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    write_input_tables,
    random_text,
    table,
    split_words,
)

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs():
    """Skewed corpus: one dominant source, two that hit their cap in turn, and one with no words."""
    rng = random.Random(1)
    sources = (
        ["big"] * 300 + ["Z"] * 40 + ["a"] * 3 + ["é"] * 24 + ["😀"] * 70 + [None] * 60
    )
    rows = [
        (doc_id, random_text(rng, rng.randrange(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, *((*doc, None) for doc in EDGE_CASE_DOCS), (5000, None, "void")]


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            src: Fraction(remaining * weights[src], total_weight)
            for src in sizes
            if src not in capped
        }
        over_cap = {
            src: 3 * sizes[src] for src in shares if shares[src] > 3 * sizes[src]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def test_sampled_sizes_are_within_half_a_document_of_targets(
    spark, tmp_path, docs, any_limits
):
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    targets = exact_targets(sizes)
    rows_by_source = defaultdict(list)
    report = source_mix(
        spark, write_input_tables(tmp_path, documents=table(spark, docs, SCHEMA))
    ).collect()
    assert len(report) == len(docs)
    for row in report:
        rows_by_source[row.source].append(row)
        assert (
            row.source_size == sizes[row.source] and row.taken == row.copies * row.size
        )
        assert row.target == pytest.approx(float(targets[row.source]))
    for source, rows in rows_by_source.items():
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        epochs = targets[source] // max(sizes[source], 1)
        assert abs_error <= max(row.size for row in rows) / 2
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}


def test_sampled_documents_match_report_regardless_of_row_order(spark, docs):
    docs_df = table(spark, docs, SCHEMA)
    weights_df = spark.createDataFrame(
        [("big", 1.0), (None, 0.5), (None, 0.5), ("Z", -1.0)], WEIGHTS_SCHEMA
    )
    copies = Counter()
    for doc_id, source, num_copies in collect_sorted(
        mix_sources(docs_df, weights_df).report().select("doc_id", "source", "copies")
    ):
        copies[doc_id, source] += num_copies
    sampled_df = mix_sources(docs_df.repartition(5), weights_df).documents()
    assert sampled_df.columns == docs_df.columns
    assert Counter(collect_sorted(sampled_df.select("doc_id", "source"))) == +copies
    assert {source for _, source in +copies} == {"big", None}


def test_sampling_is_proportional_to_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'only' AS source"
    )
    quality = expr("element_at(array(1D, 4D, double('nan')), int(doc_id % 3) + 1)")
    weights_df = spark.createDataFrame([("only", 1.0)], WEIGHTS_SCHEMA)
    sampled_df = mix_sources(docs_df, weights_df, quality, total_share=0.04).documents()
    counts = dict(collect_sorted(sampled_df.groupBy(col("doc_id") % 3).count()))
    assert counts[0] + counts[1] == 1200 and 3.2 < counts[1] / counts[0] < 4.6


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not collect_sorted(
        source_mix(
            spark, write_input_tables(tmp_path, documents=table(spark, [], SCHEMA))
        )
    )
