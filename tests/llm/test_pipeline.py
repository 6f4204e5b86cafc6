"""Tests that each pipeline stage consumes the previous stage's output and applies its transformation."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pairwell.llm.jobs import read
from pairwell.sources.folders import list_folder, ensure_checkpoint_root
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    write_input_tables,
    read_stored_rows,
    table,
)
from tests.llm.test_jaccard import expected_components
from tests.llm.test_pii import reference_report


@pytest.fixture(scope="module")
def tables(spark, small_tables, tmp_path_factory):
    """Write the sample corpus with added edge-case rows and potentially conflicting column names."""
    docs_df = read(spark, small_tables, "documents").withColumn("rest", lit(1))
    edge_case_df = table(spark, EDGE_CASE_DOCS).drop(*CONFLICTING_COLUMNS)
    docs_df = docs_df.unionByName(edge_case_df, allowMissingColumns=True)
    return write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=docs_df.withColumns({name: lit("x") for name in CONFLICTING_COLUMNS}),
        labels=read(spark, small_tables, "labels"),
    )


@pytest.fixture(scope="module")
def steps(spark, tables, tmp_path_factory):
    """Return the input DataFrame followed by the materialised output of each stage."""
    stage_dfs = [read(spark, tables, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        output_dir = write_input_tables(
            tmp_path_factory.mktemp(name), kept=stage(spark, stage_dfs[-1], tables)
        )
        stage_dfs.append(read(spark, output_dir, "kept"))
    return stage_dfs


def collect_texts(df):
    return collect_sorted(df.select("doc_id", "text"))


def test_all_stages_except_last_preserve_schema(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[1:-1])


def test_quality_stage_filters_low_quality_documents(steps, tables):
    retained_docs = dict(collect_texts(steps[1]))
    labels = read_stored_rows(tables, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_docs) != quality for doc_id, quality in labels
    ) <= 0.03 * len(labels)


def test_dedup_stage_keeps_one_document_per_component(steps):
    docs = collect_texts(steps[1])
    canonical_docs = {
        doc
        for doc, component_row in zip(docs, expected_components(docs))
        if doc[0] == component_row[2]
    }
    assert Counter(collect_texts(steps[2])) == Counter(canonical_docs) and len(
        canonical_docs
    ) < len(docs)


def test_pii_stage_changes_only_documents_with_identifiers(steps):
    before = dict(collect_texts(steps[2]))
    after = dict(collect_texts(steps[3]))
    assert before.keys() == after.keys() and before != after
    for doc_id, text in after.items():
        assert not any(reference_report(doc_id, text)[1:5])
        assert (text != before[doc_id]) == any(
            reference_report(doc_id, before[doc_id])[1:5]
        )
    assert not steps[3].where("n_chars != length(text)").count()


def test_mixing_resamples_documents_and_packing_keeps_every_copy(steps):
    mixed_counts = Counter(collect_texts(steps[4]))
    assert (
        set(mixed_counts) < set(collect_texts(steps[3]))
        and 1 < max(mixed_counts.values()) <= 3
    )
    packed_counts = Counter(
        doc_id
        for (doc_id,) in collect_sorted(steps[5].where("start = 0").select("doc_id"))
    )
    assert packed_counts == Counter(doc_id for doc_id, _ in mixed_counts.elements())


def test_full_run_matches_staged_output_and_cleans_up_intermediates(
    spark, tables, steps
):
    existing_entries = set(list_folder(spark, ensure_checkpoint_root(spark)))
    assert collect_sorted(corpus_pipeline.run(spark, tables)) == collect_sorted(
        steps[-1]
    )
    new_entries = (
        set(list_folder(spark, ensure_checkpoint_root(spark))) - existing_entries
    )
    assert [re.sub("-.*", "", name) for name in new_entries] == ["packing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path, small_tables):
    empty_tables = {
        name: read(spark, small_tables, name).limit(0)
        for name in ("documents", "labels")
    }
    assert not collect_sorted(
        corpus_pipeline.run(spark, write_input_tables(tmp_path, **empty_tables))
    )
