"""Tests for the attention model's gradients, attention weights and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from pairwell.llm.jobs import quality_scores, read
from pairwell.llm.quality import (
    AttentionModel,
    Training,
    fit_quality_model,
    with_quality,
)
from pairwell.llm.quality.passages import (
    NUM_FEATURES,
    PASSAGE_WORDS,
    Bags,
    extract_passage_features,
)
from tests.comparing import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    write_input_tables,
    random_text,
    read_stored_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Bags(rng.random((9, NUM_FEATURES)), np.array([1, 5, 3]))
    labels = np.array([0.0, 1.0, 0.5])
    model = AttentionModel.fit(
        bags, labels, Training(hidden=4, attention=3, steps=5, rate=0.2)
    )

    def compute_loss():
        scores, _ = model.predict(bags)
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        perturbation = 1e-6 * rng.standard_normal(gradient.shape)
        model.weights[name] += perturbation
        loss_plus = compute_loss()
        model.weights[name] -= 2 * perturbation
        loss_minus = compute_loss()
        model.weights[name] += perturbation
        directional_derivative = (gradient * perturbation).sum()
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            directional_derivative, rel=1e-4, abs=1e-15
        )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    rng = random.Random(2)
    docs = []
    corrupted_passages = {}
    for doc_id in range(300):
        passages = [
            random_text(rng, PASSAGE_WORDS) for _ in range(rng.randrange(2, 12))
        ]
        if doc_id % 2:
            index = corrupted_passages[doc_id] = rng.randrange(len(passages))
            passages[index] = passages[index].upper().replace(" ", "!! ")
        docs.append((doc_id, " ".join(passages)))
    labels_df = spark.createDataFrame(
        [(i, int(i not in corrupted_passages)) for i in range(200)], LABELS_SCHEMA
    )
    model = fit_quality_model(table(spark, docs), labels_df)
    for row in with_quality(table(spark, docs[200:]), model).collect():
        assert (row.quality.score < 0.5) == (row.doc_id in corrupted_passages)
        assert sum(row.quality.attention) == pytest.approx(1)
        assert corrupted_passages.get(row.doc_id) in (
            None,
            np.argmax(row.quality.attention),
        )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path, medium_tables):
    scores = collect_sorted(quality_scores(spark, medium_tables))
    labels = dict(read_stored_rows(medium_tables, "labels", "doc_id", "quality"))
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in scores)
    for label in (0, 1):
        is_correct = [
            row[3] == label for row in scores if row[1] and labels.get(row[0]) == label
        ]
        assert np.mean(is_correct) >= 0.9
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    flipped_tables = write_input_tables(
        tmp_path,
        documents=read(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .repartition(3),
        labels=read(spark, medium_tables, "labels").withColumn(
            "quality", flipped_label
        ),
    )
    assert collect_sorted(quality_scores(spark, flipped_tables)) == scores


def test_long_text_is_split_evenly_into_passages():
    text = " ".join(["word"] * 100_000 + ["!!"] * 100_000)
    bags = extract_passage_features(pa.array(["", text, "two words"]))
    assert bags.sizes.tolist() == [1, 3125, 1] and not bags.features[0].any()
    assert (bags.features[:, -1] ** 2).sum() * PASSAGE_WORDS == pytest.approx(200_002)
    assert not np.allclose(bags.features[1], bags.features[-2])


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        AttentionModel, "fit", lambda bags, labels, training: bags.sizes.tolist()
    )
    docs_df = table(
        spark, [(doc_id, "word " * 3 * PASSAGE_WORDS) for doc_id in range(50)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA
    )
    assert fit_quality_model(docs_df, labels_df, max_documents=7) == [3] * 7
    assert fit_quality_model(docs_df, labels_df, max_passages=14) == [3] * 4


def test_handles_edge_case_documents_and_labels(spark, tight_limits):
    docs_df = table(spark, EDGE_CASE_DOCS)
    label_rows = [
        (9001, 0),
        (9004, 1),
        (9004, 0),
        (9006, None),
        (9007, 1),
        (9005, 7),
        (None, 1),
        (5, 1),
    ]
    scored_df = with_quality(
        docs_df,
        fit_quality_model(docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA)),
    )
    scores = collect_sorted(scored_df.select("doc_id", "quality.score"))
    assert scored_df.columns == docs_df.columns and len(scores) == len(EDGE_CASE_DOCS)
    scores = dict(scores)
    assert scores[9001] == scores[9002] == scores[9003] < 0.1 and scores[9007] > 0.9
    assert scores[9004] == pytest.approx(0.5, abs=0.1)


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_quality_model(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        with_quality(table(spark, [(1, "some text")]), model).first().quality.score
        == 0.5
    )
    assert not collect_sorted(with_quality(table(spark, []), model))
