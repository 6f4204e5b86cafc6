"""Fit the quality model on a bounded sample of labelled documents and score all documents."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from pairwell.llm.arrays import run_offsets
from pairwell.llm.expressions import text_or_empty
from pairwell.llm.quality.attention import AttentionModel, Training
from pairwell.llm.quality.passages import NUM_FEATURES, Bags, extract_passage_features
from pairwell.llm.tasks import (
    BATCH_BYTES,
    select_id_and_text,
    map_texts,
    prepare_workers,
    text_slices,
)
from pairwell.scale.pinning import pin
from pairwell.scale.ranking import with_running_total


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_passages: int = 100_000,
    training: Training = Training(),
) -> AttentionModel:
    """Fit a binary classifier on the texts of ``docs`` using ``labels (doc_id, quality)``.

    The model is fitted in one process, on a random sample of whole labelled documents capped at
    ``max_documents`` ids and ``max_passages`` passages in total. The sample does not depend on
    row order.

    Labels that are null, outside [0, 1] or without a matching document are ignored; multiple labels
    for one id are averaged. With no valid labels, the model scores every document 0.5.
    """
    texts = select_id_and_text(docs)
    valid_labels = labels.where(col("quality").between(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sample_key = xxhash64(lit(training.seed), "doc_id")
    sampled_labels = (
        mean_labels.join(texts, "doc_id", "left_semi")
        .orderBy(sample_key, "doc_id")
        .limit(max_documents)
    )
    schema = "doc_id bigint, label double, passages bigint, features array<float>"
    featurized = pin(
        map_texts(
            texts.join(broadcast(sampled_labels), "doc_id"), _featurize_batch, schema
        )
    )
    sort_keys = [sample_key, "doc_id", xxhash64("features")]
    eligible = featurized.frame.where(col("passages") <= max_passages)
    with_totals = with_running_total(eligible, sort_keys, col("passages"), "so_far")
    sample = (
        with_totals.where(col("so_far") <= max_passages).toArrow().sort_by("so_far")
    )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    bags = Bags(features, sample["passages"].to_numpy())
    return AttentionModel.fit(bags, sample["label"].to_numpy(), training)


def with_quality(
    docs: DataFrame, model: AttentionModel, output_col: str = "quality"
) -> DataFrame:
    """Add the struct ``output_col`` with a ``score`` in [0, 1] and per-passage ``attention``.

    Scoring uses the full text and no other column, and needs no shuffle. Null text is treated as
    empty. All rows, including duplicates, and all columns are preserved, except that an existing
    ``output_col`` is overwritten.
    """
    prepare_workers(docs.sparkSession)
    batch_bytes = BATCH_BYTES.of(docs.sparkSession)

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        scores, attention = model.predict(bags)
        attention_per_doc = pa.ListArray.from_arrays(run_offsets(bags.sizes), attention)
        # Floating-point error in matrix products varies by row; round so identical texts tie.
        return pa.StructArray.from_arrays(
            [scores.round(9), attention_per_doc], ["score", "attention"]
        )

    @arrow_udf("struct<score double, attention array<double>>")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_batch(texts[chunk]) for chunk in text_slices(texts, batch_bytes)]
        )

    return docs.withColumn(output_col, quality(text_or_empty()))


def _featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    bags = extract_passage_features(batch["text"])
    features = pa.ListArray.from_arrays(
        run_offsets(bags.sizes) * NUM_FEATURES, bags.features.ravel()
    )
    columns = [batch["doc_id"], batch["label"], bags.sizes, features]
    return pa.record_batch(columns, ["doc_id", "label", "passages", "features"])
