"""Pipeline that turns raw documents into training sequences.

Quality filtering and near-duplicate removal run first, so that the dropped documents skew neither
the PII detection statistics nor the source sizes used for mixing. Each stage is written as Parquet
to shared storage and read back by the next, so executor loss never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from pairwell.llm import jobs
from pairwell.llm.jaccard import drop_near_duplicates
from pairwell.llm.mixing import mix_sources
from pairwell.llm.packing import bucket_sequences, split_into_pieces
from pairwell.llm.pii import sanitise
from pairwell.llm.quality import with_quality
from pairwell.llm.tokenizing import Vocabulary
from pairwell.sources.folders import FolderTracker, new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` in ``sf_dir``."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    scored_df = with_quality(nested_df, jobs.quality_model(spark, docs, sf_dir))
    return scored_df.where(col("quality.score") >= jobs.QUALITY_THRESHOLD).select(
        "row.*"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and update ``n_chars`` to match."""
    sanitised_df = sanitise(
        docs.select(struct("*").dropFields("text").alias("rest"), "text")
    )
    metadata = col("rest")
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("text")).otherwise(metadata.n_chars)
        metadata = metadata.withField("n_chars", n_chars)
    flattened_df = sanitised_df.withColumn("rest", metadata).select("rest.*", "text")
    return flattened_df.to(docs.schema.toNullable())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; repeated documents keep their id."""
    return mix_sources(docs, jobs.round_robin_weights(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences of token ids whose lengths are powers of two."""
    return jobs.with_checksums(
        bucket_sequences(split_into_pieces(docs, Vocabulary.word_bpe()))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_group),
    ("pii", remove_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the sequences.

    Each stage's output is deleted as soon as the next stage completes.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    tracker = FolderTracker(spark)
    previous_path = None
    for name, stage in STAGES:
        stage_path = new_temp_path(spark, name)
        tracker.claim(stage_path)
        stage(spark, docs, sf_dir).write.parquet(stage_path)
        if previous_path:
            tracker.release(previous_path)
        docs = spark.read.parquet(stage_path)
        previous_path = stage_path
    return docs
