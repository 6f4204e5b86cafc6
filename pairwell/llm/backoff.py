"""Stupid-backoff language model scoring (Brants et al., 2007) via a join with n-gram count tables.

No task ever holds the full model. The corpus is partitioned into *blocks* of documents, each block
is exploded into its n-grams, and those are hashed into *shards*. Aggregating a shard produces its
partition of the count table. Joining that with the exploded n-grams gives every block the counts
it needs to sum the scores per document.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, octet_length, pmod, try_divide, xxhash64
from pyspark.sql.group import GroupedData

from pairwell.llm.arrays import run_indices, positions_in_runs, run_lengths
from pairwell.llm.count_tables import (
    ExplodedNgrams,
    counts_in_key_order,
    hashes_to_keys,
    shard_count,
)
from pairwell.llm.expressions import word_count
from pairwell.llm.tasks import BATCH_BYTES, select_id_and_text
from pairwell.llm.words import TokenizedTexts, ngram_hashes
from pairwell.scale.limits import MAX_TASKS
from pairwell.scale.pinning import pin
from pairwell.scale.workers import configure_worker_pythonpath

_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, log_score double"


class NgramCounts(NamedTuple):
    """N-gram counts as a ``table (shard, keys, counts)``; ``words`` is the corpus word count."""

    table: DataFrame
    shards: int
    order: int
    words: int


def count_ngrams(docs: DataFrame, order: int = 3) -> NgramCounts:
    """Count n-grams of 1 to ``order`` words, with A-Z lower-cased. N-grams never span documents."""
    blocks = _Blocks.of(docs)
    num_shards = shard_count(blocks.spark, order * blocks.words)
    counts_df = blocks.exploded(order, num_shards).counted()
    return NgramCounts(pin(counts_df).frame, num_shards, order, blocks.words)


def score_documents(
    docs: DataFrame, model: NgramCounts, penalty: float = 0.4
) -> DataFrame:
    """Score each row with ``model``: ``(doc_id, n_words, n_backoffs, log_score, perplexity)``.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context, times ``penalty`` for each context word dropped. An out-of-vocabulary
    word backs off once more and gets a unigram count of 1. ``log_score`` is the sum of the natural
    logarithms, and ``perplexity`` is ``exp(-log_score / n_words)``.

    Null or blank text has a ``log_score`` of 0 and null perplexity. Ids are passed through, so null
    ids and duplicate rows each get a result. Other columns are ignored, and empty input returns an
    empty result.
    """
    blocks = _Blocks.of(docs)
    ngrams = blocks.exploded(model.order, model.shards, model.words)
    return _compute_scores(blocks, ngrams, model, penalty, leave_out_own=False)


def score_leave_one_out(
    docs: DataFrame, order: int = 3, penalty: float = 0.4
) -> DataFrame:
    """Score each row like ``score_documents``, using counts from all other rows, even duplicates.

    With its own counts in the model a text would never back off, and gibberish would score best.
    """
    blocks = _Blocks.of(docs)
    num_shards = shard_count(blocks.spark, order * blocks.words)
    ngrams = blocks.exploded(order, num_shards)
    # A singleton n-gram appears in no other row, so pruning it does not affect any score.
    model = NgramCounts(ngrams.counted(least=2), num_shards, order, blocks.words)
    return _compute_scores(blocks, ngrams, model, penalty, leave_out_own=True)


class _Blocks(NamedTuple):
    """Documents grouped by ``block``; ``words`` is their total word count.

    Blocks are assigned by content hash, so a retried task sees the same n-grams. The texts are
    shuffled once, and the shuffle output is reused for both exploding and scoring.
    """

    spark: SparkSession
    grouped: GroupedData
    tasks: int
    words: int

    @classmethod
    def of(cls, docs: DataFrame) -> "_Blocks":
        spark = docs.sparkSession
        texts_df = select_id_and_text(docs)
        configure_worker_pythonpath(spark)
        agg_exprs = F.sum(octet_length("text")), F.sum(word_count(col("text")))
        total_bytes, total_words = texts_df.agg(*agg_exprs).fillna(0).first()
        num_blocks = total_bytes // BATCH_BYTES.of(spark) + 1
        num_tasks = min(num_blocks, MAX_TASKS.of(spark))
        blocked_df = texts_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
        )
        return cls(
            spark,
            blocked_df.repartitionById(num_tasks, "block").groupBy("block"),
            num_tasks,
            total_words,
        )

    def exploded(
        self, order: int, num_shards: int, model_words: int = 0
    ) -> ExplodedNgrams:
        if order < 1:
            raise ValueError("order must be positive")

        def extract_keys(block: pa.Table) -> np.ndarray:
            return _Ngrams.of(block["text"], order, num_shards).keys

        estimated_ngrams = order * max(self.words, model_words)
        return ExplodedNgrams(
            self.spark, self.grouped, extract_keys, num_shards, estimated_ngrams
        )


def _compute_scores(
    blocks: _Blocks,
    ngrams: ExplodedNgrams,
    model: NgramCounts,
    penalty: float,
    leave_out_own: bool,
) -> DataFrame:
    _, num_shards, order, corpus_words = model

    def score_block(block: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block_ngrams = _Ngrams.of(block["text"], order, num_shards)
        counts = block_ngrams.counts_by_position(
            counts_in_key_order(lookup_results), leave_out_own
        )
        training_words = corpus_words - block_ngrams.lengths * leave_out_own
        backoffs, log_ratios = _compute_backoff_stats(
            counts, block_ngrams.lengths, training_words
        )
        log_scores = log_ratios + backoffs * math.log(penalty)
        columns = [block["doc_id"], block_ngrams.lengths, backoffs, log_scores]
        return pa.table(columns, ["doc_id", "n_words", "n_backoffs", "log_score"])

    counts_df = ngrams.joined_with(model.table)
    counts_by_block = counts_df.repartitionById(blocks.tasks, "block").groupBy("block")
    scores_df = blocks.grouped.cogroup(counts_by_block).applyInArrow(
        score_block, _SCORE_SCHEMA
    )
    return scores_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


class _Ngrams(NamedTuple):
    """A block's n-grams. ``exists[n - 1, i]`` is true if an n-gram ends at position ``i``."""

    lengths: np.ndarray
    exists: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, order: int, num_shards: int) -> "_Ngrams":
        words = TokenizedTexts.of(texts)
        hashes = ngram_hashes(words.vocabulary_hashes()[words.ids], order)
        exists = positions_in_runs(words.lengths) >= np.arange(order)[:, None]
        return cls(
            words.lengths, exists, hashes_to_keys(np.stack(hashes)[exists], num_shards)
        )

    def counts_by_position(
        self, key_counts: np.ndarray, leave_out_own: bool
    ) -> np.ndarray:
        """Scatter the counts of the distinct n-grams, given in key order, to their positions."""
        sort_order = np.argsort(self.keys)
        ngram_ids = run_indices(run_lengths(self.keys[sort_order]))
        # Sort equal n-grams by position so that occurrences in the same document are adjacent.
        size = self.exists.size
        num_positions = self.exists.shape[1]
        flat_indices = (
            np.sort(ngram_ids * size + np.flatnonzero(self.exists)[sort_order])
            - ngram_ids * size
        )
        ngram_counts = key_counts[ngram_ids]
        if leave_out_own:
            doc_indices = run_indices(self.lengths)[flat_indices % num_positions]
            in_doc_counts = run_lengths(ngram_ids * len(self.lengths) + doc_indices)
            ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(size)
        counts[flat_indices] = ngram_counts
        return counts.reshape(self.exists.shape)


def _compute_backoff_stats(
    counts: np.ndarray, lengths: np.ndarray, corpus_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of backoff steps and the sum of log count ratios for each document."""
    doc_indices = run_indices(lengths)
    matched_order = (counts[0] > 0).astype(np.int64)
    ratios = np.maximum(counts[0], 1) / np.maximum(corpus_words, 1)[doc_indices]
    for level in range(1, len(counts)):
        context_counts = np.roll(counts[level - 1], 1)
        is_known = (counts[level] > 0) & (counts[level] <= context_counts)
        ratios[is_known], matched_order[is_known] = (
            counts[level][is_known] / context_counts[is_known],
            level + 1,
        )
    backoff_steps = (
        np.minimum(positions_in_runs(lengths) + 1, len(counts)) - matched_order
    )
    backoffs = np.bincount(doc_indices, backoff_steps, len(lengths)).astype(np.int64)
    return backoffs, np.bincount(doc_indices, np.log(ratios), len(lengths))
