"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split according to the binary representation of its length, and the pieces are
bucketed by length. A batch from one bucket needs no padding, and no sequence spans two documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from pairwell.llm.arrays import run_offsets, run_indices
from pairwell.llm.tasks import select_id_and_text, map_texts
from pairwell.llm.tokenizing import Vocabulary

# A sequence id packs the bucket, the hash partition within it and the position in that partition.
_PARTITION_BITS = 20
_POSITION_BITS = 37


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 4096
) -> DataFrame:
    """Split documents into ``(doc_id, start, length, doc_tokens, token_ids)`` pieces, longest first.

    Every length is a power of two up to ``max_length``, and each token is in exactly one piece.
    ``token_ids`` holds little-endian uint32 values, and ``start`` is the piece's token offset.

    Null or empty text produces one piece containing only the end token. Document ids are passed
    through, so rows with null ids and duplicate rows are each split independently. Other columns
    are ignored, and empty input returns an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    powers = max_length >> np.arange(max_length.bit_length())

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_tokens = vocabulary.encode(batch["text"])
        piece_counts = doc_tokens[:, None] // powers
        piece_counts[:, 1:] %= 2
        lengths = np.repeat(np.tile(powers, len(batch)), piece_counts.ravel())
        doc_indices = run_indices(piece_counts.sum(axis=1))
        offsets = run_offsets(lengths)
        buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": offsets[:-1] - run_offsets(doc_tokens)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "token_ids": token_ids.cast(pa.binary()),
            }
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return map_texts(select_id_and_text(docs), split_batch, schema)


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each piece a ``bucket`` (log2 of its length) and a ``sequence_id``.

    Sorting by ``sequence_id`` returns the buckets in order, each shuffled by ``seed``. The ids are
    unique, even for duplicate pieces, and independent of row order. Each bucket is numbered in
    about a million independent hash partitions, so even the largest is spread across all tasks.
    """
    content_cols = [
        col(name) for name in pieces.columns if name not in ("bucket", "sequence_id")
    ]
    bucket = bit_count(col("length") - 1)
    salt = pmod(xxhash64(lit(seed), *content_cols), 2**_PARTITION_BITS)
    partition_key = shiftleft(bucket.cast("bigint"), _PARTITION_BITS) + salt
    position = (
        row_number().over(Window.partitionBy(partition_key).orderBy(*content_cols)) - 1
    )
    sequence_id = shiftleft(partition_key, _POSITION_BITS) + position
    return pieces.select(
        *content_cols, bucket.alias("bucket"), sequence_id.alias("sequence_id")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet partitioned by bucket, so a data loader can read each batch from one bucket."""
    sorted_sequences = sequences.sortWithinPartitions("bucket", "sequence_id")
    sorted_sequences.write.partitionBy("bucket").parquet(path)
