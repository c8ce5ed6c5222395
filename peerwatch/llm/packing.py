"""Split documents into training sequences whose lengths are powers of two.

Based on Pouransari et al., "Dataset Decomposition" (2024). Each document is split according to the
binary representation of its length, and the chunks are bucketed by length. Every chunk is its own
sequence, so there is no padding and no cross-document attention. No shuffle is performed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import lengths_to_offsets, concat_ranges
from peerwatch.llm.frames import Batches, map_batches
from peerwatch.llm.spans import text_blocks
from peerwatch.llm.tokenizing import read_tokenizer, shared_encoder

_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "length": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
# Sequence id layout, from high to low bits: bucket, partition id, counter within that pair.
_BUCKET_SHIFT, _TASK_SHIFT = 58, 32


def pack_by_powers_of_two(
    docs: DataFrame,
    end_id: int,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the token ids into sequences, longest first.

    A document of 4,101 tokens splits into 2,048 + 2,048 + 4 + 1. Returns one row per sequence:

    - `sequence_id`: a unique id that increases with length, so each bucket covers one id range.
    - `length`: a power of two up to `max_length`.
    - `doc_id`, `start`, `doc_tokens`: the document id, the sequence's token offset in the document,
      and the document's total token count.
    - `token_ids`: the ids as little-endian unsigned 32-bit integers, ready for `np.frombuffer`.

    A null or empty text produces only `end_id`. Rows are packed independently, even if their ids
    are null or duplicated, and other columns are ignored. Empty input gives an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    projected = docs.select(F.col("doc_id").cast("long"), "text")
    # Sort so that sequence ids are deterministic across task retries.
    sorted_docs = projected.sortWithinPartitions("doc_id", "text")
    decompose = partial(
        _tokenize_and_split, read_tokenizer(tokenizer_path), end_id, max_length
    )
    return map_batches(sorted_docs, decompose, _SEQUENCES_SCHEMA)


def save_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by length, for sampling equal-length batches."""
    sequences.write.partitionBy("length").parquet(path)


def _tokenize_and_split(
    definition: str, end_id: int, max_length: int, batches: Batches
) -> Batches:
    encoder = shared_encoder(definition)
    partition_bits = TaskContext.get().partitionId() << _TASK_SHIFT
    next_ids = [
        bucket << _BUCKET_SHIFT | partition_bits
        for bucket in range(max_length.bit_length())
    ]
    for block in text_blocks(batches):
        text_ids, counts = encoder.encode(block["text"])
        token_ids = np.insert(text_ids, np.cumsum(counts), end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = counts + 1
        doc_offsets = lengths_to_offsets(doc_lengths)
        for bucket, next_id in enumerate(next_ids):
            length = 1 << bucket
            rows, starts = _locate_sequences(doc_lengths, length, max_length)
            columns = {
                "sequence_id": next_id + np.arange(len(rows)),
                "length": np.full(len(rows), length),
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "doc_tokens": doc_lengths[rows],
                "token_ids": _slice_token_bytes(
                    token_ids, doc_offsets[rows] + starts, length
                ),
            }
            yield pa.record_batch(columns, schema=_SEQUENCES_SCHEMA)
            next_ids[bucket] += len(rows)


def _slice_token_bytes(
    token_ids: np.ndarray, starts: np.ndarray, length: int
) -> pa.Array:
    """Return a binary array holding the `length` token ids at each start offset."""
    chunks = sliding_window_view(token_ids, min(length, len(token_ids)))[starts]
    arrow_type = pa.binary(length * token_ids.itemsize)
    return pa.Array.from_buffers(
        arrow_type, len(starts), [None, pa.py_buffer(chunks)]
    ).cast(pa.binary())


def _locate_sequences(
    doc_lengths: np.ndarray, length: int, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and start offset of every sequence of the given length."""
    if length == max_length:
        counts = doc_lengths // length
        return (
            np.repeat(np.arange(len(doc_lengths)), counts),
            concat_ranges(0 * counts, counts) * length,
        )
    rows = np.flatnonzero(doc_lengths & length)
    return rows, doc_lengths[rows] - doc_lengths[rows] % (2 * length)
