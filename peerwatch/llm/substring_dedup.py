"""Substring deduplication: remove every passage that occurs earlier in the corpus.

1. Each task computes the Rabin-Karp hash of every sliding window of words. Duplicates found within
   a task are resolved map-side, so a passage in a third of all documents is shuffled once per task.
2. The remaining windows are shuffled by hash and counted. If a hash occurs more than once, all but
   the earliest occurrence are duplicates.
3. Duplicates are shuffled by document, merged into maximal intervals and removed from the texts.

Two windows are considered equal if they share a 64-bit hash and a bucket, which is assigned by a
second hash. Buckets have a fixed size, so the false-positive probability per window stays near
1e-13 at any scale.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import distinct, find_duplicate_indices, find_runs, mix64
from peerwatch.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    unique_column_name,
    with_text_results,
)
from peerwatch.llm.parcels import PACKED_ENTRIES_SCHEMA, Buckets, Entries
from peerwatch.llm.spans import HASH_BASES, Spans, rolling_hashes, text_blocks
from peerwatch.sources.scratch import materialize

# How many of the most frequently duplicated windows a task carries over to its next text block.
CARRIED_WINDOWS = 1 << 15

_MAX_ID = 2**63 - 1
_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REMOVALS_SCHEMA = pa.schema(
    {"id": pa.int64(), "variant": pa.int64(), "removed": _INTERVALS_TYPE}
)
_DEDUPLICATED_TEXTS_SCHEMA = pa.schema(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier.

    Occurrences are ordered by `doc_id`, then by position in the document. Windows are matched
    against the original input, without normalising words. All input rows and columns are returned,
    and the following columns are added or overwritten:

    - `text`: the remaining text. Whitespace is preserved, except directly after a removed passage.
    - `n_words`, `n_removed`: the original word count and the number of words removed.
    - `removed`: maximal intervals of word positions, from `start` (0-based) to `end` (exclusive).

    A null text stays null and has no words; a text shorter than the window is unchanged. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    row_count, id_count, text_bytes = docs.agg(
        F.count("*"), F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    # When ids are unique (the expected case), the tie-breaker is a constant and takes no space.
    variant = F.lit(0).cast("long") if row_count == id_count else F.xxhash64("text")
    keyed_docs = docs.select(doc_id.alias("id"), variant.alias("variant"), "text")
    removals = _find_removal_intervals(
        keyed_docs, window, Buckets.for_text(docs, text_bytes)
    )

    join_keys = {
        unique_column_name(docs, "id"): doc_id,
        unique_column_name(docs, "variant"): variant,
    }
    lookup = broadcast_if_small(
        removals.toDF(*join_keys, "removed"), 32 * F.size("removed")
    )
    joined = (
        docs.withColumns(join_keys)
        .drop("removed")
        .join(lookup, list(join_keys), "left")
        .drop(*join_keys)
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    return with_text_results(
        joined, _remove_intervals, _DEDUPLICATED_TEXTS_SCHEMA, "removed"
    )


def _find_removal_intervals(
    keyed_docs: DataFrame, window: int, buckets: Buckets
) -> DataFrame:
    """Compute and materialize the intervals to remove, with one row per affected document."""
    # Sorting keeps the blocks deterministic across task retries and improves compression.
    sorted_docs = keyed_docs.sortWithinPartitions("id", "variant")
    windows = map_batches(
        sorted_docs, partial(_emit_windows, buckets, window), PACKED_ENTRIES_SCHEMA
    )
    duplicates = buckets.deliver(
        windows,
        partial(_emit_duplicate_intervals, buckets, window),
        PACKED_ENTRIES_SCHEMA,
    )
    return materialize(
        buckets.deliver(duplicates, _group_intervals_by_document, _REMOVALS_SCHEMA),
        "removals",
    )


def _emit_windows(buckets: Buckets, window: int, batches: Batches) -> Batches:
    hot_windows = np.zeros((4, 0), np.int64)
    for block in text_blocks(batches):
        words = Spans.of_texts(block["text"]).words()
        starts, text_indices = words.windows(window)
        word_hashes = words.hashes()
        hashes, bucket_hashes = (
            rolling_hashes(word_hashes, starts, window, base) for base in HASH_BASES
        )
        ids, variants = (
            block[name].to_numpy()[text_indices] for name in ("id", "variant")
        )
        windows = np.hstack(
            [[hashes, ids, variants, starts - words.offsets[text_indices]], hot_windows]
        )
        is_duplicate = _is_duplicate_window(windows[0], windows[1:])[: len(hashes)]
        duplicates, new_windows = (
            windows[:, np.flatnonzero(mask)] for mask in (is_duplicate, ~is_duplicate)
        )
        yield _pack_windows_as_intervals(buckets, duplicates[1:], window)
        yield buckets.pack(
            "windows",
            bucket_hashes[~is_duplicate],
            Entries(new_windows[1:], new_windows[:1]),
        )
        unique_indices, inverse = distinct(duplicates[0])
        hot_windows = duplicates[
            :,
            unique_indices[
                np.argsort(np.bincount(inverse), kind="stable")[-CARRIED_WINDOWS:]
            ],
        ]


def _emit_duplicate_intervals(
    buckets: Buckets, window: int, arrived: Mapping[str, Entries]
) -> Batches:
    if "windows" in arrived:
        positions, (hashes,) = (
            np.stack(arrived["windows"].numbers),
            arrived["windows"].hashes,
        )
        yield _pack_windows_as_intervals(
            buckets, positions[:, _is_duplicate_window(hashes, positions)], window
        )
    if "intervals" in arrived:
        yield _pack_intervals(buckets, np.stack(arrived["intervals"].numbers))


def _is_duplicate_window(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag windows whose hash also occurs at an earlier (id, variant, start) position."""
    candidates = find_duplicate_indices(hashes)
    candidates = candidates[
        np.lexsort((*positions[::-1, candidates], hashes[candidates]))
    ]
    run_starts, run_lengths = find_runs(hashes[candidates])
    earliest = np.repeat(candidates[run_starts], run_lengths)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[candidates] = (positions[:, candidates] != positions[:, earliest]).any(
        axis=0
    )
    return is_duplicate


def _pack_windows_as_intervals(
    buckets: Buckets, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    return _pack_intervals(buckets, np.vstack([positions, positions[-1] + window]))


def _pack_intervals(buckets: Buckets, intervals: np.ndarray) -> pa.RecordBatch:
    ids, variants, *_ = merged = _merge_intervals(intervals)
    return buckets.pack("intervals", mix64(ids ^ variants), Entries(merged))


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Sort (id, variant, start, end) intervals and merge overlapping or adjacent ones."""
    ids, variants, starts, ends = intervals[:, np.lexsort(intervals[2::-1])]
    run_starts, run_lengths = find_runs(ids, variants)
    # Offset each document past the previous one so a single running maximum works for all of them.
    doc_offsets = np.repeat(np.arange(len(run_starts)) << 32, run_lengths)
    max_ends = np.maximum.accumulate(ends + doc_offsets)
    is_first = starts + doc_offsets > np.append(-1, max_ends)[:-1]
    is_last = np.roll(is_first, -1)
    return np.stack(
        [
            ids[is_first],
            variants[is_first],
            starts[is_first],
            (max_ends - doc_offsets)[is_last],
        ]
    )


def _group_intervals_by_document(arrived: Mapping[str, Entries]) -> Batches:
    ids, variants, starts, ends = _merge_intervals(
        np.stack(arrived["intervals"].numbers)
    )
    run_starts, _ = find_runs(ids, variants)
    intervals = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = pa.ListArray.from_arrays(np.append(run_starts, len(ids)), intervals)
    yield pa.record_batch(
        [ids[run_starts], variants[run_starts], removed], schema=_REMOVALS_SCHEMA
    )


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> dict:
    text_spans = Spans.of_texts(texts)
    words = text_spans.words()
    cleaned = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row, intervals in enumerate(removed.to_pylist()):
        if not intervals:
            continue
        word_starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - text_spans.starts[row]
        )
        byte_offsets = np.append(word_starts, len(cleaned[row]))
        boundaries = [
            0,
            *(
                byte_offsets[interval[key]]
                for interval in intervals
                for key in ("start", "end")
            ),
            None,
        ]
        cleaned[row] = b"".join(
            cleaned[row][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        n_removed[row] = sum(
            interval["end"] - interval["start"] for interval in intervals
        )
    return {"text": cleaned, "n_words": words.counts, "n_removed": n_removed}
