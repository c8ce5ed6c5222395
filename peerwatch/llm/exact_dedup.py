"""Exact deduplication of documents by text.

1. Each partition inserts the 64-bit fingerprints of its texts into counting quotient filters, where
   duplicates share a single slot.
2. The filters are split by their leading bits into shards of bounded size, then merged per shard.
   This is lossless, so a count of one guarantees that a text is unique.
3. Only documents whose fingerprint has a higher count are compared byte by byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.frames import (
    Batches,
    broadcast_if_small,
    repartition_and_sort,
    map_batches,
    records,
    shuffle_partitions,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from peerwatch.llm.quotient_filter import CountingQuotientFilter
from peerwatch.sources.scratch import materialize

FINGERPRINTS_PER_SHARD = 1 << 20
# Maximum prefix bits per split; larger shard counts take multiple rounds with merges in between.
BITS_PER_SPLIT = 10

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")
_FILTERS_SCHEMA = pa.schema({"prefix": pa.int64(), "filter": pa.binary()})
_FINGERPRINTS_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def mark_exact_duplicates(
    docs: DataFrame, fingerprint: Column | None = None
) -> DataFrame:
    """Return all input rows with these columns added, replacing any of the same name:

    - `group_size`: the number of rows with exactly this text.
    - `keep_id`: the largest `doc_id` in the group.
    - `kept`: true for exactly one row per group, whose `doc_id` is `keep_id`.

    Null text is treated as empty, and null ids rank lowest. Rows with the same id and text are all
    counted, but only one is kept. Empty input produces empty output.

    `fingerprint` is an optional precomputed, non-null 64-bit hash of the text. Hash collisions
    affect performance but not correctness.
    """
    key = unique_column_name(docs, "fingerprint")
    hashed = docs.withColumn(
        key, F.xxhash64(text_or_empty()) if fingerprint is None else fingerprint
    )
    duplicate_keys = broadcast_if_small(
        _find_duplicate_fingerprints(hashed.select(key)).toDF(key)
    )
    unique_result = _result_struct(F.col("doc_id"), F.lit(1).cast("long"), F.lit(True))
    unique_docs = with_struct_fields(
        hashed.join(duplicate_keys, key, "left_anti"), unique_result, _RESULT_COLUMNS
    )
    return unique_docs.union(
        _verify_candidates(hashed.join(duplicate_keys, key, "left_semi"), key)
    ).drop(key)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as kept, with their columns unchanged."""
    wrapped = docs.select(
        "doc_id", "text", F.struct(docs.drop("text")["*"]).alias("rest")
    )
    return (
        mark_exact_duplicates(wrapped)
        .where("kept")
        .select("rest.*", "text")
        .to(docs.schema.toNullable())
    )


def _result_struct(keep_id: Column, group_size: Column, kept: Column) -> Column:
    return F.struct(*map(Column.alias, (keep_id, group_size, kept), _RESULT_COLUMNS))


def _verify_candidates(candidates: DataFrame, key: str) -> DataFrame:
    """Group candidates by exact text, with map-side aggregation, and join the results back."""
    row_id_col = unique_column_name(candidates, "serial")
    group_col = unique_column_name(candidates, "group")
    # Once materialized, the row id is a stable tiebreaker for otherwise identical rows.
    materialized = materialize(
        candidates.withColumn(row_id_col, F.monotonically_increasing_id()), "suspects"
    )
    sort_key = F.struct(
        F.col("doc_id").alias("doc_id"), F.col(row_id_col).alias("serial")
    )
    groups = materialized.groupBy(
        F.col(key).alias("key"), text_or_empty().alias("text")
    ).agg(F.count("*").alias("size"), F.max(sort_key).alias("best"))
    group = F.col(group_col)
    # As in `join_null_safe`, null-safe keys give the join its own shuffles, so Spark can split
    # skewed partitions.
    join_condition = F.col(key).eqNullSafe(group["key"]) & text_or_empty().eqNullSafe(
        group["text"]
    )
    joined = materialized.join(
        groups.select(F.struct("*").alias(group_col)), join_condition
    )
    results = _result_struct(
        group["best"]["doc_id"],
        group["size"],
        group["best"]["serial"] == F.col(row_id_col),
    )
    return with_struct_fields(joined, results, _RESULT_COLUMNS).drop(
        row_id_col, group_col
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of the fingerprints that occur more than once."""
    n_partitions = shuffle_partitions(fingerprints)
    shard_bits = max(
        fingerprints.count() // FINGERPRINTS_PER_SHARD, n_partitions
    ).bit_length()
    depths = [*range(BITS_PER_SPLIT, shard_bits, BITS_PER_SPLIT), shard_bits]
    filters = map_batches(
        fingerprints, partial(_build_filters, depths[0]), _FILTERS_SCHEMA
    )
    for depth, next_depth in pairwise(depths):
        salted = filters.withColumn(
            "lane", F.spark_partition_id() % 2 ** (shard_bits - depth)
        )
        grouped = repartition_and_sort(salted, ["prefix", "lane"])
        filters = map_batches(
            grouped, partial(_merge_and_split, next_depth - depth), _FILTERS_SCHEMA
        )
    shards = repartition_and_sort(filters, ["prefix"])
    duplicates = map_batches(
        shards, partial(_emit_duplicate_fingerprints, shard_bits), _FINGERPRINTS_SCHEMA
    )
    return materialize(duplicates, "repeated-fingerprints")


def _build_filters(bits: int, batches: Batches) -> Batches:
    buffer, n_rows = [], 0
    for batch in batches:
        if n_rows >= FINGERPRINTS_PER_SHARD:
            yield _split_filter(CountingQuotientFilter.merged(buffer), 0, bits)
            buffer, n_rows = [], 0
        buffer.append(CountingQuotientFilter.of(batch[0].to_numpy().view(np.uint64)))
        n_rows += len(batch)
    if buffer:
        yield _split_filter(CountingQuotientFilter.merged(buffer), 0, bits)


def _split_filter(
    whole: CountingQuotientFilter, prefix: int, bits: int
) -> pa.RecordBatch:
    rows = [
        {"prefix": prefix << bits | leading_bits, "filter": subfilter.to_bytes()}
        for leading_bits, subfilter in whole.split(bits)
    ]
    return pa.RecordBatch.from_pylist(rows, _FILTERS_SCHEMA)


def _merge_filters_by_key(batches: Batches, *keys: str) -> Iterator[tuple]:
    for key, rows in groupby(records(batches), itemgetter(*keys)):
        filters = (CountingQuotientFilter.from_bytes(row["filter"]) for row in rows)
        yield key, CountingQuotientFilter.merged(filters)


def _merge_and_split(bits: int, batches: Batches) -> Batches:
    for (prefix, _), merged in _merge_filters_by_key(batches, "prefix", "lane"):
        yield _split_filter(merged, prefix, bits)


def _emit_duplicate_fingerprints(shard_bits: int, batches: Batches) -> Batches:
    for prefix, merged in _merge_filters_by_key(batches, "prefix"):
        shifted, counts = merged.entries()
        fingerprints = (
            np.uint64(prefix << 64 - shard_bits) | shifted[counts > 1] >> shard_bits
        )
        yield pa.record_batch(
            [fingerprints.view(np.int64)], schema=_FINGERPRINTS_SCHEMA
        )
