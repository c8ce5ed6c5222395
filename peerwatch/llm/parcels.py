"""Shuffle one small entry per word of a corpus without creating a Spark row for each word.

Each task packs the entries for a bucket into a single compressed row, and Spark shuffles these
packed rows. There is one bucket for every few megabytes of text, so a bucket always fits in memory
provided that hot keys are pre-aggregated on the map side.

A block of text is never split into more than `FAN_OUT` packed rows. If there are more buckets than
that, rows are first routed to a range of buckets and then repacked in further shuffle stages, so
they stay large at any corpus size.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import find_runs
from peerwatch.llm.frames import (
    Batches,
    repartition_and_sort,
    map_batches,
    records,
    shuffle_partitions,
)

TEXT_BYTES_PER_BUCKET = 8 << 20
FAN_OUT = 8192
REPACKED_ENTRIES = 1 << 20

PACKED_ENTRIES_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.string(),
        "entries": pa.int64(),
        "numbers": pa.binary(),
        "hashes": pa.binary(),
    }
)


class Entries(NamedTuple):
    """Columns of 64-bit integers.

    `numbers` are delta-encoded and compressed, which works best when adjacent values are close.
    `hashes` are stored uncompressed.
    """

    numbers: Sequence[np.ndarray]
    hashes: Sequence[np.ndarray] = ()


@dataclass(frozen=True)
class Buckets:
    """A hash partitioner that shuffles entries into a fixed number of buckets."""

    count: int
    fan_out: int

    @classmethod
    def for_text(cls, docs: DataFrame, text_bytes: int | None) -> "Buckets":
        """Create enough buckets for one entry per word of `text_bytes` and for full parallelism."""
        min_buckets = (text_bytes or 0) // TEXT_BYTES_PER_BUCKET + 1
        return cls(max(min_buckets, 2 * shuffle_partitions(docs)), FAN_OUT)

    def pack(
        self, kind: str, key_hashes: np.ndarray, entries: Entries
    ) -> pa.RecordBatch:
        """Pack entries into rows, routing those with equal `key_hashes` to the same bucket."""
        return self._pack(
            kind, (key_hashes >> 16) % self.count, entries, self._strides[0]
        )

    def deliver(
        self,
        packed: DataFrame,
        handler: Callable[[Mapping[str, Entries]], Batches],
        schema: pa.Schema,
    ) -> DataFrame:
        """Shuffle packed rows and call `handler` per bucket with its unordered entries by kind."""

        def process_buckets(batches: Batches) -> Batches:
            for _, rows in groupby(records(batches), itemgetter("address")):
                by_kind = defaultdict(list)
                for row in rows:
                    by_kind[row["kind"]].append(row)
                yield from handler(
                    {
                        kind: _unpack_entries(by_kind.pop(kind))[1]
                        for kind in list(by_kind)
                    }
                )

        for stride, next_stride in zip(self._strides, self._strides[1:]):
            # Salt by source partition id so that several tasks repack each range of buckets.
            n_salts = shuffle_partitions(packed) * stride // self.count + 1
            salted = packed.withColumn("lane", F.spark_partition_id() % n_salts)
            grouped = repartition_and_sort(salted, ["address", "lane"], "kind")
            packed = map_batches(
                grouped, partial(self._repack, next_stride), PACKED_ENTRIES_SCHEMA
            )
        return map_batches(
            repartition_and_sort(packed, ["address"]), process_buckets, schema
        )

    @property
    def _strides(self) -> list[int]:
        """The number of buckets per address at each shuffle stage, ending with 1."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _pack(
        self, kind: str, buckets: np.ndarray, entries: Entries, stride: int
    ) -> pa.RecordBatch:
        addresses = buckets // stride
        order = np.argsort((addresses % self.fan_out).astype(np.uint16), kind="stable")
        table = np.stack(
            [column[order] for column in (buckets, *entries.numbers, *entries.hashes)]
        )
        numbers, hashes = np.split(table, [1 + len(entries.numbers)])
        starts, lengths = find_runs(addresses[order])
        runs = [slice(start, start + length) for start, length in zip(starts, lengths)]
        compress = zstandard.ZstdCompressor(level=1).compress
        columns = {
            "address": addresses[order[starts]],
            "kind": [kind] * len(runs),
            "entries": lengths,
            "numbers": [compress(_encode_byte_planes(numbers[:, run])) for run in runs],
            "hashes": [hashes[:, run].tobytes() for run in runs],
        }
        return pa.record_batch(columns, schema=PACKED_ENTRIES_SCHEMA)

    def _repack(self, stride: int, batches: Batches) -> Batches:
        for (_, kind), rows in groupby(records(batches), itemgetter("address", "kind")):
            buffer, n_entries = [], 0
            for row in rows:
                if n_entries >= REPACKED_ENTRIES:
                    yield self._pack(kind, *_unpack_entries(buffer), stride)
                    buffer, n_entries = [], 0
                buffer.append(row)
                n_entries += row["entries"]
            yield self._pack(kind, *_unpack_entries(buffer), stride)


def _encode_byte_planes(numbers: np.ndarray) -> bytes:
    """Delta- and zigzag-encode each column, then split it into byte planes.

    The least significant bytes come first; the higher planes are mostly zeros.
    """
    deltas = np.diff(numbers, prepend=0)
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return (
        zigzag.view(np.uint8).reshape(len(numbers), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _decode_byte_planes(planes: bytes, entries: int) -> np.ndarray:
    by_entry = (
        np.frombuffer(planes, np.uint8).reshape(-1, 8, entries).transpose(0, 2, 1)
    )
    zigzag = by_entry.copy().view(np.uint64)[..., 0]
    return np.cumsum(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
    )


def _unpack_entries(packed_rows: Iterable[dict]) -> tuple[np.ndarray, Entries]:
    """Decode packed rows of a single kind into bucket ids and entries."""
    decompress = zstandard.ZstdDecompressor().decompress
    numbers, hashes = [], []
    for row in packed_rows:
        numbers.append(_decode_byte_planes(decompress(row["numbers"]), row["entries"]))
        hashes.append(
            np.frombuffer(row["hashes"], np.int64).reshape(-1, row["entries"])
        )
    buckets, *columns = np.hstack(numbers)
    return buckets, Entries(columns, list(np.hstack(hashes)))
