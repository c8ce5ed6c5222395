"""Compressed per-document shingle sets for similarity joins.

Shingles that occur in exactly the same documents are merged into one *atom*, weighted by its
shingle count. The size of an intersection is then the total weight of the common atoms, and a near
duplicate of a long text needs a few atoms instead of thousands of shingles. Shingles unique to one
document cannot match anything and only count towards its set size.

1. Each text block emits every distinct shingle once, with its *holder*: the document, or group of
   documents within the block, that contains it.
2. Shingles are shuffled by hash. Aggregating their holders gives a document frequency and a
   signature that is equal for shingles occurring in the same documents.
3. Shared shingles are shuffled back to their block as atoms and expanded to its documents.

A shingle that occurs in very many blocks would still skew its bucket. These hot shingles are
detected by sampling and bypass step 2 as single-shingle atoms. Which ones are detected affects only
load balancing.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import (
    distinct,
    lookup_sorted,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
    segment_sums,
)
from peerwatch.llm.frames import Batches, map_batches
from peerwatch.llm.parcels import PACKED_ENTRIES_SCHEMA, Buckets, Entries
from peerwatch.llm.prefix_tree import pack_atoms
from peerwatch.llm.spans import Spans, rolling_hashes, text_blocks

# Document frequency at which a shingle is hot. Such a shingle appears about 16 times in the sample.
HOT_FREQUENCY = 1 << 18
MAX_HOT_SHINGLES = 1 << 20

_HITS_SCHEMA = pa.schema({"hash": pa.int64(), "hits": pa.int64()})
_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "twin_key": pa.binary(),
        "atoms": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_HOLDER_BITS_PER_TASK = 36


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per document, with a unique `node` id and the `size` of its shingle set.

    A document can reach a similarity of `percent` only if at least that percentage of its set is
    `shared`. Qualifying documents also get `atoms`, sorted rarest first; a `prefix`, the signatures
    of the leading atoms, at least one of which any similar set must contain; and a `twin_key`, a
    deduplication key that is equal for sets with the same size and atoms.
    """
    row_count, text_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    buckets = Buckets.for_text(docs, text_bytes)
    emit_shingles = partial(
        _emit_shingles, buckets, width, _find_hot_shingles(docs, row_count, width)
    )
    projected = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    # Sort so that holder ids are deterministic across task retries.
    sorted_docs = projected.sortWithinPartitions("doc_id", "text_hash")
    shingles = map_batches(sorted_docs, emit_shingles, PACKED_ENTRIES_SCHEMA)
    atoms = buckets.deliver(
        shingles, partial(_emit_atoms, buckets), PACKED_ENTRIES_SCHEMA
    )
    return buckets.deliver(atoms, partial(_assemble_sets, percent), _SETS_SCHEMA)


def _postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes, their document counts and concatenated posting lists."""
    words = Spans.of_texts(pc.ascii_lower(texts)).words()
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    widths = np.repeat(np.minimum(words.counts, width), shingle_counts)
    hashes = rolling_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], shingle_counts), widths
    )
    unique_indices, ranks = distinct(hashes)
    pairs = np.sort(ranks << 32 | np.repeat(np.arange(len(texts)), shingle_counts))
    pairs = pairs[find_runs(pairs)[0]]
    return hashes[unique_indices], np.bincount(pairs >> 32), pairs & 0xFFFFFFFF


def _find_hot_shingles(docs: DataFrame, row_count: int, width: int) -> np.ndarray:
    """Return a two-row array: sorted hashes of likely hot shingles, and estimated frequencies."""
    if row_count < HOT_FREQUENCY:
        return np.zeros((2, 0), np.int64)

    def count_hits(batches: Batches) -> Batches:
        for block in text_blocks(batches):
            yield pa.record_batch(
                list(_postings(block["text"], width)[:2]), schema=_HITS_SCHEMA
            )

    scale_factor = HOT_FREQUENCY // 16
    sample = docs.select("text").sample(1 / scale_factor, seed=0)
    hits = (
        map_batches(sample, count_hits, _HITS_SCHEMA)
        .groupBy("hash")
        .agg(F.sum("hits").alias("hits"))
    )
    top_hits = (
        hits.where(F.col("hits") >= 4)
        .orderBy(F.desc("hits"), "hash")
        .limit(MAX_HOT_SHINGLES)
    )
    hashes, counts = (
        column.to_numpy() for column in top_hits.toArrow().sort_by("hash").columns
    )
    return np.stack([hashes, counts * scale_factor])


def _emit_shingles(
    buckets: Buckets, width: int, hot: np.ndarray, batches: Batches
) -> Batches:
    """Emit the shingles, group memberships and document metadata of each block.

    A block's id is its first holder id. Holder ids are assigned to documents first, then to groups.
    """
    block_id = TaskContext.get().partitionId() << _HOLDER_BITS_PER_TASK
    for block in text_blocks(batches):
        hashes, counts, rows = _postings(block["text"], width)
        offsets = lengths_to_offsets(counts)
        holders = rows[offsets[:-1]]
        shared_indices = np.flatnonzero(counts > 1)
        unique_indices, groups = distinct(
            segment_sums(mix64(rows), offsets)[shared_indices]
        )
        holders[shared_indices] = len(block) + groups
        block_ids = np.full(len(hashes), block_id)
        yield from _pack_shingles(
            buckets, hot, np.stack([block_ids, holders, counts, hashes])
        )

        group_sizes = counts[shared_indices[unique_indices]]
        group_ids = np.repeat(len(block) + np.arange(len(group_sizes)), group_sizes)
        members = rows[
            concat_ranges(offsets[shared_indices[unique_indices]], group_sizes)
        ]
        yield _pack_for_block(buckets, "members", block_id, [group_ids, members])

        ids = block["doc_id"]
        doc_metadata = [
            np.arange(len(block)),
            np.bincount(rows, minlength=len(block)),
            ids.fill_null(0).to_numpy(),
            ids.is_null().cast(pa.int64()).to_numpy(),
            block["text_hash"].to_numpy(),
        ]
        yield _pack_for_block(buckets, "documents", block_id, doc_metadata)
        block_id += len(block) + len(group_sizes)


def _pack_shingles(buckets: Buckets, hot: np.ndarray, shingles: np.ndarray) -> Batches:
    """Pack (block, holder, count, hash) shingles for the shuffle, emitting hot ones as atoms."""
    hot_indices = lookup_sorted(hot[0], shingles[3])
    block_ids, holders, _, hashes = shingles[:, hot_indices >= 0]
    numbers = [
        block_ids,
        holders,
        hot[1, hot_indices[hot_indices >= 0]],
        np.ones_like(block_ids),
    ]
    yield _pack_by_block(buckets, "atoms", Entries(numbers, [hashes]))
    non_hot = shingles.compress(hot_indices < 0, axis=1)
    yield buckets.pack("shingles", non_hot[3], Entries(non_hot[:3], non_hot[3:]))


def _pack_for_block(
    buckets: Buckets, kind: str, name: int, numbers: list[np.ndarray]
) -> pa.RecordBatch:
    return _pack_by_block(
        buckets, kind, Entries([np.full(len(numbers[0]), name), *numbers])
    )


def _pack_by_block(buckets: Buckets, kind: str, entries: Entries) -> pa.RecordBatch:
    """Pack entries for the shuffle, keyed by the block id in their first numeric column."""
    return buckets.pack(kind, mix64(entries.numbers[0]), entries)


def _emit_atoms(buckets: Buckets, arrived: Mapping[str, Entries]) -> Batches:
    for kind, entries in arrived.items():
        if kind == "shingles":
            kind = "atoms"
            entries = _aggregate_holder_atoms(entries)
        yield _pack_by_block(buckets, kind, entries)


def _aggregate_holder_atoms(shingles: Entries) -> Entries:
    """Count this bucket's shared shingles for each (holder, atom) pair."""
    (block_ids, holders, counts), (hashes,) = shingles
    order = np.argsort(hashes)
    _, lengths = find_runs(hashes[order])
    order = order[np.repeat(lengths > 1, lengths) | (counts[order] > 1)]
    starts, lengths = find_runs(hashes[order])
    holder_ids = block_ids[order] + holders[order]
    frequencies = np.repeat(np.add.reduceat(counts[order], starts), lengths)
    signatures = np.repeat(np.add.reduceat(mix64(holder_ids), starts), lengths)

    atom_order = np.lexsort((signatures, holder_ids))
    starts, weights = find_runs(holder_ids[atom_order], signatures[atom_order])
    indices = atom_order[starts]
    columns = [
        block_ids[order[indices]],
        holders[order[indices]],
        frequencies[indices],
        weights,
    ]
    return Entries(columns, [signatures[indices]])


def _sum_atom_weights(
    owners: np.ndarray, atoms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (frequency, signature, weight) atoms and sum the weights by owner and atom."""
    order = np.lexsort((atoms[1], atoms[0], owners))
    owners, atoms = owners[order], atoms[:, order]
    starts, _ = find_runs(owners, atoms[0], atoms[1])
    return owners[starts], np.vstack(
        [atoms[:2, starts], np.add.reduceat(atoms[2], starts)]
    )


def _expand_atoms_to_documents(
    nodes: np.ndarray, arrived: Mapping[str, Entries]
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each holder's atoms to its member documents. A document holder maps to itself."""
    if "atoms" not in arrived:
        return nodes[:0], np.zeros((3, 0), np.int64)
    (block_ids, local_ids, frequencies, weights), (signatures,) = arrived["atoms"]
    owners, atoms = _sum_atom_weights(
        block_ids + local_ids, np.stack([frequencies, signatures, weights])
    )
    holders = members = nodes
    if "members" in arrived:
        block_ids, group_ids, rows = arrived["members"].numbers
        holders = np.append(nodes, block_ids + group_ids)
        members = np.append(nodes, block_ids + rows)
    starts = np.searchsorted(owners, holders)
    lengths = np.searchsorted(owners, holders, "right") - starts
    return _sum_atom_weights(
        np.repeat(members, lengths), atoms[:, concat_ranges(starts, lengths)]
    )


def _assemble_sets(percent: int, arrived: Mapping[str, Entries]) -> Batches:
    documents = np.stack(arrived["documents"].numbers)
    block_ids, rows, sizes, ids, id_is_null, text_hashes = documents[
        :, np.lexsort(documents[1::-1])
    ]
    nodes = block_ids + rows
    owners, atoms = _expand_atoms_to_documents(nodes, arrived)
    offsets = np.append(np.searchsorted(owners, nodes), len(owners))
    shared_counts = segment_sums(atoms[2], offsets)

    dedup_keys, packed_atoms, prefixes = ([None] * len(nodes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (100 * shared_counts >= percent * sizes)):
        _, signatures, weights = doc_atoms = atoms[:, offsets[row] : offsets[row + 1]]
        suffix_weights = np.cumsum(weights[::-1])[::-1]
        prefixes[row] = signatures[100 * suffix_weights >= percent * sizes[row]]
        packed_atoms[row] = pack_atoms(doc_atoms)
        dedup_keys[row] = xxhash.xxh3_128_digest(
            packed_atoms[row], seed=int(sizes[row])
        )
    doc_ids = pa.array(ids, mask=id_is_null.astype(bool))
    columns = [
        nodes,
        doc_ids,
        text_hashes,
        sizes,
        shared_counts,
        dedup_keys,
        packed_atoms,
        prefixes,
    ]
    yield pa.record_batch(columns, schema=_SETS_SCHEMA)
