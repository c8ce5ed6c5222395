"""A path-compressed trie of weighted sets for batched similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from os.path import commonprefix

import numpy as np

from peerwatch.llm.arrays import lookup_sorted

# An atom is packed as big-endian (frequency, signature, weight), so bytes sort in atom order.
_ATOM_DTYPE = np.dtype("S24")
_MAX_TABLE_CELLS = 1 << 22
_MAX_PROBES = 2048


def pack_atoms(atoms: np.ndarray) -> bytes:
    """Serialize atoms from an array with three rows: frequency, signature and weight."""
    return atoms.T.astype(">i8").tobytes()


def _unpack_atoms(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, _ATOM_DTYPE)


@dataclass
class _Node:
    """A trie node. `label` holds the atoms on its incoming edge, `ending` the sets that end here.

    Two bounds over the sets in its subtree are used for pruning: `least_size` is the minimum set
    size, and `most_left` is the maximum weight remaining after the label.
    """

    label: np.ndarray
    least_size: int
    most_left: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A trie of sets, stored as paths of atoms in one global order, rarest first.

    Common prefixes are stored once. Each set is given as its packed atoms and its size, which may
    exceed the total weight of those atoms.
    """

    def __init__(self, packed_sets: Sequence[bytes], sizes: np.ndarray):
        self._atoms = np.unique(_unpack_atoms(b"".join(packed_sets)))
        self._weights = self._atoms.view(">i8")[2::3].astype(np.int64)
        self._sizes = sizes
        paths = [
            np.sort(lookup_sorted(self._atoms, _unpack_atoms(packed)))
            for packed in packed_sets
        ]
        self._roots = self._grow([path.tolist() for path in paths])

    @property
    def probes_at_once(self) -> int:
        """The maximum probe batch size that keeps memory use bounded."""
        return min(_MAX_PROBES, _MAX_TABLE_CELLS // len(self._atoms) + 1)

    def similar(
        self, packed_probes: Sequence[bytes], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, indices of probes with Jaccard similarity of at least `percent`).

        All probes traverse the trie together. A probe's overlap with the current path is computed
        once per edge and reused for every set below it. The final overlap is bounded by the current
        overlap plus the smaller of the probe's remaining weight and the subtree's maximum remaining
        weight. A probe is pruned when that bound is too low even for the subtree's smallest set.
        """

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (size_sum - overlap)

        weights = self._weights_held(packed_probes)
        suffix_weights = weights.sum(axis=0, dtype=np.int32) - weights.cumsum(
            axis=0, dtype=np.int32
        )
        all_probes = np.arange(len(sizes))
        stack = [
            (root, all_probes, np.zeros(len(sizes), np.int64)) for root in self._roots
        ]
        while stack:
            node, probes, overlap = stack.pop()
            overlap = overlap + weights[node.label[:, None], probes].sum(axis=0)
            upper_bound = overlap + np.minimum(
                suffix_weights[node.label[-1], probes], node.most_left
            )
            is_candidate = meets_threshold(upper_bound, sizes[probes] + node.least_size)
            if not is_candidate.any():
                continue
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            for set_id in node.ending:
                yield set_id, probes[
                    meets_threshold(overlap, sizes[probes] + self._sizes[set_id])
                ]
            stack += [(child, probes, overlap) for child in node.children]

    def _weights_held(self, packed_probes: Sequence[bytes]) -> np.ndarray:
        """Build an atom-by-probe weight matrix, with 0 where the probe lacks the tree's atom."""
        ranks = lookup_sorted(self._atoms, _unpack_atoms(b"".join(packed_probes)))
        lengths = [len(packed) // _ATOM_DTYPE.itemsize for packed in packed_probes]
        probes = np.repeat(np.arange(len(lengths)), lengths)
        in_tree = ranks >= 0
        weights = np.zeros((len(self._atoms), len(lengths)), np.int32)
        weights[ranks[in_tree], probes[in_tree]] = self._weights[ranks[in_tree]]
        return weights

    def _grow(self, paths: list[list[int]]) -> list[_Node]:
        """Build the trie top-down. Uses an explicit stack because the trie may be very deep."""
        total_weights = np.array([self._weights[path].sum() for path in paths])
        roots: list[_Node] = []
        stack = [(roots, sorted(range(len(paths)), key=paths.__getitem__), 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, branch in groupby(
                set_ids, lambda set_id, pos=depth: paths[set_id][pos]
            ):
                subtree_ids = list(branch)
                prefix = commonprefix([paths[subtree_ids[0]], paths[subtree_ids[-1]]])
                node = _Node(
                    label=np.array(prefix[depth:]),
                    least_size=self._sizes[subtree_ids].min(),
                    most_left=total_weights[subtree_ids].max()
                    - self._weights[prefix].sum(),
                    ending=[
                        set_id
                        for set_id in subtree_ids
                        if len(paths[set_id]) == len(prefix)
                    ],
                )
                siblings.append(node)
                stack.append(
                    (node.children, subtree_ids[len(node.ending) :], len(prefix))
                )
        return roots
