"""A counting quotient filter over 64-bit fingerprints.

Based on Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from peerwatch.llm.arrays import find_runs

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A sorted multiset of fingerprints, stored losslessly.

    The high bits of a fingerprint (the quotient) select its home slot, and only the remainder is
    stored. Remainders with the same quotient form a sorted run, which starts at the home slot or
    is shifted right by earlier runs. `occupied` flags the quotients that have a run and `run_ends`
    flags the last slot of each run, so the n-th set bit of each bitmap refers to the same run.
    A slot with a count of 0 is empty.
    """

    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "CountingQuotientFilter":
        """Build a filter from unsigned fingerprints, which may contain duplicates."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merged(
        cls, filters: Iterable["CountingQuotientFilter"]
    ) -> "CountingQuotientFilter":
        """Merge filters of any size. Equivalent to building a filter from their combined input."""
        fingerprints, counts = map(
            np.concatenate, zip(*(part.entries() for part in filters))
        )
        # Each filter's entries are already sorted, and a stable sort merges presorted runs.
        order = np.argsort(fingerprints, kind="stable")
        starts, _ = find_runs(fingerprints[order])
        return cls._of_sorted(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        run_indices = np.cumsum(self.run_ends[slots]) - self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[run_indices].astype(np.uint64)
        fingerprints = quotients << (64 - self._quotient_bits) | self.remainders[slots]
        return fingerprints, self.counts[slots].astype(np.int64)

    def split(self, bits: int) -> Iterator[tuple[int, "CountingQuotientFilter"]]:
        """Partition by the top `bits` bits, yielding (prefix, filter) with the prefix shifted out."""
        fingerprints, counts = self.entries()
        prefixes = fingerprints >> (64 - bits)
        for start, length in zip(*find_runs(prefixes)):
            part = slice(start, start + length)
            yield int(prefixes[start]), self._of_sorted(
                fingerprints[part] << bits, counts[part]
            )

    def to_bytes(self) -> bytes:
        header = np.array(
            [self._quotient_bits, len(self.counts), self.counts.itemsize], np.uint32
        )
        bitmaps = np.packbits(np.concatenate([self.occupied, self.run_ends]))
        return b"".join(
            part.tobytes() for part in (header, self.remainders, self.counts, bitmaps)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountingQuotientFilter":
        header = np.frombuffer(data, np.uint32, 3)
        quotient_bits, n_slots, count_bytes = header.tolist()
        offsets = np.cumsum([header.nbytes, 8 * n_slots, count_bytes * n_slots])
        _, remainders, counts, bitmaps = np.split(
            np.frombuffer(data, np.uint8), offsets
        )
        n_home_slots = 1 << quotient_bits
        occupied, run_ends = np.split(
            np.unpackbits(bitmaps, count=n_home_slots + n_slots).view(bool),
            [n_home_slots],
        )
        return cls(
            occupied,
            run_ends,
            remainders.view(np.uint64),
            counts.view(f"u{count_bytes}"),
        )

    @property
    def _quotient_bits(self) -> int:
        return len(self.occupied).bit_length() - 1

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "CountingQuotientFilter":
        quotient_bits = max(1, int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length())
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        positions = np.arange(len(quotients))
        slots = np.maximum.accumulate(quotients - positions) + positions
        n_slots = slots.max(initial=-1) + 1
        result = cls(
            occupied=np.zeros(1 << quotient_bits, bool),
            run_ends=np.zeros(n_slots, bool),
            remainders=np.zeros(n_slots, np.uint64),
            counts=np.zeros(n_slots, np.min_scalar_type(counts.max(initial=0))),
        )
        starts, lengths = find_runs(quotients)
        result.occupied[quotients] = True
        result.run_ends[slots[starts + lengths - 1]] = True
        result.remainders[slots] = fingerprints << quotient_bits >> quotient_bits
        result.counts[slots] = counts
        return result
