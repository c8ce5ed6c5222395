"""Vectorised splitting and hashing of words and lines, stored as byte ranges in a shared buffer."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from peerwatch.llm.arrays import lengths_to_offsets, concat_ranges, mix64, segment_sums

# Limits on how much text a task processes at once. An oversized text gets its own block.
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 8192

# ASCII whitespace that delimits words, as the body of a regex character class and as bytes.
SPACE_CLASS = r"\x20\x09-\x0D"
SPACE_BYTES = b" \t\n\v\f\r"

# Two arbitrary odd bases for polynomial hashes modulo 2**64.
HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B3)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_VECTORISED_BYTES = 64


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a text column into consecutive blocks of bounded size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + BLOCK_BYTES, "right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + BLOCK_ROWS)
        yield slice(start, stop)
        start = stop


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks bounded by the size of their `text` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"]):
            yield batch[row_slice]


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `data`, grouped by text. Text `i` has spans `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Spans":
        """Build one span per text, each followed by a newline in the buffer. Nulls become empty."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        # The padding lets `leading_bytes` read eight bytes at any position.
        data = np.full(byte_offsets[-1] + 8, ord(" "), np.uint8)
        data[:-8] = np.frombuffer(terminated.buffers()[2], np.uint8, byte_offsets[-1])
        return cls(
            data, byte_offsets[:-1], byte_offsets[1:] - 1, np.arange(len(byte_offsets))
        )

    def word_bytes(self) -> np.ndarray:
        """Return a boolean mask of the non-whitespace bytes in the buffer."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def words(self) -> "Spans":
        """Split full-text spans into word spans."""
        boundaries = np.flatnonzero(np.diff(self.word_bytes(), prepend=False))
        return self.parts(boundaries[0::2], boundaries[1::2])

    def lines(self) -> "Spans":
        """Split full-text spans into line spans, excluding the newlines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.parts(np.append(0, ends + 1)[:-1], ends)

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Build spans from sorted byte ranges, grouped by the full-text span containing each."""
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Spans(self.data, starts, ends, offsets)

    def where(self, span_mask: np.ndarray) -> "Spans":
        """Filter spans by a boolean mask, preserving text indices."""
        offsets = lengths_to_offsets(span_mask)[self.offsets]
        return Spans(self.data, self.starts[span_mask], self.ends[span_mask], offsets)

    def __getitem__(self, text_mask: np.ndarray) -> "Spans":
        """Return all spans of the texts selected by a boolean mask."""
        span_mask = np.repeat(text_mask, self.counts)
        offsets = lengths_to_offsets(self.counts[text_mask])
        return Spans(self.data, self.starts[span_mask], self.ends[span_mask], offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values by text."""
        return segment_sums(values, self.offsets)

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian integer."""
        int64_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        return int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's full contents."""
        lengths = self.lengths
        hashes = mix64(mix64(lengths) ^ self.leading_bytes(self.starts, lengths))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            next_bytes = self.leading_bytes(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[lengths[pending] > offset + 8]
        hashes.view(np.uint64)[pending] = [
            xxhash.xxh3_64_intdigest(self.data[start:end])
            for start, end in zip(
                self.starts[pending].tolist(), self.ends[pending].tolist()
            )
        ]
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first span index and text index of each `width`-span window within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window `hashes[start : start + width]`.

    The window's values are the coefficients of a polynomial evaluated at `base`, modulo 2**64.
    Each hash is a difference of two prefix sums, rescaled to the window's start, so its cost is
    independent of the width.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), factor, np.uint64)).view(np.int64)

    prefix_sums = lengths_to_offsets(hashes * compute_powers(base))
    inverse_powers = compute_powers(pow(base, -1, 2**64))
    return (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
