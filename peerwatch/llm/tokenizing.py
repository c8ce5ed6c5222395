"""Encode blocks of texts as token ids using a `tokenizers` vocabulary file."""

import os
import re
from functools import cached_property, lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from peerwatch.llm.arrays import distinct, lengths_to_offsets, concat_ranges
from peerwatch.llm.spans import Spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Encoder cache sizes: slots in the chunk hash table, and token ids in the pool (cleared when full).
REMEMBERED_CHUNKS = 1 << 21
MAX_REMEMBERED_IDS = 1 << 23

_SLOT = np.dtype([("hash", np.int64), ("start", np.int32), ("length", np.int32)])
_CHUNKS_PER_CALL = 512


def read_tokenizer(path: str | None = None) -> str:
    """The definition in `path`, by default `byte_bpe_50k.json` in the folder `$TOKENIZER_DIR`.

    It is read where the job is submitted and sent to the tasks, which need no copy of the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, limited by default to the task's one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class BlockEncoder:
    """Caching encoder equivalent to tokenizing each full text without adding special tokens.

    Byte-level BPE always starts a new token at a space adjacent to a visible character. Texts are
    split into chunks at those spaces, and each distinct chunk is encoded once and cached, which
    saves most of the work. Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._works_in_chunks = _starts_tokens_at_spaces(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text token counts, treating nulls as empty."""
        if not self._works_in_chunks:
            encoded = [
                self._ids(text, False) for text in texts.fill_null("").to_pylist()
            ]
            return np.fromiter(chain(*encoded), np.uint32), np.array(
                list(map(len, encoded))
            )
        if len(self._pool) > MAX_REMEMBERED_IDS:
            self._forget()
        chunks = _split_at_spaces(Spans.of_texts(texts))
        starts, lengths = self._in_pool(chunks)
        return self._pool[concat_ranges(starts, lengths)].astype(
            np.uint32
        ), chunks.per_text(lengths)

    def encode_with_offsets(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `encode`, but also return the start and end offsets of each token.

        Offsets are code point positions in the concatenated texts. If a character's bytes are
        split across tokens, each of those tokens covers the character.
        """
        if not self._works_in_chunks:
            encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
            ids = np.fromiter(
                chain(*(encoding.ids for encoding in encodings)), np.uint32
            )
            counts = np.array(list(map(len, encodings)))
            local_offsets = np.fromiter(
                chain(*(encoding.offsets for encoding in encodings)), (np.int64, 2)
            ).T
            return (
                ids,
                counts,
                local_offsets
                + np.repeat(lengths_to_offsets(list(map(len, texts)))[:-1], counts),
            )
        ids, counts = self.encode(pa.array(texts))
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        cumulative_chars = lengths_to_offsets((data & 0xC0) != 0x80)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return (
            ids,
            counts,
            np.stack(
                [
                    cumulative_chars[byte_offsets[:-1] + 1] - 1,
                    cumulative_chars[byte_offsets[1:]],
                ]
            ),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the ids between each pair of consecutive offsets, including special tokens."""
        if not (
            self._works_in_chunks
            and isinstance(self._tokenizer.decoder, decoders.ByteLevel)
        ):
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]

    @cached_property
    def _spellings(self) -> pa.Array:
        """The raw bytes of each token, indexed by id.

        Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100 up.
        """
        alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        code_point_to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in alphabet), 256)
        )
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(len(self._token_bytes))
        )
        return pa.array(
            [token.translate(code_point_to_byte).encode("latin-1") for token in tokens]
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return encode([text], is_pretokenized, add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        self._pool = np.zeros(0, self._id_type)
        self._slots = np.zeros(REMEMBERED_CHUNKS, _SLOT)

    def _in_pool(self, chunks: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each chunk's token ids in the pool.

        On a cache miss, the chunk is encoded and evicts any existing entry in its hash slot.
        """
        hashes = chunks.hashes()
        unique_indices, inverse = distinct(hashes)
        slots = hashes[unique_indices] % REMEMBERED_CHUNKS
        entries = self._slots[slots]
        is_miss = entries["hash"] != hashes[unique_indices]
        misses = unique_indices[is_miss]
        offsets = self._add_to_pool(
            chunks.data.tobytes(), chunks.starts[misses], chunks.ends[misses]
        )
        new_entries = np.rec.fromarrays(
            [hashes[misses], offsets[:-1], np.diff(offsets)], _SLOT
        )
        entries[is_miss] = self._slots[slots[is_miss]] = new_entries
        return entries["start"][inverse], entries["length"][inverse]

    def _add_to_pool(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode chunks in batches, append their ids to the pool and return their pool offsets.

        Chunk boundaries are recovered from the byte lengths of the tokens.
        """
        chunks = (
            data[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        batches = iter(lambda: list(islice(chunks, _CHUNKS_PER_CALL)), [])
        encoded = chain.from_iterable(self._ids(batch, True) for batch in batches)
        ids = np.fromiter(encoded, self._id_type)
        pool_start = len(self._pool)
        self._pool = np.append(self._pool, ids)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return pool_start + np.searchsorted(
            byte_offsets, lengths_to_offsets(ends - starts)
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> BlockEncoder:
    """Return one encoder per worker process so its chunk cache is reused across tasks."""
    return BlockEncoder(definition)


def _starts_tokens_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_at_spaces(texts: Spans) -> Spans:
    """Split texts before each space that is adjacent to a visible ASCII character."""
    is_visible = (texts.data > 0x20) & (texts.data < 0x7F)
    is_chunk_start = (texts.data == 0x20) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    )
    is_chunk_start[texts.starts] = True
    starts = np.flatnonzero(is_chunk_start[: texts.ends[-1] + 1])
    chunks = texts.parts(starts, np.roll(starts, -1))
    chunks.ends[chunks.offsets[1:] - 1] = texts.ends
    return chunks
