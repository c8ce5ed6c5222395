"""Counts that describe the surface of each text in a block, computed when first asked for."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from peerwatch.llm.arrays import distinct, find_duplicate_indices, find_runs, mix64
from peerwatch.llm.spans import SPACE_BYTES, Spans, rolling_hashes

# Characters that are typical of markup and spam rather than of prose.
SYMBOLS = b"#*$%&|<>"
BULLETS = b"-*+"
SENTENCE_ENDS = b".?!\"'"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

# In UTF-8, every character beyond ASCII has one leading byte and up to three continuing ones.
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTERS = string.ascii_letters.encode() + _UTF8_LEAD_BYTES


def _is_one_of(characters: bytes, data: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))[data]


def _measure(compute: Callable) -> property:
    """A property whose value is kept, and which `TextMeasures.narrowed` can cut down."""

    def value(measures: "TextMeasures") -> np.ndarray | Spans:
        if compute.__name__ not in measures.known:
            measures.known[compute.__name__] = compute(measures)
        return measures.known[compute.__name__]

    return property(value, doc=compute.__doc__)


class TextMeasures:
    """Each `n_...` or `..._chars` property is an array with one count per text; null is empty."""

    def __init__(self, texts: pa.Array, known: dict | None = None):
        self.texts = texts
        self.known = known or {}

    def narrowed(self, chosen: np.ndarray) -> "TextMeasures":
        """The measures of the texts that a boolean mask chooses, keeping what is known of them."""
        known = {name: values[chosen] for name, values in self.known.items()}
        return TextMeasures(self.texts.filter(chosen), known)

    def count_of(self, characters: bytes) -> np.ndarray:
        """How many bytes of each text are among the given ones."""
        return self.byte_counts[:, list(characters)].sum(axis=1)

    @_measure
    def words(self) -> Spans:
        return Spans.of_texts(self.texts).words()

    @_measure
    def lines(self) -> Spans:
        """The lines that have a word."""
        lines = Spans.of_texts(self.texts).lines()
        return lines.where(np.logical_or.reduceat(lines.word_bytes(), lines.starts))

    @_measure
    def byte_counts(self) -> np.ndarray:
        whole = Spans.of_texts(self.texts)
        counts = np.zeros((len(self.texts), 256), np.int32)
        for row, (start, end) in enumerate(
            zip(whole.starts.tolist(), whole.ends.tolist())
        ):
            counts[row] = np.bincount(whole.data[start:end], minlength=256)
        return counts

    @_measure
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @_measure
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        return self.byte_counts.sum(axis=1) - self.count_of(
            SPACE_BYTES + _UTF8_CONTINUATION_BYTES
        )

    @_measure
    def n_symbols(self) -> np.ndarray:
        return self.count_of(SYMBOLS)

    @_measure
    def n_letters(self) -> np.ndarray:
        """ASCII letters, and all characters beyond ASCII."""
        return self.count_of(_LETTERS)

    @_measure
    def n_capitals(self) -> np.ndarray:
        return self.count_of(string.ascii_uppercase.encode())

    @_measure
    def n_digits(self) -> np.ndarray:
        return self.count_of(string.digits.encode())

    @_measure
    def n_short_words(self) -> np.ndarray:
        """Short words that start with a letter, which in most languages are function words."""
        words = self.words
        lettered = _is_one_of(_LETTERS, words.data[words.starts])
        return words.per_text(lettered & (words.lengths <= SHORT_WORD_BYTES))

    @_measure
    def n_lettered_words(self) -> np.ndarray:
        """Words with at least one letter."""
        words = self.words
        edges = np.stack([words.starts, words.ends], axis=1).ravel()
        return words.per_text(
            np.logical_or.reduceat(_is_one_of(_LETTERS, words.data), edges)[::2]
        )

    @_measure
    def word_variety(self) -> np.ndarray:
        """Two columns: the number of distinct words, and the count of the most frequent one."""
        # The text's number takes the top bits, so sorting keeps each text's words in their place.
        hash_bits = 63 - len(self.texts).bit_length()
        keys = (
            self.words.owners << hash_bits | self.words.hashes() & (1 << hash_bits) - 1
        )
        starts, lengths = find_runs(np.sort(keys))
        owners = self.words.owners[starts]
        top = np.zeros(len(self.texts), np.int64)
        np.maximum.at(top, owners, lengths)
        return np.stack([np.bincount(owners, minlength=len(top)), top], axis=1)

    @_measure
    def n_distinct_words(self) -> np.ndarray:
        return self.word_variety[:, 0]

    @_measure
    def n_top_word(self) -> np.ndarray:
        return self.word_variety[:, 1]

    @_measure
    def n_repeat_words(self) -> np.ndarray:
        """Words in three-word windows that the text has twice or more, the first time included."""
        firsts, owners = self.words.windows(REPEAT_WINDOW)
        windows = rolling_hashes(self.words.hashes(), firsts, REPEAT_WINDOW) ^ mix64(
            owners
        )
        covered = np.zeros(len(self.words.starts), bool)
        covered[
            firsts[find_duplicate_indices(windows)][:, None] + np.arange(REPEAT_WINDOW)
        ] = True
        return self.words.per_text(covered)

    @_measure
    def n_lines(self) -> np.ndarray:
        return self.lines.counts

    @_measure
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        owners = self.lines.owners
        examples, _ = distinct(self.lines.hashes() ^ mix64(owners))
        return self.n_lines - np.bincount(owners[examples], minlength=len(self.texts))

    @_measure
    def n_bullet_lines(self) -> np.ndarray:
        return self.lines.per_text(
            _is_one_of(BULLETS, self.lines.data[self.lines.starts])
        )

    @_measure
    def n_finished_lines(self) -> np.ndarray:
        """Lines that end as a sentence does."""
        return self.lines.per_text(
            _is_one_of(SENTENCE_ENDS, self.lines.data[self.lines.ends - 1])
        )
