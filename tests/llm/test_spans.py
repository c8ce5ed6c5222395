import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from peerwatch.llm.spans import BLOCK_BYTES, Spans, block_slices, rolling_hashes
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\r\x00é😀", max_size=90), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_and_hashes_match_regex_tokenization(texts):
    words = Spans.of_texts(pa.array(["skipped", *texts], pa.string())[1:]).words()
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    variants += ["a" * length for length in range(1, 99)]
    assert len(set(Spans.of_texts(pa.array(variants)).words().hashes())) == len(
        variants
    )


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 30)
    actual = rolling_hashes(values, np.arange(26), 5, base=31).view(np.uint64).tolist()
    windows = [values[start : start + 5].tolist() for start in range(26)]
    assert actual == [
        sum(v * 31**i for i, v in enumerate(window)) % 2**64 for window in windows
    ]


def test_blocks_respect_size_limit_without_splitting_oversized_text():
    half_block = "x" * (BLOCK_BYTES // 2)
    blocks = block_slices(
        pa.array([half_block, None, half_block, "y", half_block * 3, "z"])
    )
    assert [(block.start, block.stop) for block in blocks] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
