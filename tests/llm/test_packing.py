import os
import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from peerwatch.llm import tokenizing
from peerwatch.llm.packing import pack_by_powers_of_two, save_buckets
from peerwatch.llm.tokenizing import BlockEncoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85\u00a0\u2003aZ9.'é😀\x00",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return BlockEncoder(read_tokenizer())


def _assert_encodes_like(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    _assert_encodes_like(encoder, tokenizer, texts)


def test_clearing_full_cache_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 0)
    for texts in (["one two"], ["two one two"]):
        _assert_encodes_like(encoder, tokenizer, texts)


def test_cache_collisions_do_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 7)
    small_cache_encoder = BlockEncoder(read_tokenizer())
    rng = random.Random(16)
    for _ in range(20):
        _assert_encodes_like(small_cache_encoder, tokenizer, [generate_prose(rng, 40)])


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    _assert_encodes_like(
        BlockEncoder(definition), Tokenizer.from_str(definition), EDGE_CASE_TEXTS[:11]
    )


def test_sequences_follow_binary_decomposition_and_preserve_tokens(
    spark, tokenizer, either_scale
):
    rng = random.Random(4)
    texts = [generate_prose(rng, rng.randint(1, 400), "bb") for _ in range(60)] + [
        generate_prose(rng, 9000)
    ]
    rows = assign_random_ids(
        [
            *texts,
            *(" a" * count for count in (2046, 2047, 2048, 4100)),
            *EDGE_CASE_TEXTS,
        ]
    )
    sequences = pack_by_powers_of_two(documents(spark, rows), end_id=1).collect()

    by_id = sorted((seq.sequence_id, seq.length) for seq in sequences)
    assert len(dict(by_id)) == len(sequences)
    assert by_id == sorted(by_id, key=lambda seq: seq[1])
    sequences.sort(key=lambda seq: (seq.doc_id, seq.start))
    by_document = {
        key: list(group) for key, group in groupby(sequences, lambda seq: seq.doc_id)
    }
    for doc_id, text in rows:
        doc_seqs, ids = by_document[doc_id], [*tokenizer.encode(text or "").ids, 1]
        remainder_lengths = [2**bit for bit in reversed(range(11)) if len(ids) & 2**bit]
        lengths = [2048] * (len(ids) // 2048) + remainder_lengths
        assert [(seq.start, seq.length, seq.doc_tokens) for seq in doc_seqs] == [
            (start, length, len(ids))
            for start, length in zip(accumulate([0, *lengths]), lengths)
        ]
        assert (
            np.frombuffer(b"".join(seq.token_ids for seq in doc_seqs), "<u4").tolist()
            == ids
        )


def test_duplicate_rows_and_null_ids_are_packed_and_partitioned_by_length(
    spark, tmp_path
):
    rows = [(1, "a b"), (1, "a b"), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "length", "start", "token_ids"
    )
    save_buckets(pack_by_powers_of_two(docs, end_id=1), str(tmp_path / "buckets"))
    row_counts = {
        n: spark.read.parquet(f"{tmp_path}/buckets/length={n}").count() for n in (1, 2)
    }
    assert row_counts == {1: 3, 2: 2}


def test_empty_input_returns_no_rows_and_invalid_max_length_raises(spark):
    assert pack_by_powers_of_two(documents(spark, []), end_id=1).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_by_powers_of_two(documents(spark, []), end_id=1, max_length=1000)
