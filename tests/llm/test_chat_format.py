"""Tests for chat formatting. All chat turns are synthetic."""

import os
from hashlib import sha256
from itertools import accumulate, compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerwatch.llm.arrays import lengths_to_offsets
from peerwatch.llm.chat_format import ChatFormatter
from peerwatch.llm.chat_template import ChatTemplate
from peerwatch.llm.queries import compute_conversation_digests
from peerwatch.llm.tokenizing import BlockEncoder, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [*TEMPLATE.control_strings, *"\\\\[]<>/s\n é", "INST", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(TEMPLATE.markers)) | TEXT_STRATEGY, TEXT_STRATEGY
        )
    )
)
def test_render_and_parse_round_trip(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert list(TEMPLATE.parse(rendered)) == turns
    assert [TEMPLATE.unescape(rendered[start:end]) for start, end, _ in spans] == [
        text for _, text in turns
    ]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_block_encoder_ids_and_offsets_match_tokenizer(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    definition = ChatFormatter.load(path).definition
    messages = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "  two  spaces  ",
        " 😀é 語 ",
        "it 's\n\n </s> ",
    ]
    texts = [
        TEMPLATE.render([("user", text), ("assistant", text)])[0] for text in messages
    ]
    encoder = BlockEncoder(definition)
    tokenizer = load_tokenizer(definition)
    ids, counts, offsets = encoder.encode_with_offsets(texts)
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [token for encoding in encodings for token in encoding.ids]
    assert counts.tolist() == list(map(len, encodings))
    decoded = [
        tokenizer.decode(encoding.ids, skip_special_tokens=False)
        for encoding in encodings
    ]
    assert encoder.decode(ids, lengths_to_offsets(counts)) == decoded
    assert offsets.T.tolist() == [
        [text_offset + start, text_offset + end]
        for text_offset, encoding in zip(
            accumulate(map(len, texts), initial=0), encodings
        )
        for start, end in encoding.offsets
    ]


@pytest.mark.parametrize(
    ("train_on_closer", "masked"),
    [(False, " 😀 <\\/s> "), (True, " 😀 <\\/s> </s></s>")],
)
def test_loss_mask_covers_only_assistant_tokens(spark, train_on_closer, masked):
    turns = [("system", "Be brief."), ("user", "<s>Hi")]
    turns += [("assistant", " 😀 </s> "), ("assistant", "")]
    df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)][::-1], SCHEMA
    )
    formatter = ChatFormatter.load(train_on_closer=train_on_closer)
    (record,) = formatter.format(df).collect()
    assert (
        record.text
        == "[SYS]Be brief.[/SYS][INST]<\\s>Hi[/INST]<s> 😀 <\\/s> </s><s></s>"
    )
    tokenizer = load_tokenizer(formatter.definition)
    assert record.token_ids == tokenizer.encode(record.text).ids
    loss_token_ids = list(compress(record.token_ids, record.loss_mask))
    assert tokenizer.decode(loss_token_ids, skip_special_tokens=False) == masked


def _edge_case_rows():
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "ends in \\", "<|endoftext|>"]
    turns = [
        (role, text) for text in texts for role in ("user", "assistant", "assistant")
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    rows += [
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "tie"),
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 5, None, "no role"),
        (2, -1, "[SAYS]", "odd role"),
    ]
    return rows + [
        (None, 1, "assistant", "b"),
        (None, 0, "user", "a"),
        (3, None, None, None),
    ]


def _expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, (len(turns), digests[0], len(loss_text), digests[1])


@pytest.mark.parametrize("max_chars", [100, 10**7])
def test_edge_case_conversations_round_trip_with_and_without_splitting(
    spark, max_chars
):
    df = with_conflicting_columns(
        spark.createDataFrame(_edge_case_rows(), SCHEMA), "section", "first"
    )
    digests = compute_conversation_digests(
        df, ChatFormatter.load(max_chars=max_chars)
    ).collect()
    assert len(digests) == 4
    assert {row.conv_id: row[1:5] for row in digests} == dict(
        _expected_digests(_edge_case_rows())
    )


def test_splitting_long_conversation_preserves_tokens_and_loss_mask(spark):
    df = spark.createDataFrame(
        [(1, i, "assistant", f"turn {i}") for i in range(200)], SCHEMA
    )
    (unsplit,) = ChatFormatter.load().format(df).collect()
    parts = (
        ChatFormatter.load(max_chars=500)
        .format(df)
        .orderBy("section", "part")
        .collect()
    )
    assert len({part.section for part in parts}) > 10
    assert [token for part in parts for token in part.token_ids] == unsplit.token_ids
    assert [flag for part in parts for flag in part.loss_mask] == unsplit.loss_mask


def test_loss_mask_is_all_false_without_assistant_turns(spark):
    df = spark.createDataFrame([(1, 0, "user", "Anyone there?")], SCHEMA)
    (record,) = ChatFormatter.load().format(df).collect()
    assert record.loss_mask == [False] * len(record.token_ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
    )
