import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from peerwatch.llm.quality_rules import PROSE_RULES, Cascade, Rule, optimize_rule_order
from peerwatch.llm.text_measures import TextMeasures
from tests.llm.corpus import (
    JUNK_KINDS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_junk,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

FRAGMENTS = ["a ", "b ", "a b ", "\n", "a\n", "\r", " ", "é", "#", "- ", "7", "Q", "😀"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def _compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_lettered_words": sum(
            bool(re.search(r"[A-Za-z]|[^\x00-\x7f]", word)) for word in words
        ),
        "n_bullet_lines": sum(line[0] in "-*+" for line in lines),
    }


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_metrics_match_brute_force(texts):
    metrics = TextMeasures(pa.array(texts, pa.string()))
    for i, expected in enumerate(map(_compute_reference_metrics, texts)):
        assert {name: getattr(metrics, name)[i] for name in expected} == expected


def _generate_clean_and_junk_texts():
    rng = random.Random(6)
    clean = [
        generate_prose(rng, rng.randint(50, 900), language)
        for language in list(SYLLABLES) * 20
    ]
    return clean, [
        generate_junk(rng, kind) for kind in JUNK_KINDS * 6
    ] + EDGE_CASE_TEXTS + [generate_prose(rng, 49)]


def test_filter_result_is_independent_of_rule_order():
    clean, junk = _generate_clean_and_junk_texts()
    for seed in range(10):
        rules = random.Random(seed).sample(PROSE_RULES, len(PROSE_RULES))
        keep_mask = Cascade(rules, reported=()).judge(pa.array(junk + clean))["kept"]
        assert keep_mask.tolist() == [False] * len(junk) + [True] * len(clean)


def test_later_rules_skip_rejected_texts():
    evaluated_texts = []

    def second_predicate(text):
        evaluated_texts.extend(text.texts.to_pylist())
        return text.n_words > 2

    rules = [
        Rule("first", lambda text: text.n_words < 2),
        Rule("second", second_predicate),
    ]
    results = Cascade(rules).judge(pa.array(["a", "a b", None, "a b c"]))
    assert evaluated_texts == ["a b", "a b c"]
    assert results["rejected_by"].tolist() == ["first", None, "first", "second"]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    # Rule 1 ranks second in isolation, but rule 0 already rejects the same texts.
    outcomes = {
        (True, True, False, False): 30,
        (False, False, True, False): 50,
        (False,) * 4: 20,
    }
    assert optimize_rule_order([1, 2, 10, 0.5], outcomes) == [0, 2, 3, 1]


def test_sample_based_ordering_puts_cheap_selective_rule_first(spark):
    def slow_predicate(text):
        sum(range(2_000_000))
        return text.n_words < 50

    rules = [
        Rule("useless", lambda text: text.n_words < 0),
        Rule("costly", slow_predicate),
        PROSE_RULES[0],
    ]
    docs = documents(
        spark, assign_random_ids(sum(_generate_clean_and_junk_texts(), []))
    )
    assert Cascade(rules).ordered_for(docs).rules[0].name == "too_short"


def test_reports_metrics_for_edge_case_rows_and_keeps_only_clean_prose(spark):
    clean, junk = _generate_clean_and_junk_texts()
    rows = [*assign_random_ids(clean + junk), (None, clean[0]), (None, clean[0])]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    results = (
        Cascade(reported=list(_compute_reference_metrics("")))
        .ordered_for(docs)
        .apply(docs)
        .collect()
    )
    assert len(results) == len(rows)
    for row in results:
        assert _compute_reference_metrics(row.text).items() <= row.asDict().items()
        assert row.kept == (row.text in clean) == (row.rejected_by is None)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert Cascade().ordered_for(docs).apply(docs).collect() == []
