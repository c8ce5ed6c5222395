import random
from collections import Counter

from peerwatch.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def _brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results[doc_id] = (len(words), sorted(removed), remaining_words)
    return results


def test_removals_match_brute_force(spark, either_scale):
    rng = random.Random(2)
    passages = [generate_prose(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        "\n".join(
            rng.choice([generate_prose(rng, rng.randint(1, 40)), *passages])
            for _ in range(4)
        )
        for _ in range(120)
    ]
    long_text = generate_prose(rng, 20_000)
    rows = assign_random_ids(
        [
            *texts,
            *texts[:5],
            long_text,
            perturb_text(rng, long_text, 300),
            *EDGE_CASE_TEXTS,
        ]
    )
    actual = {}
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        removed = [i for start, end in row.removed for i in range(start, end)]
        assert row.n_removed == len(removed)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )
        actual[row.doc_id] = (row.n_words, removed, split_words(row.text))
    assert actual == _brute_force_substring_dedup(rows, 20)


def test_preserves_original_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, " é\n\na  b\tc y\nz a b c"),
        (3, None),
        (4, "A b c"),
        (5, "a b c"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " é\n\ny\nz ",
        3: None,
        4: "A b c",
        5: "",
    }


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "x a b"), (2, "b c y z"), (None, "y z w")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "removed", "n_words", "variant"
    )
    deduped_df = remove_repeated_passages(docs_df, window=2).select(
        "text", "doc_id", "n_words", "variant"
    )
    assert sorted(deduped_df.collect()) == [
        ("a b c", 1, 3, "mine"),
        ("a b c", 1, 3, "mine"),
        ("w", None, 3, "mine"),
        ("x ", 2, 3, "mine"),
        ("y z", 2, 4, "mine"),
    ]


def test_duplicate_rows_across_blocks_each_keep_first_occurrence(spark, either_scale):
    rows = [(1, "a b a b c")] * 50 + [(doc_id, "a b") for doc_id in range(2, 50)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows, partitions=1), window=2
    )
    assert Counter(row.text for row in deduped_df.collect()) == {"a b c": 50, "": 48}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
