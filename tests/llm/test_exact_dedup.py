import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerwatch.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from peerwatch.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
)

# Values at either end of the range force collisions in the first and last slots.
FINGERPRINT_STRATEGY = (
    st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)
)


def _build_filter(values):
    return CountingQuotientFilter.of(np.array(values, np.uint64))


def _get_entry_counts(quotient_filter):
    return list(zip(*(column.tolist() for column in quotient_filter.entries())))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(FINGERPRINT_STRATEGY, max_size=60), min_size=1, max_size=4))
def test_filter_merge_and_split_preserve_counts(batches):
    filters = [
        CountingQuotientFilter.from_bytes(_build_filter(batch).to_bytes())
        for batch in batches
    ]
    merged = CountingQuotientFilter.merged(filters)
    expected = sorted(Counter(value for batch in batches for value in batch).items())
    assert _get_entry_counts(merged) == expected
    shard_entries = [
        (prefix << 61 | suffix >> 3, n)
        for prefix, shard in merged.split(3)
        for suffix, n in _get_entry_counts(shard)
    ]
    assert shard_entries == expected


def test_merged_counts_do_not_overflow():
    assert _get_entry_counts(
        CountingQuotientFilter.merged([_build_filter([7] * 200)] * 400)
    ) == [(7, 80_000)]


def _rows():
    rng = random.Random(1)
    texts = [generate_prose(rng, 20) for _ in range(150)]
    near_duplicates = [texts[0] + " ", texts[0].lower(), "é", "e\u0301"]
    duplicates = rng.choices(texts, k=60) + texts[:1] * 120
    return assign_random_ids(texts + duplicates + near_duplicates + EDGE_CASE_TEXTS * 2)


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


def test_exact_duplicates_match_brute_force(spark, either_scale):
    marked = mark_exact_duplicates(documents(spark, _rows())).drop("text")
    assert sorted(marked.collect()) == _expected(_rows())


def test_fingerprint_collisions_are_resolved_by_byte_comparison(spark):
    weak_hash = F.xxhash64(F.coalesce(F.length("text"), F.lit(0)) % 3)
    marked = mark_exact_duplicates(documents(spark, _rows()), weak_hash).drop("text")
    assert sorted(marked.collect()) == _expected(_rows())


def test_keeps_one_row_per_duplicate_group_and_ranks_null_ids_last(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    marked = mark_exact_duplicates(documents(spark, rows)).collect()
    assert len(marked) == 6
    kept_rows = [
        (row.text, row.doc_id, row.keep_id, row.group_size)
        for row in marked
        if row.kept
    ]
    assert sorted(kept_rows) == [
        ("a", 1, 1, 3),
        ("b", None, None, 2),
        ("c", 1, 1, 1),
    ]


def test_conflicting_columns_are_overwritten_by_mark_and_preserved_by_drop(spark):
    rows = [(1, "a"), (2, "a"), (3, None)]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "keep_id")
    marked = mark_exact_duplicates(docs).select("doc_id", "kept", "key")
    assert sorted(marked.collect()) == [
        (1, False, "mine"),
        (2, True, "mine"),
        (3, True, "mine"),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert sorted(deduplicated.collect()) == sorted(docs.where("doc_id > 1").collect())


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
