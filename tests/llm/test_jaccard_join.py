import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerwatch.llm import jaccard_join, shingle_sets
from peerwatch.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from peerwatch.llm.prefix_tree import PrefixTree, pack_atoms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    lower_ascii,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

# Each set is a subset of atoms 1-9 (weight equals value) plus a count of shingles unique to it.
SETS = st.lists(
    st.tuples(st.sets(st.integers(1, 9), min_size=1), st.integers(0, 5)),
    min_size=1,
    max_size=25,
)


def _pack_sets(sets):
    atoms = [
        pack_atoms(np.array([(2, -atom, atom) for atom in subset]).T)
        for subset, _ in sets
    ]
    return atoms, np.array([sum(subset) + n_unique for subset, n_unique in sets])


@settings(deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([30, 75, 100]))
def test_prefix_tree_search_matches_brute_force(indexed_sets, probes, threshold_pct):
    matches = PrefixTree(*_pack_sets(indexed_sets)).similar(
        *_pack_sets(probes), threshold_pct
    )
    assert sorted(
        (set_id, probe_id) for set_id, hits in matches for probe_id in hits
    ) == [
        (set_id, probe_id)
        for set_id, (left, left_unique) in enumerate(indexed_sets)
        for probe_id, (right, right_unique) in enumerate(probes)
        if 100 * sum(left & right)
        >= threshold_pct * (sum(left | right) + left_unique + right_unique)
    ]


def _brute_force_jaccard_clusters(rows):
    sets = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    neighbors = {
        left_id: [
            right_id
            for right_id, right in sets.items()
            if left
            and right_id != left_id
            and 100 * len(left & right) >= 75 * len(left | right)
        ]
        for left_id, left in sets.items()
    }
    components = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += neighbors[doc_id]
    return sorted((i, len(sets[i]), components[i], len(neighbors[i])) for i in sets)


def _make_numbered_tokens(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize("count_links", [False, True])
def test_groups_and_link_counts_match_brute_force(spark, either_scale, count_links):
    rng = random.Random(3)
    hot_text, template, footer, long_text = (
        generate_prose(rng, length) for length in (120, 80, 40, 5000)
    )
    texts = [perturb_text(rng, hot_text, rng.randint(0, 4)) for _ in range(120)]
    texts += [f"{template} page{i} {footer}" for i in range(20)]
    texts += [f"{generate_prose(rng, rng.randint(1, 30))} {footer}" for _ in range(60)]
    texts += [
        _make_numbered_tokens("chain", 5 * step, 5 * step + 50) for step in range(25)
    ]
    texts += [
        long_text,
        perturb_text(rng, long_text, 100).upper(),
        perturb_text(rng, long_text, 400),
        *EDGE_CASE_TEXTS,
    ]
    # Two below-threshold pairs: one linked transitively through a shorter text, the other not.
    hub = _make_numbered_tokens("hub", 0, 34)
    texts += [hub, *(f"{hub} {_make_numbered_tokens(prefix, 0, 9)}" for prefix in "pq")]
    texts += [
        f"{_make_numbered_tokens('apart', 0, 34)} {_make_numbered_tokens(prefix, 0, 9)}"
        for prefix in "rs"
    ]
    # One pair exactly at the threshold, and one that misses it by a single shingle.
    texts += [_make_numbered_tokens("at", 0, 34), _make_numbered_tokens("at", 0, 44)]
    texts += [
        _make_numbered_tokens("below", 0, 34),
        _make_numbered_tokens("below", 0, 45),
    ]
    rows = assign_random_ids(texts)
    groups = find_near_duplicate_groups(
        documents(spark, rows), count_links=count_links
    ).drop("text_hash")
    assert sorted(groups.collect()) == [
        row[: 3 + count_links] for row in _brute_force_jaccard_clusters(rows)
    ]


def test_only_high_frequency_shingles_are_treated_as_hot(spark, monkeypatch):
    monkeypatch.setattr(shingle_sets, "HOT_FREQUENCY", 32)
    rows = [
        (n, f"{_make_numbered_tokens('shared', 0, 24)} own{n // 2}") for n in range(60)
    ]
    sets = shingle_sets.shingle_sets(documents(spark, rows), 5, 75).collect()
    # 20 unmerged atoms from the common passage plus one shared by each pair, at 24 bytes per atom.
    assert {(row.size, row.shared, len(row.atoms)) for row in sets} == {
        (21, 21, 21 * 24)
    }
    assert len({bytes(row.twin_key) for row in sets}) == 30


def test_search_cost_scales_linearly_with_group_size(spark, monkeypatch):
    search_tiles = jaccard_join._search_tiles
    tile_row_counts = []

    def search_tiles_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return search_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search_tiles", search_tiles_spy)
    monkeypatch.setattr(jaccard_join, "TREE_BYTES", 150_000)
    rng = random.Random(15)
    text = generate_prose(rng, 200)
    groups = find_near_duplicate_groups(
        documents(spark, [(n, perturb_text(rng, text, 2)) for n in range(2000)])
    )
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_row_counts) <= 3 * 2000


def test_drop_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A  b"), (2, "c"), (None, "c"), (None, "d")]
    rows += [(3, None), (4, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "text_hash", "node"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(1, "a b"), (1, "a b"), (2, "c"), (3, None), (4, None), (None, "d")]
    assert (
        sorted(map(tuple, deduplicated.select("doc_id", "text").collect()), key=str)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
