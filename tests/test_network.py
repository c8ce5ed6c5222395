"""Tests for graph algorithms against brute-force reference results."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerwatch import Ledger
from peerwatch.network.communities import (
    CommunitySearch,
    rank_dense_communities,
    user_merchant_communities,
)
from peerwatch.network.trade import (
    approx_similar_users,
    risk_propagation,
    build_scored_edges,
)
from peerwatch.operators import similarity
from peerwatch.operators.graph import connected_components, find_nearest_sources
from tests.builders import (
    collect_by_key,
    make_df,
    merchant,
    payment,
    user,
    write_inputs,
)

LINKS_SCHEMA = "user_id string, merchant_id string, payments bigint, merchant_score double, user_score double"


def brute_force_similar_pairs(owner_items):
    item_sets = {}
    for owner, item in owner_items:
        item_sets.setdefault(owner, set()).add(item)
    eligible_owners = sorted(owner for owner in item_sets if len(item_sets[owner]) >= 5)
    pair_sizes = (
        (a, b, len(item_sets[a] & item_sets[b]), len(item_sets[a] | item_sets[b]))
        for a, b in itertools.combinations(eligible_owners, 2)
    )
    return {
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pair_sizes
        if 5 * overlap >= 3 * union
    }


def assert_finds_similar_pairs(df, owner_items):
    actual = set(collect_by_key(df, *df.columns[:2]).values())
    expected = brute_force_similar_pairs(owner_items)
    assert expected and actual <= expected
    assert len(actual) >= 0.95 * len(expected)
    assert all(pair in actual for pair in expected if pair[3] == 1)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [*itertools.pairwise(chain), *[(50, leaf) for leaf in range(10, 50)]]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (7, 7)]
    actual = collect_by_key(
        connected_components(make_df(spark, "a int, b int", edges)), "node"
    )
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys(range(10, 51), 10),
        1: 1,
        2: 1,
        3: 1,
    }
    assert {node: row.component for node, row in actual.items()} == expected


def test_nearest_source_breaks_ties_by_id(spark):
    hubs = {"h1": "zab", "h2": "bc", "h3": "cd", "h4": "dy", "h5": "pq", "h6": "ce"}
    memberships = [(node, hub) for hub, nodes in hubs.items() for node in nodes]
    actual_df = find_nearest_sources(
        make_df(spark, "node string, hub string", memberships),
        make_df(spark, "node string", [("z",), ("y",), ("y",), ("alone",)]),
    )
    assert {
        node: (row.hops, row.source)
        for node, row in collect_by_key(actual_df, "node").items()
    } == {
        **{source: (0, source) for source in ("z", "y", "alone")},
        **{"a": (1, "z"), "b": (1, "z"), "d": (1, "y"), "c": (2, "y"), "e": (3, "y")},
    }


def test_nearest_sources_contracts_500_edge_chain(spark):
    chain = [
        (f"n{endpoint:03d}", f"h{edge}")
        for edge in range(500)
        for endpoint in (edge, edge + 1)
    ]
    short_chain = [
        (f"s{endpoint}", f"g{edge}")
        for edge in range(8)
        for endpoint in (edge, edge + 1)
    ]
    actual_df = find_nearest_sources(
        make_df(
            spark,
            "node string, hub string",
            [*chain, *short_chain, ("x", "apart"), ("y", "apart")],
        ),
        make_df(spark, "node string", zip(["n500", "n000", "s0"])),
    )
    expected = {f"n{i:03d}": min((i, "n000"), (500 - i, "n500")) for i in range(501)}
    expected |= {f"s{i}": (i, "s0") for i in range(9)}
    assert {
        node: (row.hops, row.source)
        for node, row in collect_by_key(actual_df, "node").items()
    } == expected


def test_nearest_sources_match_bfs_on_sparse_random_graph(spark):
    rng = random.Random(2)
    hubs = [rng.sample(range(150), rng.choice([1, 2, 2, 2, 3])) for _ in range(150)]
    # Add two isolated cycles: one with no junction node and one that contains a source.
    hubs += [
        [start + step, start + (step + 1) % 7]
        for start in (200, 300)
        for step in range(7)
    ]
    sources = [5, 17, 90, 300]
    expected = {source: (0, source) for source in sources}
    for hops in range(1, 150):
        for hub in hubs:
            frontier_sources = [
                expected[node][1]
                for node in hub
                if expected.get(node, [None])[0] == hops - 1
            ]
            for node in hub if frontier_sources else ():
                expected[node] = min(
                    expected.get(node, (hops, 999)), (hops, min(frontier_sources))
                )
    memberships = [(node, f"h{i}") for i, hub in enumerate(hubs) for node in hub]
    actual_df = find_nearest_sources(
        make_df(spark, "node int, hub string", memberships),
        make_df(spark, "node int", zip(sources)),
    )
    assert {
        node: (row.hops, row.source)
        for node, row in collect_by_key(actual_df, "node").items()
    } == expected


def test_risk_propagation_matches_linear_system_solution(spark, awkward_dir):
    edges_df = build_scored_edges(Ledger.read(spark, awkward_dir))
    actual = collect_by_key(
        risk_propagation(spark, awkward_dir), "object_type", "object_id"
    )
    node_index = {key: i for i, key in enumerate(actual)}
    weights = np.zeros((len(node_index), len(node_index)))
    for edge in edges_df.collect():
        endpoints = (
            node_index["user", edge.user_id],
            node_index["merchant", edge.merchant_id],
        )
        weights[endpoints] = weights[endpoints[::-1]] = edge.payments
    system = np.eye(len(node_index)) - weights / weights.sum(axis=1, keepdims=True) / 2
    expected = np.linalg.solve(system, [row.risk_score / 2 for row in actual.values()])
    assert [row.network_score for row in actual.values()] == pytest.approx(
        expected, abs=1e-8
    )


def test_communities_are_detected_despite_shared_hub_merchant(spark):
    rng = random.Random(4)
    risk_scores = {"calm": 5.0, "risky": 80.0, "usual": 20.0}
    edges = [
        (
            f"{community}-u{payer}",
            f"{community}-m{payee}",
            rng.randint(2, 6),
            score,
            score,
        )
        for community, score in risk_scores.items()
        for payer in range(10)
        for payee in rng.sample(range(5), 4)
    ]
    edges += {(edge[0], "giant", 1, 20.0, edge[4]) for edge in edges}
    search = CommunitySearch(make_df(spark, LINKS_SCHEMA, edges))
    members_df = rank_dense_communities(search.members())
    assert search.objectives == sorted(search.objectives)
    assert search.objectives[-1] == search.objectives[-2]
    rows = [row for row in members_df.collect() if row.object_id != "giant"]
    assert len(rows) == 45
    communities = {
        (row.object_id.split("-")[0], row.community_rank, row.community_users)
        for row in rows
    }
    assert communities == {("risky", 1, 10), ("usual", 2, 10), ("calm", 3, 10)}
    assert min(row.internal_share for row in rows) > 0.9


def test_small_rings_in_large_graph_are_detected_separately_and_ranked_by_risk(
    spark, tmp_path
):
    rng = random.Random(3)
    city_merchants = [f"city-m{i}" for i in range(300)]
    popularity = [1 / (rank + 5) for rank in range(len(city_merchants))]
    payments = [
        payment(user=f"city-u{i}", merchant=merchant_id)
        for i in range(2000)
        for merchant_id in rng.choices(city_merchants, popularity, k=12)
    ]
    rings = {
        "worst": (5, "03:00", "declined"),
        "bad": (15, "03:00", None),
        "mild": (9, "12:00", None),
    }
    for ring, (size, hour, status) in rings.items():
        for i in range(size):
            ring_merchants = [f"{ring}-m{j}" for j in rng.choices(range(3), k=11)]
            payments += [
                payment(
                    f"2026-03-01 {hour}", f"{ring}-u{i}", merchant_id, status=status
                )
                for merchant_id in [*ring_merchants, rng.choice(city_merchants)]
            ]
    input_dir = write_inputs(
        tmp_path,
        card_transactions=payments,
        card_users=map(user, {row["user_id"] for row in payments}),
        merchants=map(merchant, {row["merchant_id"] for row in payments}),
    )
    members = user_merchant_communities(spark, input_dir).collect()
    assert {
        (
            row.object_id.split("-")[0],
            row.community_rank,
            row.community_users,
            row.community_merchants,
        )
        for row in members
    } == {("worst", 1, 5, 3), ("bad", 2, 15, 3), ("mild", 3, 9, 3)}


def test_pairs_from_two_large_similar_groups_are_spread_across_partitions(spark):
    owner_items = [
        (f"{group}{i}", item)
        for group in "xy"
        for i in range(1000)
        for item in (*"abcde", group)
    ]
    df = make_df(spark, "owner string, item string", owner_items)
    pairs_df = similarity.find_similar_sets(df, 5, Fraction(3, 5))
    partition_counts = (
        pairs_df.where("similarity < 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 1_000_000
    assert max(count for _, count in partition_counts) <= 2 * 1_000_000 / 4


def test_finds_similar_sets_with_skewed_buckets_and_small_tiles(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIZE", 4)
    rng = random.Random(6)
    item_sets = [
        [0, 1, 2, 3, *rng.sample(range(4, 16), rng.randrange(5))] for _ in range(60)
    ]
    item_sets += [list(range(6))] * 15 + [list(range(100, 700)), list(range(150, 750))]
    owner_items = [
        (f"o{i}", str(item)) for i, items in enumerate(item_sets) for item in items
    ]
    df = make_df(spark, "owner string, item string", owner_items + owner_items[:20])
    assert_finds_similar_pairs(
        similarity.find_similar_sets(df, 5, Fraction(3, 5), crowded=3), owner_items
    )


def test_finds_similar_users_in_sample_data(spark, sample_dir):
    user_merchants = (
        Ledger.read(spark, sample_dir)
        .enriched()
        .select("user_id", "merchant_id")
        .collect()
    )
    assert_finds_similar_pairs(approx_similar_users(spark, sample_dir), user_merchants)
