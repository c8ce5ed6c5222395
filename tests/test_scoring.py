"""Tests for peer comparison, scorecards and the review queue against hand-computed results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from peerwatch.operators.peers import Comparison, compare_with_peers
from peerwatch.plans.entities import ENTITY_TYPES, MERCHANT, USER
from peerwatch.plans.queue import get_queue_top_n, rank_all_entities
from peerwatch.review.cases import case_ranks, case_recall
from tests.builders import collect_by_key, make_df, table

PROFILES = [
    ("a", "g", "X", 100.0, 10.0),
    ("b", "g", "X", 200.0, 20.0),
    ("c", "g", "X", 300.0, 30.0),
    ("d", "g", "X", 0.0, None),
    ("e", "g", None, 300.0, 40.0),
    ("f", None, "X", 50.0, 5.0),
]
NARROW, BROAD = (level.name for level in MERCHANT.peers.levels)


def run_peer_comparison(spark, profiles, scheme=MERCHANT.peers):
    profiles_df = make_df(
        spark,
        "id string, category string, city string, sales double, ticket double",
        profiles,
    )
    comparisons = [
        Comparison(name, f"{name}_mean", f"{name}_ratio")
        for name in ("sales", "ticket")
    ]
    result_df = compare_with_peers(
        profiles_df, scheme, comparisons, ranks={"place": ["category"]}
    )
    return {key: tuple(row)[5:] for key, row in collect_by_key(result_df, "id").items()}


def scored(spark, entity, *metrics):
    schema = ", ".join(f"{rule.metric} double" for rule in entity.scorecard.rules)
    return entity.scorecard.apply(make_df(spark, schema, [metrics])).first()


def make_merchant_scores(spark, rows):
    scores_df = make_df(
        spark, "merchant_id string, risk_score double, turnover_peer_ratio double", rows
    )
    default_columns = {
        "tx_count": F.lit(1),
        "risk_level": F.lit("low"),
        "risk_reasons": F.lit(""),
    }
    return {MERCHANT: scores_df.withColumns(default_columns)}


def labels(spark, *object_ids):
    return table(
        spark,
        "injected_cases",
        [
            {"object_type": "merchant", "object_id": object_id}
            for object_id in object_ids
        ],
    )


def test_merchants_are_excluded_from_their_own_benchmark(spark):
    actual = run_peer_comparison(spark, PROFILES)
    assert actual["a"] == pytest.approx((4, NARROW, 3, 500 / 3, 0.6, 50 / 3, 0.6))
    assert actual["c"] == (1, NARROW, 3, 100, 3, 10, 3)
    assert actual["d"] == (5, NARROW, 3, 200, 0, None, 0)
    assert actual["e"] == pytest.approx((1, BROAD, 4, 150, 2, 15, 40 / 15))
    assert actual["f"] == (1, BROAD, 0, None, 0, None, 0)


def test_peer_group_of_three_falls_back_to_category(spark):
    assert run_peer_comparison(spark, PROFILES[:3] + PROFILES[4:])["a"][1:3] == (
        BROAD,
        3,
    )


def test_inclusive_peers_count_self_and_skip_null_tickets(spark):
    actual = run_peer_comparison(
        spark, PROFILES, replace(MERCHANT.peers, min_members=1, exclude_self=False)
    )
    assert actual["c"][2:] == (4, 150, 2, 20, 1.5)
    assert actual["f"][2:] == (1, 50, 1, 5, 1)


def test_merchant_score_matches_hand_computed_value(spark):
    row = scored(spark, MERCHANT, 9.0, 1.7, 1.5, 0.2, 0.0799)
    assert row.risk_score == 61.5
    assert row.risk_level == "medium"
    assert row.risk_reasons == (
        "turnover is much higher than category-city peers; average ticket is unusually high"
    )


def test_flags_do_not_affect_score(spark):
    row = scored(spark, USER, 0.5, 1.0, 3.0, 0.0, 7.0, 0.1)
    assert (row.risk_score, row.risk_level) == (9.0, "low")
    assert row.risk_reasons == "high declined transaction share"


@pytest.mark.parametrize("entity", ENTITY_TYPES, ids=lambda entity: entity.name)
def test_flag_thresholds_are_inclusive(spark, entity):
    rules = entity.scorecard.rules
    at_threshold = scored(spark, entity, *[rule.threshold for rule in rules])
    below_threshold = scored(
        spark, entity, *[rule.threshold - 0.0001 for rule in rules]
    )
    assert {at_threshold[rule.flag] for rule in rules} == {1}
    assert {below_threshold[rule.flag] for rule in rules} == {0}
    assert scored(spark, entity, *[1e9] * len(rules)).risk_score == 100


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_missing_metrics_score_zero(spark, missing):
    row = scored(spark, MERCHANT, *[missing] * 5)
    assert tuple(row)[5:] == (0, 0, 0, 0, 0, 0.0, "low", "no strong risk signal")


def test_score_at_cutoff_gets_higher_risk_level(spark):
    scores_df = make_df(
        spark,
        "score double",
        [(x,) for x in (39.9, 40.0, 64.9, 65.0, 69.9, 70.0, None)],
    )
    levels_df = scores_df.select(
        *[entity.scorecard.level(F.col("score")) for entity in ENTITY_TYPES]
    )
    merchant_levels, user_levels = zip(*levels_df.collect())
    assert merchant_levels == ("low", "medium", "medium", "high", "high", "high", None)
    assert user_levels == ("low", "medium", "medium", "medium", "medium", "high", None)


def test_queue_breaks_ties_by_ratio_then_id(spark):
    scores = make_merchant_scores(
        spark, [("c", 9.0, 1.0), ("b", 9.0, 1.0), ("d", 9.0, 2.0), ("a", 5.0, 7.0)]
    )
    expected = {"d": 1, "b": 2, "c": 3, "a": 4}
    assert (
        dict(rank_all_entities(scores).select("object_id", "rank").collect())
        == expected
    )
    top_n_df = get_queue_top_n(scores[MERCHANT], MERCHANT, 2)
    assert dict(top_n_df.select("merchant_id", "rank").collect()) == {"d": 1, "b": 2}


def test_recall_includes_unscored_labels_and_ignores_duplicates(spark):
    scores = make_merchant_scores(
        spark, [("b", 9.0, 1.0), ("x", 8.0, 1.0), ("a", 7.0, 1.0)]
    )
    cases_df = labels(spark, "b", "b", "a", "unscored")
    assert sorted(
        map(tuple, case_recall(scores, cases_df, depths=(1, 3)).collect())
    ) == [
        ("merchant", 1, 3, 1, 0.3333, "b"),
        ("merchant", 3, 3, 2, 0.6667, "a, b"),
    ]
    assert dict(case_ranks(scores, cases_df).select("object_id", "rank").collect()) == {
        "b": 1,
        "a": 3,
    }


def test_recall_without_labels(spark):
    recall_df = case_recall(
        make_merchant_scores(spark, [("a", 9.0, 1.0)]), labels(spark), depths=(5,)
    )
    assert tuple(recall_df.first()) == ("merchant", 5, 0, 0, None, "")
