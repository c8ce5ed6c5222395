"""Tests that iterative algorithms and streaming jobs shuffle each row only a few times."""

import pytest

from peerwatch.network.communities import CommunitySearch
from peerwatch.network.trade import ACCELERATED_ITERATIONS, propagate_scores
from peerwatch.streaming.arrivals import TransactionIngest
from peerwatch.streaming.merchant_signals import MerchantAlerts
from peerwatch.streaming.user_signals import BurstAlerts, UserSessions
from tests.builders import make_df, parties, payment, table, user
from tests.effort import large_scale_session, total_shuffled_rows, shuffles_of_writes


def rings(spark):
    """Return 2,000 edges: two disjoint complete bipartite graphs of 25 users and 40 merchants."""
    edges = [
        (f"{ring}-u{payer}", f"{ring}-m{payee}", 1, 10.0, 40.0)
        for ring in "ab"
        for payer in range(25)
        for payee in range(40)
    ]
    edge_schema = "user_id string, merchant_id string, payments bigint"
    return make_df(
        spark, f"{edge_schema}, merchant_score double, user_score double", edges
    )


def store(job, payments, batch_id):
    """Process one micro-batch and return the number of rows shuffled by the job's writes."""
    with shuffles_of_writes() as shuffles:
        job.store(job.plan(table(job.spark, "card_transactions", payments)), batch_id)
    return total_shuffled_rows(shuffles)


def test_community_search_does_not_reshuffle_edges(spark):
    search = CommunitySearch(rings(large_scale_session(spark)))
    with shuffles_of_writes() as shuffles:
        members_df = search.members()
    assert total_shuffled_rows(shuffles) < 3 * 2000 * len(search.objectives)
    assignments = [(row.object_id[0], row.community_id) for row in members_df.collect()]
    assert sorted(assignments) == [("a", "a-m9")] * 65 + [("b", "b-m9")] * 65


def test_payments_are_not_shuffled_once_per_sliding_window(spark, tmp_path):
    job = MerchantAlerts(large_scale_session(spark), str(tmp_path))
    store(job, [payment("2026-03-07 23:00", status="declined")] * 9, 0)
    payments = [payment("2026-03-08 13:00", merchant=f"m{i}") for i in range(1000)]
    assert store(job, payments, 1) < 5 * 1000
    alerts_df = job.read().selectExpr(
        "merchant_id", "string(window_start)", "declined_share"
    )
    assert alerts_df.collect() == [("m1", "2026-03-07 18:00:00", 0.9)]


def test_sessions_between_two_new_payments_are_not_rewritten(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    store(job, [payment(f"2026-03-01 {hour:02d}:00") for hour in range(2, 22)], 0)
    store(job, [payment("2026-03-01 00:00"), payment("2026-03-01 23:00")], 1)
    assert (
        spark.read.parquet(f"{job.folder}/sessions/data").count()
        == job.read().count()
        == 22
    )


def test_ingest_shuffles_payments_once_to_deduplicate_and_once_to_write(
    spark, tmp_path
):
    job = TransactionIngest(large_scale_session(spark, 200), str(tmp_path))
    payments = [payment() for _ in range(1000)]
    store(job, payments[:10], 0)
    # The third shuffle contains only the lookup keys.
    assert store(job, payments + payments[5:15], 1) < 3.1 * 1000
    assert job.read().count() == 1000


def test_propagation_does_not_reshuffle_edges_even_for_hubs(spark):
    with shuffles_of_writes() as shuffles:
        scores_df = propagate_scores(rings(large_scale_session(spark, 400)))
    assert total_shuffled_rows(shuffles) < 2000 * ACCELERATED_ITERATIONS
    actual = sorted(row.network_score for row in scores_df.collect())
    assert actual == pytest.approx([20] * 80 + [30] * 50, abs=1e-8)


def test_payments_below_burst_threshold_are_shuffled_only_to_check_and_write(
    spark, tmp_path
):
    session = large_scale_session(spark)
    user_ids = [f"u{i}" for i in range(50)]
    job = BurstAlerts(
        session, parties(session, list(map(user, user_ids))), str(tmp_path)
    )
    payments = [
        payment(f"2026-03-01 12:{minute:02d}", user_id)
        for user_id in user_ids
        for minute in range(20)
    ]
    assert store(job, payments + [payment()] * 5, 0) < 4 * 1000
    assert job.read().select("user_id", "daily_tx_count").collect() == [("u1", 25)]
