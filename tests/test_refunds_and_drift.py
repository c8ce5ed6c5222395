"""Tests for refund matching and drift metrics against brute-force and hand-computed results."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from peerwatch import Ledger, Review
from peerwatch.analytics.drift import metric_drift
from peerwatch.analytics.refunds import refund_matching
from peerwatch.specs import build_spec_sql
from tests.builders import collect_by_key, payment, write_inputs
from tests.compare import assert_matches_sql


def test_refund_matching_prefers_exact_amount_and_allows_over_refunds(spark, tmp_path):
    amounts = ["-1", "30", "100", "20", "-30", "-60", "-60", "-100.01"]
    payments = [
        payment(f"2026-03-0{day}", amount=amount, tx_id=f"t{day}")
        for day, amount in enumerate(amounts, start=1)
    ]
    refunds_df = refund_matching(
        spark, write_inputs(tmp_path, card_transactions=payments * 2)
    )
    assert {
        tx_id: row[4:] for tx_id, row in collect_by_key(refunds_df, "tx_id").items()
    } == {
        "t1": (None, None, None, None, "unmatched"),
        "t5": ("t2", 30, 3, 0, "full"),
        "t6": ("t3", 100, 3, 40, "partial"),
        "t7": ("t3", 100, 4, -20, "over_refunded"),
        "t8": (None, None, None, None, "unmatched"),
    }


def test_refunds_for_hot_user_merchant_pair_match_spec_sql(
    spark, tiny_slices, tmp_path
):
    rng = random.Random(9)
    payments = [
        payment(f"2026-03-{rng.randint(10, 28)}", amount=f"{rng.randint(-300, 300)}e-2")
        for _ in range(600)
    ]
    input_dir = write_inputs(tmp_path, card_transactions=payments)
    assert_matches_sql(
        refund_matching(spark, input_dir), build_spec_sql("refund_matching"), input_dir
    )


def _compute_drift_metrics(baseline, current):
    ks_statistic = max(
        abs((baseline <= x).mean() - (current <= x).mean())
        for x in {*baseline, *current}
    )
    bin_edges = sorted(
        {sorted(baseline)[math.ceil(k * len(baseline) / 10) - 1] for k in range(1, 10)}
    )
    baseline_dist, current_dist = (
        (
            np.bincount(
                np.searchsorted(bin_edges, sample), minlength=len(bin_edges) + 1
            )
            + 0.5
        )
        / (len(sample) + 0.5 * (len(bin_edges) + 1))
        for sample in (baseline, current)
    )
    return (
        len(baseline),
        len(current),
        ks_statistic,
        (current_dist - baseline_dist) @ np.log(current_dist / baseline_dist),
    )


def test_drift_matches_brute_force_over_two_separate_reviews(spark, sample_dir):
    ledger = Ledger.read(spark, sample_dir)
    actual = collect_by_key(metric_drift(spark, sample_dir), "object_type", "metric")
    end_dates = (ledger.latest_date - timedelta(days=91), ledger.latest_date)
    runs = [Review.of(ledger, end_date).score_tables() for end_date in end_dates]
    pandas_runs = [
        {entity.name: df.toPandas() for entity, df in run.items()} for run in runs
    ]
    assert len(actual) == 13
    for (object_type, metric), row in actual.items():
        assert row[2:] == pytest.approx(
            _compute_drift_metrics(
                *(run[object_type][metric].fillna(0) for run in pandas_runs)
            )
        )


def test_drift_lists_every_metric_for_empty_input(spark, empty_dir):
    rows = metric_drift(spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(0, 0, None, None)] * 13
