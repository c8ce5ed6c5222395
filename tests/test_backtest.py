"""Tests that injected scenarios match their parameters and are detected by the scoring rules."""

from dataclasses import replace
from decimal import Decimal

import pytest

from peerwatch import Ledger, Review
from peerwatch.evaluation.backtest import (
    inject_merchant_spike,
    inject_user_burst,
    planted_case_backtest,
)
from peerwatch.evaluation.scenarios import SCENARIOS, ScenarioInjector
from tests.builders import collect_by_key
from tests.compare import assert_same_rows, read_csv_records

# Target count, payments per target, night and declined shares, amount multiplier range,
# start offset range (days ago), duration in days.
SCENARIO_PARAMS = {
    "merchant_spike": (6, 260, (0.42, 0.04), ("2.2", "4.2"), (20, 20), 21),
    "user_burst": (12, 85, (0.35, 0.12), ("0.6", "1.9"), (5, 27), 4),
}


@pytest.mark.parametrize("scenario", SCENARIOS, ids=lambda scenario: scenario.name)
def test_injected_payments_match_scenario_params(spark, awkward_dir, scenario):
    num_targets, payments_per_target, shares, multipliers, start_days_ago, num_days = (
        SCENARIO_PARAMS[scenario.name]
    )
    ledger = Ledger.read(spark, awkward_dir)
    id_column = scenario.entity.id_column
    rows = list(
        collect_by_key(ScenarioInjector(ledger).payments(scenario), "tx_id").values()
    )
    base_amounts = dict(
        ledger.parties.merchants.select("merchant_id", "base_amount").collect()
    )

    assert (
        len({(row[id_column], row.seq) for row in rows})
        == num_targets * payments_per_target
    )
    assert not {row.tx_id for row in rows} & {
        row.tx_id for row in ledger.transactions.collect()
    }
    assert {row.user_id for row in rows} <= set(
        collect_by_key(ledger.parties.users, "user_id")
    )
    night_share = sum(row.tx_timestamp.hour < 6 for row in rows) / len(rows)
    declined_share = sum(row.status == "declined" for row in rows) / len(rows)
    assert (night_share, declined_share) == pytest.approx(shares, abs=0.005)

    low, high = map(Decimal, multipliers)
    days_ago_by_target = {}
    for row in rows:
        base = base_amounts[row.merchant_id]
        assert (
            row.amount is None
            if base is None
            else low * base <= row.amount <= high * base
        )
        days_ago_by_target.setdefault(row[id_column], []).append(
            (ledger.latest_date - row.tx_timestamp.date()).days
        )
    for days_ago in days_ago_by_target.values():
        assert start_days_ago[0] <= max(days_ago) <= start_days_ago[1]
        assert max(days_ago) - min(days_ago) == num_days - 1

    repartitioned = replace(ledger.parties, users=ledger.parties.users.repartition(5))
    assert_same_rows(
        ScenarioInjector(replace(ledger, parties=repartitioned))
        .payments(scenario)
        .collect(),
        rows,
    )


@pytest.mark.parametrize(
    ("job", "added"), [(inject_merchant_spike, 6 * 260), (inject_user_burst, 12 * 85)]
)
def test_saved_table_preserves_original_rows(spark, awkward_dir, tmp_path, job, added):
    injected_df = job(spark, awkward_dir, str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/planted_transactions.parquet")
    original_df = Ledger.read(spark, awkward_dir).transactions
    assert saved_df.count() == original_df.count() + added
    assert_same_rows(
        saved_df.join(injected_df, "tx_id", "left_anti").collect(),
        original_df.collect(),
    )


def test_backtest_scores_and_ranks_match_review_of_saved_table(
    spark, sample_dir, tmp_path
):
    results = collect_by_key(
        planted_case_backtest(spark, sample_dir, str(tmp_path)),
        "object_type",
        "object_id",
    )
    saved_df = spark.read.parquet(f"{tmp_path}/planted_transactions.parquet")
    injected_ledger = replace(Ledger.read(spark, sample_dir), transactions=saved_df)
    queue = collect_by_key(
        Review.of(injected_ledger).queue(), "object_type", "object_id"
    )
    assert len(results) == 18
    for key, row in results.items():
        assert (row.score_after, row.rank_after) == (
            queue[key].risk_score,
            queue[key].rank,
        )
        assert row.found_at == next(
            (n for n in (5, 10, 20) if row.rank_after <= n), None
        )
    # A target may score low only if another target in its peer group has raised the benchmark.
    peer_groups = {
        row[0]: (row.category, row.city)
        for row in injected_ledger.parties.merchants.collect()
    }
    target_groups = [
        peer_groups[object_id]
        for object_type, object_id in results
        if object_type == "merchant"
    ]
    low_score_ids = [
        object_id for (_, object_id), row in results.items() if row.score_after < 40
    ]
    assert all(
        target_groups.count(peer_groups[object_id]) > 1 for object_id in low_score_ids
    )

    recall = read_csv_records(tmp_path / "planted_case_recall.csv")
    detected_count = sum(
        int(row["injected_cases_found"]) for row in recall if row["top_n"] == "20"
    )
    assert detected_count == sum(row.found_at is not None for row in results.values())
