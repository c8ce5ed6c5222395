"""Tests that approximate aggregations stay within their documented error bounds."""

import bisect
from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from peerwatch import Ledger
from peerwatch.analytics.sketches import (
    HEAVY_HITTER_COLUMNS,
    HEAVY_HITTER_MIN_SHARE,
    SPAN_DAYS,
    approx_amount_quantiles,
    approx_heavy_keys,
    approx_unique_users,
    build_daily_user_sketches,
    merge_user_sketches,
)
from tests.builders import collect_by_key, ledger, payment


def test_approx_quantiles_are_within_rank_error(spark, sample_dir):
    tx_ledger = Ledger.read(spark, sample_dir)
    approved_df = tx_ledger.transactions.where("status = 'approved'").join(
        tx_ledger.parties.merchants, "merchant_id"
    )
    amounts = dict(
        approved_df.groupBy("category")
        .agg(F.collect_list(F.col("amount").cast("double")))
        .collect()
    )
    estimates = collect_by_key(
        approx_amount_quantiles(spark, sample_dir), "category", "percent"
    )
    assert len(estimates) == 4 * len(amounts)
    for (category, percent), row in estimates.items():
        sorted_amounts = sorted(amounts[category])
        min_rank = bisect.bisect_left(sorted_amounts, row.amount) + 1
        max_rank = bisect.bisect(sorted_amounts, row.amount)
        tolerance = 0.001 * row.n + 1
        assert row.n == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= row.n * percent / 100 <= max_rank + tolerance


def test_heavy_hitters_match_exact_counts(spark, sample_dir):
    rows = (
        Ledger.read(spark, sample_dir)
        .transactions.select(*HEAVY_HITTER_COLUMNS)
        .collect()
    )
    expected = set()
    for column in HEAVY_HITTER_COLUMNS:
        counts = Counter(row[column] for row in rows if row[column] is not None)
        total = counts.total()
        expected |= {
            (column, key, n, total)
            for key, n in counts.items()
            if n >= HEAVY_HITTER_MIN_SHARE * total
        }
    assert set(approx_heavy_keys(spark, sample_dir).collect()) == expected


def test_approx_unique_users_is_exact_at_low_cardinality(spark, awkward_dir):
    tx_ledger = Ledger.read(spark, awkward_dir)
    users_by_key = {}
    for row in tx_ledger.enriched().collect():
        for window_days in SPAN_DAYS:
            if (tx_ledger.latest_date - row.tx_timestamp.date()).days < window_days:
                users_by_key.setdefault((row.merchant_id, window_days), []).append(
                    row.user_id
                )
    expected = {
        (*key, len(users), len(set(users))) for key, users in users_by_key.items()
    }
    assert set(approx_unique_users(spark, awkward_dir).collect()) == expected


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    tx_ledger = ledger(spark, [payment("2026-03-01"), payment("2026-03-02")])
    user_ids = F.explode(F.sequence(F.lit(1), F.lit(60_000)).cast("array<string>"))
    parties = replace(
        tx_ledger.parties, users=tx_ledger.parties.users.withColumn("user_id", user_ids)
    )
    payments_df = tx_ledger.transactions.withColumn("user_id", user_ids)

    def estimate_unique_users(transactions_df):
        sketches = build_daily_user_sketches(Ledger(transactions_df, parties))
        return (
            merge_user_sketches(sketches, tx_ledger.latest_date, [7])
            .first()
            .unique_users
        )

    baseline = estimate_unique_users(payments_df)
    assert abs(baseline - 60_000) < 3000
    assert (
        estimate_unique_users(payments_df.union(payments_df).repartition(7)) == baseline
    )
