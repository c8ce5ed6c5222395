"""Tests for edge cases in the review window and entity profiles."""

from datetime import date

import pytest

from peerwatch import MERCHANT, USER, Ledger, Review
from peerwatch.sources.schemas import SchemaError
from tests.builders import (
    collect_by_key,
    ledger,
    merchant,
    parties,
    payment,
    table,
    user,
)
from tests.compare import assert_same_rows


def test_orphan_payment_sets_end_of_91_day_window(spark):
    payments = [
        payment("2025-12-30 23:59:59.999999", tx_id="before"),
        payment("2025-12-31 00:00:00", tx_id="first"),
        payment("2026-03-31 08:00", user="stranger", status="declined", tx_id="orphan"),
        payment(None, tx_id="undated"),
    ]
    tx_ledger = ledger(spark, payments)
    assert tx_ledger.latest_date == date(2026, 3, 31)
    assert set(collect_by_key(tx_ledger.window(), "tx_id")) == {"first", "orphan"}
    assert set(collect_by_key(tx_ledger.enriched(), "tx_id")) == {"first"}


def test_only_amount_metrics_require_approved_status(spark):
    payments = [
        payment("2026-03-01 00:00:00", amount="10"),
        payment("2026-03-01 05:59:59", amount="20", status="declined"),
        payment("2026-03-01 06:00:00", amount="30", status="pending"),
        payment("2026-03-01 23:59:59", amount=None),
        payment("2026-03-01 12:00", amount="40", status="APPROVED", user="visitor"),
        payment("2026-03-01 12:00", amount="50", status=None, user="nomad"),
    ]
    users = [user(), user("visitor", city="alton"), user("nomad", city=None)]
    tx_ledger = ledger(spark, payments, users, [merchant(), merchant("idle")])
    (row,) = Review.of(tx_ledger).metrics(MERCHANT).collect()
    assert (row.tx_count, row.turnover, row.avg_ticket, row.unique_users) == (
        6,
        10,
        10,
        3,
    )
    assert (row.night_tx_share, row.out_of_home_city_share) == (0.3333, 0.1667)
    assert (row.declined_share, row.peer_group_size, row.peer_avg_turnover) == (
        0.1667,
        0,
        None,
    )


def test_daily_peaks_may_fall_on_different_days(spark):
    payments = [payment("2026-03-01", amount="1")] * 3 + [
        payment("2026-03-02", amount="100")
    ]
    row = Review.of(ledger(spark, payments)).metrics(USER).first()
    assert (row.active_days, row.max_daily_tx_count, row.max_daily_amount) == (
        2,
        3,
        100,
    )


def test_flags_use_rounded_ratio(spark):
    amounts = {"m1": "2999.96", "m2": "1000"}
    payments = [
        payment(merchant=merchant_id, amount=amount)
        for merchant_id, amount in amounts.items()
    ]
    tx_ledger = ledger(
        spark, payments, merchants=[merchant(merchant_id) for merchant_id in amounts]
    )
    row = collect_by_key(Review.of(tx_ledger).scores(MERCHANT), "merchant_id")["m1"]
    assert (row.turnover_peer_ratio, row.flag_high_turnover_vs_peer) == (3.0, 1)


def test_max_amounts_sum_without_overflow(spark):
    tx_ledger = ledger(spark, [payment(amount="9999999999999999.99")] * 20)
    row = Review.of(tx_ledger).scores(USER).first()
    assert (row.total_amount, row.avg_ticket) == (2e17, 1e16)


def test_overlapping_windows_match_separate_reviews(spark, awkward_dir):
    tx_ledger = Ledger.read(spark, awkward_dir)
    as_of_dates = [date(2026, 1, 10), date(2026, 3, 8)]
    actual = Review.as_of_each(tx_ledger, as_of_dates).metrics(USER).collect()
    expected = [
        (day, *row)
        for day in as_of_dates
        for row in Review.of(tx_ledger, day).metrics(USER).collect()
    ]
    assert_same_rows(actual, expected)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark):
    transactions_df = table(spark, "card_transactions", [payment()])
    invalid_df = transactions_df.drop("status").withColumn(
        "amount", transactions_df.amount.cast("double")
    )
    with pytest.raises(
        SchemaError, match=r"amount is double, not decimal\(18,2\); status is missing"
    ):
        Ledger(invalid_df, parties(spark))
