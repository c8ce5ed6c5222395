from datetime import date

from peerwatch.evaluation.delay import compute_detection_delays
from peerwatch.operators.spells import sum_overlapping_intervals
from tests.builders import (
    collect_by_key,
    make_df,
    ledger,
    merchant,
    payment,
    table,
    user,
)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def test_sums_overlapping_intervals_and_excludes_gaps(spark):
    intervals = [
        ("a", 1, 4, 1, 10),
        ("a", 3, 5, 1, None),
        ("a", 8, 9, 2, -7),
        (None, 1, 2, 1, 3),
    ]
    rows = [
        (key, march_date(start), march_date(end), *values)
        for key, start, end, *values in intervals
    ]
    intervals_df = make_df(
        spark, "key string, since date, until date, n bigint, paid bigint", rows
    )
    totals = sum_overlapping_intervals(intervals_df, ["key"], ["n", "paid"]).collect()
    assert {
        (row.key, row.since.day, row.until.day, row.n, row.paid) for row in totals
    } == {
        ("a", 1, 3, 1, 10),
        ("a", 3, 4, 2, 10),
        ("a", 4, 5, 1, 0),
        ("a", 8, 9, 2, -7),
        (None, 1, 2, 1, 3),
    }


def test_detects_case_on_earliest_possible_run(spark):
    def make_spike_payment(timestamp, merchant_id, amount, **overrides):
        fields = {"injected_scenario": "merchant_spike", **overrides}
        return payment(timestamp, "u1", merchant_id, amount, **fields)

    large_payment = make_spike_payment(
        "2026-03-02 12:00", "late", "990", posted_at="2026-03-05 08:00"
    )
    payments = [
        # The large payment is duplicated and only becomes visible once it is posted.
        *[payment("2026-03-01 12:00", merchant="late_peer") for _ in range(3)],
        make_spike_payment("2026-03-01 12:00", "late", "10"),
        large_payment,
        large_payment,
        make_spike_payment("2026-03-09 12:00", "late", "500"),
        # The peer's large payment leaves the window on 7 March, but no review runs until the 9th.
        payment("2025-12-06 12:00", merchant="hidden_peer", amount="5000"),
        payment("2026-03-01 12:00", merchant="hidden_peer"),
        make_spike_payment("2026-03-01 12:00", "hidden", "400"),
        make_spike_payment(None, "unknown", "25", posted_at="2026-03-05 09:00"),
        make_spike_payment("2026-03-01 12:00", "unlabelled", "25"),
    ]
    merchants = [
        merchant(f"{name}{suffix}", category=name)
        for name in ("late", "hidden")
        for suffix in ("", "_peer")
    ]
    labelled_ids = ["late", "late", "hidden", "unknown", "late_peer"]
    cases = [
        {"object_type": "merchant", "object_id": object_id}
        for object_id in labelled_ids
    ]
    delays_df = compute_detection_delays(
        ledger(spark, payments, [user()], merchants),
        table(spark, "injected_cases", cases),
    )
    # Turnover and ticket size far above the peer's score 35 and 20 points, respectively.
    assert {
        object_id: row[2:]
        for object_id, row in collect_by_key(delays_df, "object_id").items()
    } == {
        "late": (march_date(1), march_date(5), 55.0, 4, 1500.0, 1000.0),
        "hidden": (march_date(1), march_date(9), 55.0, 8, 400.0, 400.0),
        "unknown": (march_date(5), None, None, None, 25.0, 25.0),
    }
