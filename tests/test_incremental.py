"""Tests for incremental tables with replayed, out-of-order and interrupted batches."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from peerwatch import MERCHANT
from peerwatch.incremental.corrections import TransactionStore
from peerwatch.incremental.merchant_days import (
    MerchantDailyStore,
    incremental_merchant_days,
)
from peerwatch.incremental.rolling_scores import RollingUserScores, TrailingWindowStore
from peerwatch.incremental.score_history import CaseTable, backfill
from peerwatch.incremental.user_history import UserHistory
from peerwatch.sources.snapshots import DatePartitionedTable
from tests.builders import (
    parse_timestamp,
    make_df,
    ledger,
    parties,
    payment,
    table,
    user,
    write_inputs,
)
from tests.faults import Stopped, stop_after_one_commit


def test_stale_correction_does_not_restore_deleted_payment(spark, tmp_path):
    def make_correction(correction_id, change_type, posted_at, tx_id="gone"):
        row = payment(
            tx_id=tx_id,
            posted_at=posted_at,
            correction_id=correction_id,
            change_type=change_type,
        )
        return table(spark, "tx_corrections", [row])

    store = TransactionStore(spark, str(tmp_path))
    store.start(
        table(
            spark,
            "card_transactions",
            [payment(tx_id="gone"), payment(tx_id="kept")] * 2,
        )
    )
    store.merge(make_correction(1, "delete", "2026-03-09"), batch=0)
    store.merge(make_correction(2, "upsert", "2026-03-05"), batch=1)
    store.merge(make_correction(3, "delete", "2026-03-09", tx_id="kept"), batch=1)
    assert [(row.tx_id, row.correction_id) for row in store.read().collect()] == [
        ("kept", None)
    ]


def test_backdated_update_turns_noop_update_into_new_version(spark, tmp_path):
    def make_city_update(update_id, timestamp, city):
        return table(
            spark,
            "user_updates",
            [
                user(
                    update_id=update_id,
                    effective_at=parse_timestamp(timestamp),
                    city=city,
                )
            ],
        )

    def get_city_history():
        return [row.city for row in history.read().orderBy("version_no").collect()]

    history = UserHistory(spark, str(tmp_path))
    history.start(table(spark, "card_users", [user(city="Alton")]))
    history.merge(make_city_update(1, "2026-03-01", "Alton"), batch=0)
    assert get_city_history() == ["Alton"]
    with stop_after_one_commit(), pytest.raises(Stopped):
        history.merge(make_city_update(2, "2026-02-01", "Brim"), batch=1)
    history.merge(make_city_update(2, "2026-02-01", "Brim"), batch=1)
    assert get_city_history() == ["Alton", "Brim", "Alton"]
    history.merge(make_city_update(3, "2026-02-01", "Alton"), batch=2)
    assert get_city_history() == ["Alton"]


def test_late_rows_update_daily_totals_exactly_once_after_interruption(spark, tmp_path):
    def add_batch(batch_id, *payments):
        MerchantDailyStore(spark, str(tmp_path)).add(
            table(spark, "card_transactions", payments), batch_id
        )

    add_batch(0, payment("2026-03-01", "u1"), payment("2026-03-02", "u1"))
    late_payments = [
        payment("2026-03-01", user_id, posted_at="2026-03-09")
        for user_id in ("u1", "u2", None)
    ]
    with stop_after_one_commit(), pytest.raises(Stopped):
        add_batch(1, *late_payments)
    add_batch(1, *late_payments)
    add_batch(1, *late_payments)
    daily_df = MerchantDailyStore(spark, str(tmp_path)).read().orderBy("tx_date")
    assert daily_df.select("tx_count", "turnover", "unique_users").collect() == [
        (4, 40, 2),
        (1, 10, 1),
    ]


def test_incremental_run_adds_only_new_postings(spark, tmp_path):
    payments = []
    for posting_dates in ([], ["2026-03-01", "2026-03-02"], [], ["2026-03-03"]):
        payments += [
            payment("2026-03-01", posted_at=posted_at) for posted_at in posting_dates
        ]
        input_dir = write_inputs(tmp_path / "in", card_transactions=payments)
        daily_df = incremental_merchant_days(spark, input_dir, str(tmp_path), batches=2)
        assert sum(row.tx_count for row in daily_df.collect()) == len(payments)


def test_null_posted_at_raises_error(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, card_transactions=[payment(), {**payment(), "posted_at": None}]
    )
    with pytest.raises(ValueError, match="1 rows have no posted_at"):
        incremental_merchant_days(spark, input_dir)


def test_refresh_expires_old_dates_and_retains_previous_score(spark, tmp_path):
    known_parties = parties(spark, [user("leaves"), user("stays"), user("joins")])
    batches = [
        [payment("2026-01-01 12:00", "leaves"), payment("2026-01-02 03:00", "stays")],
        [payment("2026-04-02 12:00", "joins"), payment("2026-02-01 12:00", "stays")],
    ]
    for batch_id in (0, 1, 1):
        scores = RollingUserScores(spark, str(tmp_path), known_parties)
        scores.refresh(table(spark, "card_transactions", batches[batch_id]), batch_id)
    scores_df = (
        scores.read().orderBy("user_id").select("user_id", "tx_count", "previous_score")
    )
    assert scores_df.collect() == [("joins", 1, None), ("stays", 2, 16.0)]


def test_counterparty_counts_once_until_latest_transaction_expires(spark, tmp_path):
    store = TrailingWindowStore(
        spark, str(tmp_path), MERCHANT, parties(spark, [user("a"), user("b")])
    )
    batches = [
        [payment("2026-01-01", "a"), payment("2026-01-05", "b")],
        [payment("2026-02-01", "a"), payment("2026-01-02", "b")],
        [payment("2026-04-06", "stranger")],
        [payment("2026-03-01", "b"), payment("2026-01-03", "b")],
    ]
    states = []
    for batch_id, payments in enumerate(batches):
        store.add(table(spark, "card_transactions", payments), batch_id)
        states.append(store.scores().select("tx_count", "unique_users").first())
    assert states == [(2, 2), (4, 2), (1, 1), (2, 2)]


def test_backfill_rerun_overwrites_only_requested_partition(spark, tmp_path):
    history = DatePartitionedTable(spark, str(tmp_path), "as_of_date")
    dates = [date(2026, 3, 1), date(2026, 3, 8)]
    backfill(ledger(spark, [payment()]), dates, history)
    backfill(ledger(spark, [payment(), payment()]), dates[1:], history)
    counts_df = (
        history.read()
        .where(F.col("object_type") == "user")
        .select("as_of_date", "tx_count")
    )
    assert sorted(counts_df.collect()) == [(dates[0], 1), (dates[1], 2)]


def test_case_is_opened_cleared_and_reopened(spark, tmp_path):
    def apply_scores(day, *scores):
        schema = (
            "object_type string, object_id string, risk_score double, risk_level string"
        )
        scores_df = make_df(spark, schema, [("user", "u1", *score) for score in scores])
        cases = CaseTable(spark, str(tmp_path))
        cases.apply_run(scores_df, date(2026, 3, day))
        return tuple(cases.read().first())[4:]

    assert apply_scores(1, (80.0, "high")) == (1, 80, 0, "open")
    assert apply_scores(8) == (1, 80, 0, "cleared")
    assert apply_scores(15, (45.0, "medium")) == (2, 80, 1, "open")
    assert apply_scores(15, (45.0, "medium")) == (2, 80, 1, "open")
    assert apply_scores(22, (5.0, "low")) == (2, 80, 1, "cleared")
    with pytest.raises(ValueError, match="later"):
        apply_scores(2)
