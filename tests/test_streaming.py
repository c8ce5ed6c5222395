"""Tests that streams match their batch results despite out-of-order data and mid-batch failures."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from peerwatch.plans.ledger import Parties
from peerwatch.specs import build_spec_sql
from peerwatch.streaming.arrivals import (
    CorrectionJoin,
    PaymentFileUpsert,
    TransactionIngest,
)
from peerwatch.streaming.merchant_signals import (
    DailyTurnover,
    MerchantAlerts,
    MerchantScores,
)
from peerwatch.streaming.user_signals import BurstAlerts, SharedDevices, UserSessions
from tests.awkward import generate_edge_case_tables
from tests.builders import parse_timestamp, parties, payment, write_table
from tests.compare import assert_matches_sql
from tests.faults import stop_after_one_commit

STREAMS = {
    "stream_ingest": TransactionIngest,
    "stream_csv_upsert": PaymentFileUpsert,
    "stream_correction_match": CorrectionJoin,
    "stream_daily_turnover": DailyTurnover,
    "stream_merchant_alerts": MerchantAlerts,
    "stream_merchant_scores": MerchantScores,
    "stream_burst_alerts": BurstAlerts,
    "stream_user_sessions": UserSessions,
    "stream_shared_devices": SharedDevices,
}


def deliver(job, source_dir, number, **tables):
    for name, rows in tables.items():
        write_table(source_dir / name / f"{number}.parquet", name, rows)
    query = job.watch(str(source_dir))
    query.awaitTermination()
    return query


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_with_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    job_cls = STREAMS[name]
    source_dir = tmp_path / "inbox"
    job_args = (
        [Parties.read(spark, awkward_dir)]
        if job_cls in (BurstAlerts, MerchantScores)
        else []
    )

    def create_job():
        return job_cls(spark, *job_args, str(tmp_path))

    tables = generate_edge_case_tables()
    batches = [
        {table: tables[table][i::2] for table in job_cls.source_tables} for i in (0, 1)
    ]
    deliver(create_job(), source_dir, 0, **batches[0])
    with stop_after_one_commit(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        deliver(create_job(), source_dir, 1, **batches[1])
    with stop_after_one_commit(), suppress(StreamingQueryException):
        deliver(create_job(), source_dir, 2)
    deliver(create_job(), source_dir, 2)
    assert_matches_sql(create_job().read(), build_spec_sql(name), awkward_dir)


def test_burst_alert_fires_on_25th_payment_and_updates_on_late_data(spark, tmp_path):
    job = BurstAlerts(spark, parties(spark), str(tmp_path))
    minutes_by_batch = [range(10, 34), [50], [1]]
    alerts = []
    for batch_id, minutes in enumerate(minutes_by_batch):
        payments = [payment(f"2026-03-01 12:{minute:02d}") for minute in minutes]
        deliver(job, tmp_path / "inbox", batch_id, card_transactions=payments)
        alerts.append(job.read().select("daily_tx_count", "reached_at").collect())
    assert alerts == [
        [],
        [(25, parse_timestamp("2026-03-01 12:50"))],
        [(26, parse_timestamp("2026-03-01 12:33"))],
    ]


def test_late_payment_merges_sessions_across_midnight(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    payments = [payment("2026-03-01 23:40"), payment("2026-03-02 00:40")]
    deliver(job, tmp_path / "inbox", 0, card_transactions=payments)
    assert job.read().count() == 2
    deliver(
        job,
        tmp_path / "inbox",
        1,
        card_transactions=[payment("2026-03-02 00:10"), payments[0]],
    )
    assert job.read().collect() == [
        (
            "u1",
            parse_timestamp("2026-03-01 23:40"),
            parse_timestamp("2026-03-02 00:40"),
            3,
            0,
            30,
        )
    ]


def test_correction_join_matches_weeks_late_data_without_state_store(spark, tmp_path):
    def make_correction(correction_id, posted_at):
        return payment(
            tx_id="old",
            posted_at=posted_at,
            correction_id=correction_id,
            change_type="upsert",
        )

    job = CorrectionJoin(spark, str(tmp_path))
    source_dir = tmp_path / "inbox"
    early = [
        make_correction(1, "2026-01-08 12:00:00"),
        make_correction(2, "2026-01-08 12:00:01"),
    ]
    deliver(
        job,
        source_dir,
        0,
        card_transactions=[payment("2026-03-01")],
        tx_corrections=early,
    )
    deliver(
        job, source_dir, 1, card_transactions=[payment("2026-01-01 12:00", tx_id="old")]
    )
    late = [
        make_correction(3, "2026-01-01 12:00:00"),
        make_correction(4, "2026-01-01 11:59:59"),
        early[0],
    ]
    query = deliver(job, source_dir, 2, tx_corrections=late)
    matches_df = job.read().select("correction_id", "delay_seconds")
    assert sorted(matches_df.collect()) == [(1, 168 * 3600), (3, 0)]
    assert query.lastProgress["stateOperators"] == []


def test_alert_is_retracted_when_decline_rate_drops_below_threshold(spark, tmp_path):
    job = MerchantAlerts(spark, str(tmp_path))
    tx_counts = []
    for batch_id, statuses in enumerate(
        [["declined"] + ["approved"] * 9, ["approved"] * 2, [None]]
    ):
        payments = [payment(status=status) for status in statuses]
        deliver(job, tmp_path / "inbox", batch_id, card_transactions=payments)
        tx_counts.append([row.tx_count for row in job.read().collect()])
    assert tx_counts == [[10] * 4, [12] * 4, []]


def test_replay_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result_df = DailyTurnover(spark, str(tmp_path)).replay(awkward_dir, batches=2)
    assert_matches_sql(result_df, build_spec_sql("stream_daily_turnover"), awkward_dir)
