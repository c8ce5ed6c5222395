"""Tests that incremental runs ingest exactly the newly added rows, regardless of timestamp."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from peerwatch.catalog import JOBS
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.specs import build_spec_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import parse_timestamp, payment, user, write_inputs, write_table
from tests.compare import assert_matches_sql
from tests.faults import Stopped, stop_after_one_commit

INCREMENTAL_TABLES = (
    "card_transactions",
    "tx_corrections",
    "user_updates",
    "tx_csv_lines",
)
INCREMENTAL_JOBS = [
    name for name in JOBS if re.search("^stream_|^incremental_|merge", name)
]
KEYED_JOBS = [
    "merge_tx_corrections",
    "user_history_merge",
    "stream_csv_upsert",
    "stream_shared_devices",
    "stream_user_sessions",
    "stream_merchant_alerts",
    "stream_burst_alerts",
]


def _run_checks_concurrently(job_names, check_job):
    """Check jobs concurrently, since a single job on tiny tables leaves cores idle."""
    with ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(check_job, name) for name in job_names}
    for name, future in futures.items():
        if future.exception():
            raise AssertionError(name) from future.exception()


def test_ingests_rows_exactly_once_when_files_are_added_rewritten_or_removed(
    spark, tmp_path
):
    def ingest():
        source_columns = {"card_transactions": ["tx_id", "posted_at"]}
        source = IncrementalBatches(
            spark, str(tmp_path / "copies"), source_columns, "posted_at"
        )
        batch_ids = source.take_evenly(str(tmp_path), 2)
        batches = [
            source.batch("card_transactions", batch_id).collect()
            for batch_id in batch_ids
        ]
        return "".join(sorted(row.tx_id for batch in batches for row in batch))

    def write_file(file_name, *payments):
        write_table(table_dir / file_name, "card_transactions", payments)

    table_dir = tmp_path / "card_transactions.parquet"
    a, b, c, d = (
        payment(f"2026-03-0{9 - days_ago}", tx_id=tx_id)
        for days_ago, tx_id in enumerate("abcd")
    )
    write_file("first.parquet", a, b)
    assert ingest() == ingest() == "ab"
    write_file("older.parquet", c, a)
    with stop_after_one_commit(), pytest.raises(Stopped):
        ingest()
    assert ingest() == "aabc"
    (table_dir / "older.parquet").unlink()
    write_file("first.parquet", d, a, a, b, b, c)
    assert ingest() == "aabbcd"


def test_incremental_run_with_late_rows_matches_full_recompute(spark, tmp_path):
    tables = generate_edge_case_tables()

    def check_job(name):
        # The base table of the correction merge is not an incremental source.
        incremental_tables = (
            INCREMENTAL_TABLES[1:]
            if name == "merge_tx_corrections"
            else INCREMENTAL_TABLES
        )
        input_dir = tmp_path / name / "in"
        output_dir = str(tmp_path / name / "out")
        for input_tables in (
            tables | {table: tables[table][::2] for table in incremental_tables},
            tables,
        ):
            result_df = JOBS[name](
                spark.newSession(), write_inputs(input_dir, **input_tables), output_dir
            )
        # Exclude previous_score, which inherently depends on batch boundaries.
        actual_df = result_df.drop("previous_score")
        sql = f"SELECT {', '.join(actual_df.columns)} FROM ({build_spec_sql(name)})"
        assert_matches_sql(actual_df, sql, str(input_dir))

    assert len(INCREMENTAL_JOBS) == 13
    _run_checks_concurrently(INCREMENTAL_JOBS, check_job)


def test_small_batch_rewrites_only_affected_keys(spark, tmp_path):
    def build_tables(num_rows):
        payments = [
            payment(
                user=f"u{n % 300}",
                merchant=f"m{n % 300}",
                tx_id=f"t{n}",
                device_id=f"d{n % 150}",
            )
            for n in range(num_rows)
        ]
        lines = [f"t{n},u,m,,1,,,," for n in range(num_rows)]
        return {
            "card_users": [user(f"u{n}") for n in range(300)],
            "merchants": [{"merchant_id": f"m{n}"} for n in range(300)],
            "card_transactions": payments,
            "tx_corrections": [
                {**row, "correction_id": n, "change_type": "upsert"}
                for n, row in enumerate(payments)
            ],
            "user_updates": [
                user(
                    f"u{n % 300}",
                    update_id=n,
                    effective_at=parse_timestamp("2026-03-01"),
                    city=f"c{n}",
                )
                for n in range(num_rows)
            ],
            "tx_csv_lines": [
                {"line_id": n, "file_name": "f", "line_no": n, "line_text": line}
                for n, line in enumerate(lines)
            ],
        }

    def check_job(name):
        job_dir, stored_counts = tmp_path / name, []
        for num_rows in (300, 301):
            input_dir = write_inputs(job_dir / "in", **build_tables(num_rows))
            JOBS[name](spark.newSession(), input_dir, str(job_dir))
            files = job_dir.glob("**/layer=*/**/*.parquet")
            stored_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        assert stored_counts[0] >= 300 and 0 < stored_counts[1] - stored_counts[0] <= 4

    _run_checks_concurrently(KEYED_JOBS, check_job)
