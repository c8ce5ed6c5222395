"""Tests for snapshot tables, the commit journal and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from peerwatch.sources.files import Journal
from peerwatch.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from peerwatch.sources.snapshots import DatePartitionedTable, KeyedTable, SnapshotTable
from tests.builders import make_df

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
FRIDAY = date(2026, 3, 6)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_appends_are_idempotent_in_any_order(spark, tmp_path):
    for batch_id in (2, 0, 2, 1, 0):
        SnapshotTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    table = SnapshotTable(spark, str(tmp_path))
    assert ids(table.read()) == [0, 1, 2]
    assert table.last_batch == 2 and not table.includes(3)


def test_failed_replace_preserves_last_committed_snapshot(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(2), 0)
    failing_df = spark.range(100).where(
        F.assert_true(F.col("id") < 99, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        SnapshotTable(spark, str(tmp_path)).replace(failing_df, 1)
    table = SnapshotTable(spark, str(tmp_path))
    assert ids(table.read()) == [0, 1] and not table.includes(1)


def test_reader_sees_commits_from_another_instance(spark, tmp_path):
    reader = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reader.read()
    SnapshotTable(spark, str(tmp_path)).append(spark.range(3))
    assert ids(reader.read()) == [0, 1, 2]


def test_replace_dates_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_dated_df(*rows):
        return make_df(spark, "day date, id int", rows)

    table = DatePartitionedTable(spark, str(tmp_path), "day")
    table.append(make_dated_df((MONDAY, 1), (TUESDAY, 2)))
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace_dates([TUESDAY], make_dated_df((TUESDAY, 3), (FRIDAY, 4)))
    assert ids(table.read()) == [1, 3, 4]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert not set(monday_files) & set(table.read([TUESDAY]).inputFiles())

    table.replace_dates([MONDAY, FRIDAY], make_dated_df())
    assert table.dates == {TUESDAY} and len(table.live_folders) == 1


def test_compaction_does_not_restore_dropped_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(DatePartitionedTable, "FOLD_AT", 2)
    table = DatePartitionedTable(spark, str(tmp_path), "day")
    table.append(make_df(spark, "day date, id int", [(MONDAY, 1), (TUESDAY, 2)]))
    table.replace_dates([MONDAY], make_df(spark, "day date, id int", [(TUESDAY, 3)]))
    assert ids(table.read()) == [2, 3]
    assert table.dates == {TUESDAY} and len(table.live_folders) == 1


def test_upserts_compact_layers_and_keep_latest_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD_AT", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id in range(10):
        key = batch_id % 4
        expected[key] = [(key, batch_id * 10 + i) for i in range(1 + batch_id % 3)]
        table.upsert(make_df(spark, "key int, id int", expected[key]), batch_id)
    assert sorted(table.read().collect()) == sorted(sum(expected.values(), []))
    assert (
        sorted(table.read(matching=make_df(spark, "key int", [(1,)])).collect())
        == expected[1]
    )
    assert len(table.live_folders) == 2


def test_tombstones_are_retained_until_full_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "FOLD_AT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], value_column="id")

    def upsert_each(*rows):
        for row in rows:
            table.upsert(make_df(spark, "key int, id int", [row]))

    upsert_each((1, 10), (2, 20), (2, 21), (2, 22), (1, None), (2, 23))
    assert len(table.live_folders) == 2 and ids(table.read()) == [23]
    assert table.read(matching=make_df(spark, "key int", [(1,)])).isEmpty()
    upsert_each((2, None), (3, 30))
    assert spark.read.parquet(*table.live_folders).select("key", "id").collect() == [
        (3, 30)
    ]


def _count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return _count_shuffled_rows(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = plan.children()
    return written + sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    "key_bytes", [0, 1000], ids=["shuffled keys", "broadcast keys"]
)
def test_key_lookup_does_not_shuffle_unmatched_buckets(
    spark, tmp_path, monkeypatch, key_bytes
):
    monkeypatch.setattr(KeyedTable, "MAX_BROADCAST_KEY_BYTES", key_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(session, str(tmp_path), ["id"])
    for version, row_count in enumerate((40_000, 20_000, 10_000)):
        table.upsert(session.range(row_count).withColumn("version", F.lit(version)))
    matched_df = table.read(matching=session.range(5, 40_000, 15_000))
    assert sorted(matched_df.collect()) == [(5, 2), (15_005, 1), (30_005, 0)]
    assert _count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan()) < 200


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark.range(3), "loop")
    first_file = Path(checkpoint.rows.inputFiles()[0].removeprefix("file:"))
    checkpoint.advance(checkpoint.rows.where("id > 0"))
    assert not first_file.exists() and ids(checkpoint.rows) == [1, 2]


def test_journal_rejects_concurrent_writer(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    for number in range(11):
        first_writer.record({"number": number})
    with pytest.raises(FileExistsError):
        second_writer.record({})
    assert Journal(spark, str(tmp_path)).latest == {"number": 10}


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        file = Path(
            materialize(spark.range(3), "brief").inputFiles()[0].removeprefix("file:")
        )
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING)) and file.exists()
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
