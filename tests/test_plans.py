"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from peerwatch import MERCHANT, USER, Ledger, Review
from peerwatch.catalog import JOBS
from peerwatch.plans.ledger import SCORING_INPUT_COLUMNS
from peerwatch.review.sql_jobs import BUNDLED_SQL_DIR
from peerwatch.sources.inputs import read_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("entity", [MERCHANT, USER], ids=lambda entity: entity.name)
def test_profiles_use_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of, entity
):
    plan = plan_of(entity.profiles(Review.read(spark, awkward_dir).activity))
    assert "GreaterThanOrEqual(tx_timestamp,2025-12-20T00:00)" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search(
        "tx_id|device_id|injected_scenario|channel|posted_at|signup_date", read_schemas
    )


def test_dimension_joins_do_not_force_broadcast(spark, awkward_dir, plan_of):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "Broadcast" not in plan_of(Ledger.read(spark, awkward_dir).enriched())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("entity", [MERCHANT, USER], ids=lambda entity: entity.name)
def test_sql_jobs_aggregate_payments_in_one_scan(spark, sample_dir, capsys, entity):
    session = spark.newSession()
    for name, df in read_tables(
        session, sample_dir, list(SCORING_INPUT_COLUMNS)
    ).items():
        df.createOrReplaceTempView(name)
    metrics_df = session.sql(
        (BUNDLED_SQL_DIR / f"{entity.metrics_output}.sql").read_text()
    )
    metrics_df.collect()
    metrics_df.explain()
    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*amount#", final_plan)) == 1


def test_user_metrics_sql_never_groups_by_both_day_and_merchant(
    spark, awkward_dir, plan_of
):
    session = spark.newSession()
    for name, df in read_tables(
        session, awkward_dir, list(SCORING_INPUT_COLUMNS)
    ).items():
        df.createOrReplaceTempView(name)
    plan = plan_of(
        session.sql((BUNDLED_SQL_DIR / f"{USER.metrics_output}.sql").read_text())
    )
    daily_grouping_keys = [
        keys for keys in re.findall(r"Keys \[\d+\]: .*", plan) if "day#" in keys
    ]
    assert daily_grouping_keys and not any(
        "merchant_id#" in keys for keys in daily_grouping_keys
    )


def test_case_evidence_is_limited_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(JOBS["case_evidence"](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "queue_position",
        "chronological_ids",
        "transaction_velocity",
        "point_in_time_enrichment",
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    spark, tiny_slices, awkward_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)
