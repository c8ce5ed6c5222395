"""Tests that task count, not task size, scales with row count, without changing results."""

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from peerwatch.catalog import JOBS
from peerwatch.models import training
from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.quality import profile_columns, quality_summary
from peerwatch.sources.schemas import RAW_TABLES, TABLES
from peerwatch.specs import build_spec_sql
from tests.builders import collect_by_key, merchant, payment, user, write_inputs
from tests.compare import assert_matches_sql
from tests.effort import large_scale_session, max_avg_rows_per_task, measure_shuffles


def test_inferred_schema_load_counts_distinct_values_in_small_tasks(spark, tmp_path):
    lines = [f"{i},{'NA' if i % 4 == 0 else i % 2}" for i in range(12_000)]
    (tmp_path / "things.csv").write_text("\n".join(["thing.id,kind", *lines]))
    summary_df = JOBS["load_inferred_tables"](large_scale_session(spark), str(tmp_path))
    assert max_avg_rows_per_task(measure_shuffles(summary_df)) <= 1000
    assert sorted(summary_df.collect()) == [
        ("things", "kind", "double", 12_000, 3000, 2, 6000),
        ("things", "thing.id", "bigint", 12_000, 0, 12_000, sum(range(12_000))),
    ]


def test_skewed_float_column_profile_is_consistent_at_scale(spark):
    def profile_floats(session):
        rare_values = F.array(F.lit(-0.0), F.lit(float("nan")), F.lit(None), F.lit(1.5))
        value = F.when(
            F.col("id") < 4, F.get(rare_values, F.col("id").cast("int"))
        ).otherwise(0.0)
        df = session.range(3000).select(value.alias("x"))
        return collect_by_key(profile_columns({"t": df}), "column_name")["x"]

    assert (
        profile_floats(large_scale_session(spark))
        == profile_floats(spark)
        == ("t", "x", 3000, 2, 3)
    )


def test_explicit_schema_load_counts_distinct_values_in_small_tasks(spark, tmp_path):
    for name in RAW_TABLES:
        row_count = 6000 if name == "injected_cases" else 0
        lines = [",".join(TABLES[name]), *(f"user,u{i}," for i in range(row_count))]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    summary_df = JOBS["load_csv_tables"](large_scale_session(spark), str(tmp_path))
    assert max_avg_rows_per_task(measure_shuffles(summary_df)) <= 1000
    assert sorted(row[1:] for row in summary_df.collect() if row.row_count) == [
        ("object_id", 6000, 0, 6000),
        ("object_type", 6000, 0, 1),
        ("scenario", 6000, 6000, 0),
    ]


def test_multiline_csv_is_loaded_in_small_tasks(spark, tmp_path):
    # The IDs with embedded newlines are synthetic test data.
    ids = [f"u{i}" if i % 7 else f"u\n{i}" for i in range(6000)]
    for name in RAW_TABLES:
        records = [
            f'user,"{object_id}",' for object_id in ids if name == "injected_cases"
        ]
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([",".join(TABLES[name]), *records])
        )
    session = large_scale_session(spark)
    JOBS["load_csv_tables"](session, str(tmp_path))
    loaded_df = session.table("injected_cases")
    rows_per_file_df = (
        loaded_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) <= 1500
    assert sorted(row.object_id for row in loaded_df.collect()) == sorted(ids)


def test_dashboard_tasks_are_sized_for_all_16_grouping_sets(spark, tmp_path):
    user_ids = [f"u{i}" for i in range(1000)]
    payments = [payment(user=user_id) for user_id in user_ids]
    input_dir = write_inputs(
        tmp_path,
        card_transactions=payments,
        card_users=map(user, user_ids),
        merchants=[merchant()],
    )
    totals_df = JOBS["dashboard_totals"](large_scale_session(spark), input_dir)
    assert (1000, 16) in measure_shuffles(totals_df)
    assert_matches_sql(totals_df, build_spec_sql("dashboard_totals"), input_dir)


@pytest.mark.parametrize("groups", [1, 1000], ids=["a hot group", "small groups"])
def test_group_ranking_scales_task_count_with_row_count(spark, groups):
    df = (
        large_scale_session(spark).range(20_000).withColumn("key", F.col("id") % groups)
    )
    ranked_df = GroupOrder.fit(df, ["key"], ["id"]).with_columns(df, place=rank())
    assert max_avg_rows_per_task(measure_shuffles(ranked_df)) <= 1000
    assert all(row.place == row.id // groups + 1 for row in ranked_df.collect())


def test_classifier_is_fitted_on_all_rows_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    partition_sizes = []
    original_fit = training.fit_saved_model

    def measure_and_fit(stages, df, path):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(stages, df, path)

    monkeypatch.setattr(training, "fit_saved_model", measure_and_fit)
    range_df = large_scale_session(spark).range(6000, numPartitions=1)
    train_df = range_df.selectExpr(
        "id % 2 AS x", "id % 2 = 1 AS is_odd", "false AS is_holdout"
    )
    tree = DecisionTreeClassifier()
    model_path = str(tmp_path / "model")
    scored_df = training.fit_and_predict_probability(
        train_df, "is_odd", ["x"], tree, model_path
    )
    assert partition_sizes == [1000] * 6
    assert scored_df.where("probability != x").isEmpty()


def test_duplicate_count_uses_small_tasks_and_preaggregates_hot_key(spark):
    range_df = large_scale_session(spark).range(30_000)
    skewed_df = range_df.selectExpr(
        "if(id < 10000, id % 9000, NULL) AS number", "'x' AS text"
    )
    summary_df = quality_summary({"t": skewed_df})
    shuffles = measure_shuffles(summary_df)
    assert max_avg_rows_per_task(shuffles) <= 1000
    assert max(shuffle.rows for shuffle in shuffles) <= 10_000
    assert summary_df.collect() == [("t", 30_000, 2, 30_000 - 9001, 20_000)]
