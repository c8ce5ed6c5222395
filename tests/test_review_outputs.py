"""Tests for review job output files and for resuming an interrupted pipeline run."""

import pytest

from peerwatch.review import full_run
from peerwatch.review.cases import injected_case_ranks, injected_case_recall
from peerwatch.review.full_run import ReviewPipeline
from peerwatch.review.outputs import OUTPUTS
from peerwatch.review.scoring import (
    merchant_risk_metrics,
    merchant_risk_scores,
    user_risk_scores,
)
from peerwatch.review.sql_jobs import BUNDLED_SQL_DIR, run_sql_files
from peerwatch.sources.csv_files import write_csv
from peerwatch.sources.inputs import read_tables
from peerwatch.sources.schemas import RAW_TABLES, SchemaError
from peerwatch.specs import build_spec_sql
from tests.builders import merchant, payment, table, user, write_inputs, write_table
from tests.compare import assert_matches_sql, read_csv_records

STAGES = ["load", "metrics", "scores", "report", "case check"]


def test_each_stage_can_read_previous_stage_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    merchant_risk_metrics(spark, awkward_dir, output_dir)
    scores_df = merchant_risk_scores(
        spark, "unused", output_dir, metrics_dir=output_dir
    )
    assert_matches_sql(scores_df, build_spec_sql("merchant_risk_scores"), awkward_dir)
    user_risk_scores(spark, awkward_dir, output_dir)
    for job in (injected_case_ranks, injected_case_recall):
        actual_df = job(spark, awkward_dir, output_dir, scores_dir=output_dir)
        assert_matches_sql(actual_df, build_spec_sql(job.__name__), awkward_dir)

    sort_columns = {
        "merchant_risk_metrics": "turnover_peer_ratio",
        "user_risk_scores": "risk_score",
    }
    for name, column in sort_columns.items():
        values = [
            float(record[column])
            for record in read_csv_records(tmp_path / f"{name}.csv")
        ]
        assert values == sorted(values, reverse=True)
    queue = read_csv_records(tmp_path / "top_risky_users.csv")
    assert [int(record["rank"]) for record in queue] == list(range(1, 21))


def test_sql_job_metrics_match_spec_sql(spark, awkward_dir, tmp_path):
    sql_files = {file.stem: file for file in BUNDLED_SQL_DIR.glob("*.sql")}
    outputs = run_sql_files(
        spark, read_tables(spark, awkward_dir, RAW_TABLES), sql_files, str(tmp_path)
    )
    assert len(outputs) == 2
    for name, output_df in outputs.items():
        assert_matches_sql(output_df, build_spec_sql(name), awkward_dir)


def test_interrupted_run_resumes_and_matches_clean_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def make_pipeline():
        return ReviewPipeline(spark, awkward_dir, str(tmp_path))

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "write_report", interrupt)
        make_pipeline().run()
    assert make_pipeline().run() == ["report", "case check"]
    assert make_pipeline().run() == []

    (tmp_path / "injected_case_ranks.parquet" / "_SUCCESS").unlink()
    pipeline = make_pipeline()
    assert pipeline.run() == ["case check"]
    for name in OUTPUTS:
        assert_matches_sql(pipeline.tables[name], build_spec_sql(name), awkward_dir)

    report_path = tmp_path / "summary_report.md"
    report_path.unlink()
    pipeline = make_pipeline()
    assert pipeline.run() == ["report", "case check"]
    lines = {
        (row.section, row.position): row.line
        for row in pipeline.tables["review_digest"].collect()
    }
    sections = ["quality", "merchants", "users"]
    sorted_keys = sorted(lines, key=lambda key: (sections.index(key[0]), key[1]))
    assert report_path.read_bytes().decode() == "".join(
        f"{lines[key]}\n" for key in sorted_keys
    )


def test_pipeline_loads_csv_and_reruns_all_stages_when_input_changes(spark, tmp_path):
    def write_input_csv(name, rows):
        short_name = name.removeprefix("card_")
        write_csv(
            table(spark, name, rows).drop("posted_at"),
            f"{tmp_path}/in/{short_name}.csv",
        )

    write_input_csv("card_users", [user()])
    write_input_csv("merchants", [merchant()])
    write_input_csv("injected_cases", [])
    for amount in ("10", "25"):
        write_input_csv("card_transactions", [payment(amount=amount)])
        pipeline = ReviewPipeline(spark, f"{tmp_path}/in", f"{tmp_path}/out", "csv")
        assert pipeline.run() == STAGES
        (record,) = read_csv_records(tmp_path / "out" / "merchant_risk_scores.csv")
        assert record["turnover"] == f"{amount}.0"
    assert ReviewPipeline(spark, f"{tmp_path}/in", f"{tmp_path}/out", "csv").run() == []


def test_pipeline_records_malformed_csv_values(spark, tmp_path, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    for name in ("card_transactions", "merchants", "injected_cases"):
        write_table(tmp_path / "in" / f"{name}.parquet", name, [])
    # The age is deliberately corrupted for the test.
    (tmp_path / "in" / "users.csv").write_text(
        "user_id,signup_date,age,city,segment,risk_profile\nu1,2020-01-01,forty,Alton,retail,low\n"
    )
    monkeypatch.setattr(full_run.Review, "of", interrupt)
    with pytest.raises(InterruptedError):
        ReviewPipeline(spark, f"{tmp_path}/in", f"{tmp_path}/out").run()
    (rejected,) = spark.read.parquet(
        f"{tmp_path}/out/rejected_values.parquet"
    ).collect()
    assert rejected == ("card_users", "u1", "age", "forty")


def test_invalid_schema_raises_before_writing_output(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    write_table(tmp_path / "in" / "merchants.parquet", "card_users", [user()])
    with pytest.raises(SchemaError, match="merchants: merchant_id is missing"):
        full_run.full_review_run(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
