import pytest

from peerwatch.catalog import JOBS
from peerwatch.cli import main
from tests.builders import merchant, payment, user, write_inputs
from tests.compare import read_csv_records


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        ("daily_turnover", "amount", "10.0"),
        ("data_quality_summary", "table", "card_users"),
    ],
)
def test_run_saves_result(spark, tmp_path, job, column, value):
    input_dir = write_inputs(tmp_path / "in", card_transactions=[payment()])
    main(["run", job, input_dir, str(tmp_path), "--format", "csv"])
    assert read_csv_records(tmp_path / f"{job}.csv")[0][column] == value


def test_run_supports_saved_intermediate_results_and_custom_sql(spark, tmp_path):
    case = {"object_type": "merchant", "object_id": "m1"}
    tables = {
        "card_users": [user()],
        "merchants": [merchant()],
        "injected_cases": [case],
    }
    night_payments = [payment("2026-03-01 03:00")]
    full_dir = write_inputs(
        tmp_path / "full", card_transactions=night_payments, **tables
    )
    no_payments_dir = write_inputs(tmp_path / "bare", **tables)
    output_dir = str(tmp_path)
    main(["run", "merchant_risk_metrics", full_dir, output_dir])
    main(["run", "user_risk_scores", full_dir, output_dir])
    main(
        [
            "run",
            "merchant_risk_scores",
            no_payments_dir,
            output_dir,
            "--metrics-dir",
            output_dir,
        ]
    )
    main(
        [
            "run",
            "injected_case_ranks",
            no_payments_dir,
            output_dir,
            "--scores-dir",
            output_dir,
        ]
    )
    assert (
        read_csv_records(tmp_path / "injected_case_ranks.csv")[0]["risk_score"]
        == "15.0"
    )

    (tmp_path / "mine.sql").write_text("SELECT count(*) AS n FROM injected_cases")
    main(
        [
            "run",
            "run_sql_jobs",
            full_dir,
            output_dir,
            "--sql",
            f"labels={tmp_path}/mine.sql",
        ]
    )
    assert read_csv_records(tmp_path / "labels.csv") == [{"n": "1"}]
    main(
        [
            "run",
            "load_inferred_tables",
            full_dir,
            output_dir,
            "--csv",
            f"counts={tmp_path}/labels.csv",
        ]
    )
    assert spark.table("counts").collect() == [(1,)]


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "daily_turnover", "in", "out", "--scores-dir", "saved"])
    assert "daily_turnover takes no scores_dir" in capsys.readouterr().err
