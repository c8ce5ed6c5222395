"""Tests for reading large CSV files in input splits. The edge-case strings are synthetic."""

import csv
import random

import pytest

from peerwatch.sources.csv_files import read_csv_text


@pytest.fixture
def tiny_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_file_with_quoted_newlines_is_read_in_multiple_partitions(
    tiny_ranges, tmp_path, ending
):
    rng, file = random.Random(8), tmp_path / "t.csv"
    tokens = ["a", "é", ",", '"', '""', "\n", "\n\n", "\r\n", " ", "\\", '",']
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=5)) for _ in range(2))]
        for n in range(400)
    ]
    rows[50][1] = "a field longer than several ranges\n" * 90
    rows[100:250] = [[str(n), "plain", "text"] for n in range(100, 250)]
    rows.append(["id", "one", "other"])
    with file.open("w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=ending).writerows([rows[-1], *rows[:300], []])
        out.write(f'400,a 5" disk,7"{ending}')
        csv.writer(out, lineterminator=ending).writerows(rows[300:])

    df = read_csv_text(tiny_ranges, str(file))
    assert df.rdd.getNumPartitions() > 10
    assert sorted(map(list, df.collect())) == sorted(
        [*rows, ["400", 'a 5" disk', '7"']]
    )


def test_resolves_header_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b.c\n1,2\n")
    (tmp_path / "2.csv").write_text('\nextra,"b.c",a\nx,4,3')
    df = read_csv_text(spark, str(tmp_path), ["a", "b.c", "extra"], optional=["extra"])
    assert sorted(df.collect()) == [("1", "2", None), ("3", "4", "x")]


@pytest.mark.parametrize("rows_per_task", [30, 170])
def test_parses_headers_and_records_across_block_boundaries(
    tiny_ranges, tmp_path, rows_per_task
):
    tiny_ranges.conf.set("spark.peerwatch.rowsPerTask", rows_per_task)
    rng = random.Random(3)
    tokens = ["a", ",", '"', "\n", "\n\n", "\r\n", '",']
    rows = [[str(n), "".join(rng.choices(tokens, k=4))] for n in range(150)]
    rows[20][1] = "long\n" * 200
    rows[80:140] = [[str(n), "plain"] for n in range(80, 140)]
    for file_name, file_rows in {"1.csv": rows[:70], "2.csv": rows[70:]}.items():
        with (tmp_path / file_name).open("w", newline="") as out:
            csv.writer(out).writerows([*[[]] * 40, ["id", "text"], *file_rows])

    df = read_csv_text(tiny_ranges, str(tmp_path))
    assert sorted(map(list, df.collect())) == sorted(rows)
