from datetime import datetime

import pytest
from pyspark.sql import functions as F

from peerwatch.functions.csv_text import split_record, unquoted
from peerwatch.functions.numbers import (
    ratio,
    ratio_or_zero,
    round_half_away,
    round_half_even,
)
from peerwatch.functions.times import epoch_micros, seconds_between, whole_second_text
from tests.builders import make_df


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("numerator", "denominator", "places", "expected"),
    [
        (1, 32, 4, 0.0313),
        (-1, 32, 4, -0.0313),
        (6, 49, 4, 0.1224),
        (0.15, 6, 2, 0.03),
        (1.005, 1, 2, 1.01),
        (70_000_000_000_000.25, 1, 2, 70_000_000_000_000.25),
    ],
)
def test_metrics_round_exact_ties_away_from_zero(
    spark, numerator, denominator, places, expected
):
    quotient = ratio(F.lit(numerator), F.lit(denominator))
    assert evaluate_column(spark, round_half_away(quotient, places)) == expected


def test_scores_round_ties_to_even(spark):
    rounded = F.array(
        *[round_half_even(F.lit(score), 1) for score in (24.25, 24.75, 39.96)]
    )
    assert evaluate_column(spark, rounded) == [24.2, 24.8, 40.0]


def test_undefined_ratios(spark):
    assert evaluate_column(spark, ratio(F.lit(1), F.lit(0))) is None
    assert evaluate_column(spark, ratio_or_zero(F.lit(1), F.lit(0))) == 0
    assert evaluate_column(spark, ratio_or_zero(F.lit(None), F.lit(2))) == 0


def test_time_functions_ignore_dst_transition(spark):
    timestamps = (datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 2, 30, 0, 250))
    row = (
        make_df(spark, "before timestamp_ntz, skipped timestamp_ntz", [timestamps])
        .select(
            seconds_between("before", "skipped").cast("string"),
            whole_second_text("skipped"),
            epoch_micros("skipped"),
        )
        .first()
    )
    assert tuple(row) == ("3600.000250", "2026-03-08 02:30:00", 1_772_937_000_000_250)


def test_split_record_preserves_very_long_quoted_field(spark):
    text = 'say "hi", ' * 50_000
    record = 'a,"' + text.replace('"', '""') + '"'
    fields_df = make_df(spark, "line string", [(record,)]).select(
        F.transform(split_record(F.col("line"), 2), unquoted)
    )
    assert fields_df.first()[0] == ["a", text]
