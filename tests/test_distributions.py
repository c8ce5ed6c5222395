import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerwatch.operators.histogram import compute_histogram
from peerwatch.operators.quality import profile_columns, quality_summary
from peerwatch.operators.quantiles import column_quantile, exact_quantile, group_medians
from tests.builders import collect_by_key, make_df


@pytest.mark.parametrize("fraction", [0, 0.25, 0.99, 1])
def test_weighted_quantile_matches_numpy(spark, tiny_slices, fraction):
    rng = random.Random(3)
    values = [rng.choice([0.0, rng.uniform(-50, 900)]) for _ in range(701)]
    counts_df = (
        make_df(spark, "x double", [(x,) for x in [*values, None]]).groupBy("x").count()
    )
    result = exact_quantile(counts_df, [], "x", fraction, weight="count").first()
    assert result.n == 701
    assert result.quantile == pytest.approx(np.quantile(values, fraction))


@pytest.mark.parametrize("size", [2, 2001, 30_000])
@pytest.mark.parametrize("fraction", [0, 0.5, 0.99])
def test_quantile_with_sketch_pruning_is_exact(spark, size, fraction):
    rng = random.Random(size)
    amounts = [
        Decimal(rng.choice([1, rng.randrange(10**9)])) / 100 for _ in range(size)
    ]
    result = column_quantile(
        make_df(spark, "x decimal(18,2)", zip(amounts)), "x", fraction
    ).first()
    assert result.n == size
    assert result.quantile == pytest.approx(
        np.quantile(np.array(amounts, float), fraction), 1e-12
    )


def test_group_medians_average_two_middle_values(spark):
    df = make_df(
        spark, "key string, x int", [("a", 1), ("a", 9), ("a", 2), (None, 4), (None, 7)]
    )
    medians = collect_by_key(
        group_medians(df, ["key"], middle=F.col("x"), negated=-F.col("x")), "key"
    )
    assert [tuple(medians[key]) for key in ("a", None)] == [
        ("a", 2, -2),
        (None, 5.5, -5.5),
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0.0, 5.0, 10.0], 2),
        ([1.0, 1.0], 4),
        ([tenths / 10 for tenths in range(7, 908)], 30),
    ],
)
def test_histogram_matches_numpy(spark, values, bins):
    result = sorted(
        compute_histogram(
            make_df(spark, "x double", zip([*values, None])), "x", bins
        ).collect()
    )
    counts, edges = np.histogram(values, bins)
    assert [row.n for row in result] == counts.tolist()
    assert [row.bin_lower for row in result] + [result[-1].bin_upper] == edges.tolist()


def test_quality_summary_counts_duplicate_rows_with_nulls(spark):
    rows = [("a", None), ("a", None), ("a", None), ("NA", float("nan")), ("", 1.0)]
    tables = {"t": make_df(spark, "text string, x double", rows)}
    assert tuple(quality_summary(tables).first()) == ("t", 5, 2, 2, 4)
    assert tuple(collect_by_key(profile_columns(tables), "column_name")["text"]) == (
        "t",
        "text",
        5,
        0,
        3,
    )
