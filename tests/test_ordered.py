"""Tests that sliced windows match native window functions and split hot keys across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peerwatch.operators.ordered import (
    MIN_SLICE_SETTING,
    GroupOrder,
    lead,
    group_sum,
    last_non_null,
    lag,
    rank,
    running_sum,
)
from peerwatch.operators.trailing import (
    TrailingSum,
    fit_trailing_totals,
    join_as_of,
    with_trailing_totals,
)
from tests.builders import make_df
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one null) and many ties on one value."""
    rng = random.Random(5)
    keys = ["hot"] * 8 + [None] * 6 + list("abcdef")
    records = [
        (rng.choice(keys), rng.choice([7, 7, None, rng.randrange(40)]), row_id)
        for row_id in range(900)
    ]
    return make_df(spark, "key string, value bigint, id bigint", records)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_and_sums_with_ties(rows, keys):
    order = GroupOrder.fit(rows, keys, ["value"])
    assert order.cuts is not None
    window = Window.partitionBy(*keys)
    expected_df = rows.select(
        "*",
        F.rank().over(window.orderBy("value")),
        F.sum("id").over(window.orderBy("value")),
        F.sum("id").over(window),
    )
    actual_df = order.with_columns(
        rows, place=rank(), so_far=running_sum("id"), all=group_sum("id")
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_lag_lead_and_last_non_null_cross_slice_boundaries(rows):
    sparse_id = F.when(F.col("id") % 97 == 0, F.col("id"))
    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = rows.select(
        "*",
        F.lag("id").over(window),
        F.lead("id").over(window),
        F.last(sparse_id, True).over(window),
    )
    actual_df = GroupOrder.fit(rows, ["key"], ["value", "id"]).with_columns(
        rows, before=lag("id"), after=lead("id"), marker=last_non_null(sparse_id)
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_slice_boundaries_fitted_on_other_data_do_not_affect_results(rows):
    order = GroupOrder.fit(
        rows.withColumn("id", F.col("id") * 3 - 1000), ["key"], ["id"]
    )
    expected_df = rows.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        order.with_columns(rows, place=rank()).collect(), expected_df.collect()
    )


def test_duplicate_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_SETTING, "2")
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    value = F.when(F.col("id") % 5 < 3, 0).otherwise(F.col("id")).alias("value")
    skewed_df = session.range(0, 40_000, numPartitions=64).select(value)
    ranked_df = GroupOrder.fit(skewed_df, [], ["value"]).with_columns(
        skewed_df, place=rank()
    )
    partition_counts_df = (
        ranked_df.where("place > 0")
        .groupBy(F.spark_partition_id())
        .count()
        .toDF("task", "rows")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        <= 3 * 40_000 / 16
    )


def test_balanced_groups_are_not_sliced(spark):
    balanced_df = spark.range(5000).withColumn("key", F.col("id") % 1000)
    assert GroupOrder.fit(balanced_df, ["key"], ["id"]).cuts is None


@pytest.mark.parametrize("distinct_values", [1, 20_000])
def test_hot_key_is_spread_across_partitions(spark, distinct_values):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "id < 0 AS key", f"id % {distinct_values} AS value"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = GroupOrder.fit(skewed_df, ["key"], ["value"]).with_columns(
            skewed_df, place=rank()
        )
        partition_counts = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("place") > 0))
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_counts) == 4
    assert max(count for _, count in partition_counts) < 12_000


def test_trailing_totals_match_brute_force(spark):
    rng = random.Random(2)
    start = datetime(2026, 3, 8)
    events = [
        (
            row_id,
            rng.choice("hhhhhab"),
            start + timedelta(minutes=10 * rng.randrange(60)),
        )
        for row_id in range(400)
    ]
    spans = {"short": timedelta(minutes=10), "long": timedelta(hours=3)}

    def compute_expected_totals(key, end):
        key_events = [
            (row_id, time) for row_id, event_key, time in events if event_key == key
        ]
        return [
            sum(row_id for row_id, time in key_events if end - span < time <= end)
            for span in spans.values()
        ]

    expected = [
        (row_id, key, time, *compute_expected_totals(key, time))
        for row_id, key, time in events
    ]
    totals = {name: TrailingSum(F.col("id"), span) for name, span in spans.items()}
    df = make_df(spark, "id bigint, key string, time timestamp_ntz", events)
    assert_same_rows(
        with_trailing_totals(df, "key", "time", totals).collect(), expected
    )


def test_as_of_join_selects_version_effective_at_event_time(spark):
    events_df = make_df(
        spark, "key string, at int", [("a", 1), ("a", 5), ("a", 9), ("b", 1), ("b", 2)]
    )
    versions_df = make_df(
        spark,
        "key string, since int, name string",
        [("a", None, "old"), ("a", 5, None), ("b", 2, "x")],
    )
    assert_same_rows(
        join_as_of(events_df, versions_df, "key", "at", "since").collect(),
        [("a", 1, "old"), ("a", 5, None), ("a", 9, None), ("b", 2, "x")],
    )


def test_previous_time_handles_ties_across_partitions(spark):
    hours = [0, 1, 1, 1, 1, 2, 5, 5, 9]
    events = [(i, "hot", datetime(2026, 3, 1, hours[i % 9])) for i in range(180)]
    events += [
        (200 + i, "cold", datetime(2026, 3, 1, hour))
        for i, hour in enumerate((4, 3, 4))
    ]
    df = make_df(spark, "id int, key string, time timestamp_ntz", events)
    totals = {"recent": TrailingSum(F.lit(1), timedelta(hours=1))}
    actual_df = fit_trailing_totals(df, "key", "time", totals, "id")(df)
    expected, last_time_by_key = {}, {}
    for row_id, key, time in sorted(events, key=lambda row: (row[2], row[0])):
        expected[row_id], last_time_by_key[key] = last_time_by_key.get(key), time
    assert dict(actual_df.select("id", "previous_time").collect()) == expected
