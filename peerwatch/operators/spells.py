"""Time-varying totals, stored as date intervals over which the values are constant.

Each interval (or *spell*) is a row that is valid from `since` (inclusive) to `until` (exclusive).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import total

INTERVAL_COLUMNS = ("since", "until")


def sum_overlapping_intervals(
    intervals_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Split each key's overlapping intervals into disjoint ones and sum the measures in each.

    Measures must be integers or decimals; null is treated as 0. The first measure must be a
    positive count, and intervals where it sums to zero are dropped. Null keys form their own group.

    Each interval becomes a delta on its start date and the negated delta on its end date, so cost
    does not depend on interval length. Deltas are pre-aggregated before the shuffle, leaving one
    row per date even for hot keys.
    """
    start_delta = F.struct("since", *measures)
    end_delta = F.struct(
        F.col("until").alias("since"), *[(-F.col(m)).alias(m) for m in measures]
    )
    deltas_df = intervals_df.select(*keys, F.inline(F.array(start_delta, end_delta)))
    daily_deltas_df = deltas_df.groupBy(*keys, "since").agg(
        *[total(name).alias(name) for name in measures]
    )
    date_window = Window.partitionBy(*keys).orderBy("since")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = [
        F.sum(name).over(cumulative_window).alias(name) for name in measures
    ]
    totals_df = daily_deltas_df.select(
        *keys, "since", F.lead("since").over(date_window).alias("until"), *running_sums
    )
    return totals_df.where(F.col(measures[0]) > 0)


def explode_interval_dates(intervals_df: DataFrame, date_col: str) -> DataFrame:
    """Explode each interval into one row per date, with the date in `date_col`."""
    dates = F.explode(F.sequence("since", F.date_sub("until", 1)))
    return intervals_df.withColumn(date_col, dates).drop(*INTERVAL_COLUMNS)
