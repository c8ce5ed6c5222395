"""Trailing window totals and as-of joins."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from peerwatch.functions.times import epoch_micros
from peerwatch.operators.ordered import (
    GroupOrder,
    WindowFunction,
    max_preceding,
    last_non_null,
    min_among_ties,
    running_sum,
)


@dataclass(frozen=True)
class TrailingSum:
    """The sum of an integer or decimal `value` over a trailing window of length `span`."""

    value: Column
    span: timedelta


def with_trailing_totals(
    df: DataFrame, key: str, time: str, totals: Mapping[str, TrailingSum]
) -> DataFrame:
    """Add per-key totals over the trailing window (time - span, time]."""
    return fit_trailing_totals(df, key, time, totals)(df)


def fit_trailing_totals(
    source: DataFrame,
    key: str,
    time: str,
    totals: Mapping[str, TrailingSum],
    row_id: str | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a `with_trailing_totals` transform for DataFrames that only add columns to `source`.

    A sliding frame would re-aggregate the whole window for every row, which is quadratic for
    high-volume keys. Instead, each total is the current running sum minus the running sum one span
    earlier. For a hot key, the earlier sum may be in another slice, so each row also emits a
    retraction row one span later that subtracts its value.

    If a unique `row_id` is given to break timestamp ties, the same pass also adds `previous_time`,
    the timestamp of the previous row for the key.
    """
    spans_micros = {
        name: total.span // timedelta(microseconds=1) for name, total in totals.items()
    }
    delay = F.col("_delay")

    def add_retractions(df: DataFrame, needs_retraction: Column) -> DataFrame:
        all_delays = F.lit([0, *sorted(set(spans_micros.values()))])
        delays = F.explode(F.when(needs_retraction, all_delays).otherwise(F.lit([0])))
        return df.withColumn("_delay", delays).withColumn(
            "_at", epoch_micros(time) + delay
        )

    order = GroupOrder.fit(add_retractions(source, F.lit(True)), [key], ["_at"])
    is_hot = order.is_hot()

    def trailing_sum(value: Column, span: int) -> WindowFunction:
        running_total = running_sum(
            F.when(delay == 0, value).when(delay == span, -value)
        )

        def sum_within_slice(window: WindowSpec) -> Column:
            expired_sum = F.sum(value).over(
                window.rangeBetween(Window.unboundedPreceding, -span)
            )
            return running_total.within(window) - F.coalesce(
                F.when(~is_hot, expired_sum), F.lit(0)
            )

        return replace(running_total, within=sum_within_slice)

    functions = {
        name: trailing_sum(totals[name].value, span)
        for name, span in spans_micros.items()
    }
    if row_id:
        functions["previous_time"] = max_preceding(F.when(delay == 0, F.col(time)))
        functions["_first_id"] = min_among_ties(F.when(delay == 0, F.col(row_id)))

    def add_totals(df: DataFrame) -> DataFrame:
        totals_df = order.with_columns(
            add_retractions(df, is_hot), add_retractions(source, is_hot), **functions
        )
        if row_id:
            tied_previous_time = F.when(F.col(row_id) > F.col("_first_id"), F.col(time))
            totals_df = totals_df.withColumn(
                "previous_time", F.coalesce(tied_previous_time, "previous_time")
            )
        return totals_df.where(delay == 0).drop("_delay", "_at", "_first_id")

    return add_totals


def join_as_of(
    df: DataFrame, versions_df: DataFrame, key: str, time: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key as of its timestamp, dropping unmatched rows.

    A null `valid_from` means the version has no lower time bound. Rows and versions are unioned
    into a single timeline, so no row is ever paired with more than one version.
    """
    attribute_cols = [
        name for name in versions_df.columns if name not in (key, valid_from)
    ]
    events_df = df.withColumns({"_at": F.col(time), "_is_row": F.lit(True)})
    changes_df = versions_df.select(
        key,
        F.col(valid_from).alias("_at"),
        F.lit(False).alias("_is_row"),
        F.struct(*attribute_cols).alias("_version"),
    )
    timeline_df = events_df.unionByName(changes_df, allowMissingColumns=True)
    order = GroupOrder.fit(timeline_df, [key], ["_at", "_is_row"])
    filled_df = order.with_columns(timeline_df, _version=last_non_null("_version"))
    matched_df = filled_df.where(F.col("_is_row") & F.col("_version").isNotNull())
    return matched_df.select(*df.columns, "_version.*")
