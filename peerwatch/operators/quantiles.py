"""Exact order statistics that, unlike Spark's `percentile`, spread a large group across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, clamp
from peerwatch.operators.ordered import GroupOrder, group_sum, running_sum
from peerwatch.operators.relational import filter_not_null
from peerwatch.sources.scratch import materialize

_SKETCH_ACCURACY = 1000

Position = Callable[[Column], Column]
"""Maps the number of values in a group to a 1-based position."""


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with the non-null count `n` and the value at each sorted position.

    `weight` names an optional column holding the frequency of each row's value.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    frequency = F.col(weight) if weight else F.lit(1)
    cumulative_df = GroupOrder.fit(non_null_df, keys, [value_col]).with_columns(
        non_null_df, _through=running_sum(frequency), _size=group_sum(frequency)
    )
    statistic_exprs = [
        F.min(
            F.when(F.col("_through") >= position(F.col("_size")), F.col(value_col))
        ).alias(name)
        for name, position in positions.items()
    ]
    return cumulative_df.groupBy(*keys).agg(
        F.coalesce(F.max("_size"), F.lit(0)).alias("n"), *statistic_exprs
    )


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: float,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with `n`, the linearly interpolated `quantile` and `floor_value`.

    `floor_value` is the largest value that does not exceed the quantile. It keeps the input
    column's data type, so it can be compared exactly with the input values.
    """

    def quantile_offset(group_size: Column) -> Column:
        return F.lit(probability).cast("decimal(10,9)") * (group_size - 1)

    positions = {
        "floor_value": lambda group_size: F.floor(quantile_offset(group_size)) + 1,
        "next_value": lambda group_size: F.ceil(quantile_offset(group_size)) + 1,
    }
    stats_df = order_statistics(df, keys, value_col, positions, weight)
    gap = F.col("next_value") - F.col("floor_value")
    quantile = as_double(F.col("floor_value") + (quantile_offset(F.col("n")) % 1) * gap)
    return stats_df.select(*keys, "n", quantile.alias("quantile"), "floor_value")


def group_medians(df: DataFrame, keys: Sequence[str], **values: Column) -> DataFrame:
    """Compute the exact median of each named expression per group, using one shared sort.

    Values are pre-aggregated into counts, so a very frequent value is sorted as a single row.
    """
    measures_df = df.select(
        *keys, *[as_double(value).alias(name) for name, value in values.items()]
    )
    unpivoted_df = measures_df.unpivot(list(keys), list(values), "_measure", "_value")
    counts_df = materialize(
        unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("_n")),
        "values",
    )
    medians_df = exact_quantile(
        counts_df, [*keys, "_measure"], "_value", 0.5, weight="_n"
    )
    return medians_df.groupBy(*keys).pivot("_measure", list(values)).max("quantile")


def column_quantile(
    df: DataFrame,
    value_col: str,
    probability: float,
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Compute `exact_quantile` for an entire column in two scans, without a full sort.

    A quantile sketch gives bounds that are guaranteed to contain the quantile. Clamping to these
    bounds preserves the ranks between them and leaves only a few distinct values to count.
    Pass `counts_df`, a materialized table with the `count` of each value, to skip the second scan.
    """
    margin = 2 / _SKETCH_ACCURACY
    probability_bounds = [
        max(probability - margin, 0.0),
        min(probability + margin, 1.0),
    ]
    approx_bounds = F.percentile_approx(value_col, probability_bounds, _SKETCH_ACCURACY)
    non_null_count, bounds = df.agg(F.count(value_col), approx_bounds).first()
    clamped_value = F.col(value_col)
    # The margin must cover the sketch error plus the adjacent value used for interpolation.
    if non_null_count > 2 * _SKETCH_ACCURACY:
        clamped_value = clamp(clamped_value, *bounds).cast(
            df.schema[value_col].dataType
        )
    if counts_df is None:
        clamped_counts_df = materialize(
            filter_not_null(df, value_col)
            .groupBy(clamped_value.alias(value_col))
            .count(),
            "values",
        )
    else:
        clamped_counts_df = counts_df.groupBy(clamped_value.alias(value_col)).agg(
            F.sum("count").alias("count")
        )
    return exact_quantile(clamped_counts_df, [], value_col, probability, weight="count")
