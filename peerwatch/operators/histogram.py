"""Equal-width histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double
from peerwatch.operators.relational import join_null_safe, filter_not_null


def compute_histogram(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute a histogram over each group's min-max range: bin, bin_lower, bin_upper and n.

    Each bin includes its lower edge; the last bin also includes its upper edge. Empty bins are
    returned. If all values in a group are equal, its range is padded by 0.5 on each side.
    `weight` names an optional column holding the frequency of each row's value.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values_df = filter_not_null(df, value_col).select(
        *keys, F.col(value_col).alias("x"), frequency.alias("n")
    )
    min_value = as_double(F.min("x"))
    max_value = as_double(F.max("x"))
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    value_range = F.struct(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )
    ranges_df = values_df.groupBy(*keys).agg(value_range.alias("range"))
    with_range_df = (
        join_null_safe(values_df, ranges_df, keys)
        if keys
        else values_df.withColumn("range", ranges_df.scalar())
    )

    binned_df = with_range_df.withColumn("x", as_double("x")).withColumn(
        "bin", _bin_index(F.col("x"), num_bins)
    )
    counts_df = binned_df.groupBy(*keys, "range", "bin").agg(F.sum("n").alias("n"))
    # collect_list is safe here: each group has at most `num_bins` rows after aggregation.
    bin_counts = F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(
        "heights"
    )
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1).cast("long")))
    all_bins_df = (
        counts_df.groupBy(*keys, "range").agg(bin_counts).withColumn("bin", all_bins)
    )
    bin_index = F.col("bin")
    upper_edge = F.when(bin_index == num_bins - 1, F.col("range.high")).otherwise(
        _bin_edge(bin_index + 1, num_bins)
    )
    return all_bins_df.select(
        *keys,
        "bin",
        _bin_edge(bin_index, num_bins).alias("bin_lower"),
        upper_edge.alias("bin_upper"),
        F.zeroifnull(F.try_element_at("heights", bin_index)).alias("n"),
    )


def _range_width() -> Column:
    return F.col("range.high") - F.col("range.low")


def _bin_edge(bin_index: Column, num_bins: int) -> Column:
    return bin_index * (_range_width() / num_bins) + F.col("range.low")


def _bin_index(x: Column, num_bins: int) -> Column:
    """Estimate the bin index by division, then correct it to agree with the output bin edges."""
    fraction = F.coalesce(
        F.try_divide(x - F.col("range.low"), _range_width()), F.lit(1.0)
    )
    estimate = F.least(F.floor(fraction * num_bins), F.lit(num_bins - 1))
    return (
        F.when(x < _bin_edge(estimate, num_bins), estimate - 1)
        .when(
            (estimate < num_bins - 1) & (x >= _bin_edge(estimate + 1, num_bins)),
            estimate + 1,
        )
        .otherwise(estimate)
    )
