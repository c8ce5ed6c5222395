"""Union, join and row selection helpers shared across jobs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown."""
    return df.where(reduce(operator.and_, map(F.isnotnull, columns)))


def cluster_by_key(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Cluster rows by key before a write, while still splitting hot keys across tasks.

    This lets downstream aggregations on the key reduce their input before the shuffle.
    """
    return df.hint("rebalance", key).sortWithinPartitions(key, *sort_cols)


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, treating null keys as equal.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits hot keys across
    tasks. Skew join optimization only applies if the join shares no shuffle with an adjacent
    aggregate or window. Null-safe join keys ensure this, as no other operator partitions by them.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Apply `join_null_safe` on a possibly skewed key, after dropping rows where it is null."""
    return join_null_safe(filter_not_null(df, key), lookup_df, [key], how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never forces a group into one task."""
    aggregates_df = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_null_safe(df, aggregates_df, keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by `version_cols`, partially aggregating before the shuffle."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*non_key_cols), F.struct(*version_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top `n` rows, numbered from 1. Each task emits only its local top `n`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number.cast("long"))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only `n` rows per
    group in each task before the shuffle, so hot groups stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked_df = df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("long"))
