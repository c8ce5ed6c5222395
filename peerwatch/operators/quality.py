"""Data quality metrics: duplicate row and missing value counts for any table."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.conversions import quoted_col
from peerwatch.functions.numbers import total
from peerwatch.operators.grouping import count_row_occurrences, rows_per_task
from peerwatch.operators.relational import union_all
from peerwatch.session import run_concurrently


def is_missing(column: str, dtype: str) -> Column:
    """Return whether a value is null, or NaN in a floating-point column."""
    value = quoted_col(column)
    return (
        F.isnull(value) | F.isnan(value)
        if dtype in ("float", "double")
        else F.isnull(value)
    )


def count_occurrences_per_row(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `_copies`. Nulls compare as equal."""
    return count_row_occurrences(df, df.count(), "_copies")


def quality_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with rows, columns, duplicate_rows and missing_values_total."""

    def summarise_table(table_name: str, df: DataFrame) -> DataFrame:
        occurrences = F.col("_copies")
        missing_count = reduce(
            operator.add, [is_missing(*field).cast("long") for field in df.dtypes]
        )
        return count_occurrences_per_row(df).agg(
            F.lit(table_name).alias("table"),
            total(occurrences).alias("rows"),
            F.lit(len(df.columns)).cast("long").alias("columns"),
            total(occurrences - 1).alias("duplicate_rows"),
            total(occurrences * missing_count).alias("missing_values_total"),
        )

    return union_all(
        summarise_table(table_name, df) for table_name, df in tables.items()
    )


def profile_columns(
    tables: Mapping[str, DataFrame], count_distinct: bool = True
) -> DataFrame:
    """Return one row per table and column with row_count, null_count and exact distinct_count.

    Distinct counts shuffle every distinct value; without them this is a simple scan. Large tables
    are profiled one column at a time so that no task holds the values of all columns at once.
    """

    def distinct_count(column: str) -> Column:
        return F.count_distinct(quoted_col(column)).alias("distinct_count")

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        if count_distinct and (row_count := df.count()) * len(
            df.columns
        ) > rows_per_task(df):
            return _profile_table_columns(table_name, df, row_count)
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(is_missing(column, dtype)).alias("null_count"),
                *([distinct_count(column)] if count_distinct else []),
            )
            for column, dtype in df.dtypes
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns"))
        return stats_df.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def _profile_table_columns(table_name: str, df: DataFrame, row_count: int) -> DataFrame:
    dtypes = dict(df.dtypes)

    def profile_column(column: str) -> DataFrame:
        value_counts_df = count_row_occurrences(
            df.select(quoted_col(column).alias("value")), row_count, "copies"
        )
        return value_counts_df.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            total("copies").alias("row_count"),
            total(F.when(is_missing("value", dtypes[column]), F.col("copies"))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )

    return union_all(run_concurrently(df.sparkSession, profile_column, dtypes))
