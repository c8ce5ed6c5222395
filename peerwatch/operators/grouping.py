"""Shuffle helpers that scale the partition count with the row count to keep task size constant."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.peerwatch.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# A row is a heavy hitter if its duplicates would fill about a tenth of a task.
_SAMPLE_ROWS_PER_TASK = 200
_HEAVY_HITTER_MIN_SAMPLES = 20
_MAX_HEAVY_HITTERS = 1000


def rows_per_task(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, row_count: int) -> int:
    """Return a partition count for `row_count` rows, at least the session's shuffle partitions."""
    return max(math.ceil(row_count / rows_per_task(rows)), get_shuffle_partitions(rows))


def repartition_by_keys(
    rows: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`, sized for a downstream step that holds up to `row_count` rows."""
    if row_count <= rows_per_task(rows):
        return rows.repartition(*keys)
    return rows.repartition(estimate_num_partitions(rows, row_count), *keys)


@contextmanager
def held_by(rows: DataFrame, tasks: int, *keys: str) -> Iterator[DataFrame]:
    """Temporarily cache `rows` partitioned by `keys`, so joins on them shuffle only the other side."""
    cached = rows.repartition(tasks, *keys).sortWithinPartitions(*keys).persist()
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def count_row_occurrences(rows: DataFrame, row_count: int, count_col: str) -> DataFrame:
    """Return each distinct row with its exact count, for an input of at most `row_count` rows.

    Map-side aggregation would hold nearly all of a file's rows in memory, so it is used only for
    the few heavy hitters. All other rows are counted after the shuffle. Heavy hitters are detected
    by sampling, which affects where a row is counted but never the result.
    """

    def count_rows(df: DataFrame, *partition_cols: Column) -> DataFrame:
        counts = df.groupBy(*partition_cols, *rows.columns).agg(
            F.count("*").alias(count_col)
        )
        return counts.select(*rows.columns, count_col)

    if row_count <= rows_per_task(rows):
        return count_rows(rows)
    row_hash = F.xxhash64(*rows.columns)
    sample = rows.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task(rows)), seed=0)
    candidates = (
        sample.groupBy(row_hash)
        .count()
        .where(F.col("count") >= _HEAVY_HITTER_MIN_SAMPLES)
    )
    heavy_hitters = [
        row[0] for row in candidates.orderBy(F.desc("count")).take(_MAX_HEAVY_HITTERS)
    ]
    rare_rows = repartition_by_keys(
        rows.where(~row_hash.isin(heavy_hitters)), row_count, row_hash
    )
    return count_rows(rare_rows, row_hash).union(
        count_rows(rows.where(row_hash.isin(heavy_hitters)))
    )
