"""Helpers for collecting shuffle metrics from executed query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class ShuffleStats(NamedTuple):
    rows: int
    tasks: int


def large_scale_session(spark: SparkSession, rows_per_task: int = 1000) -> SparkSession:
    """Create a session that plans queries on small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.peerwatch.rowsPerTask", rows_per_task)
    return session


def measure_shuffles(df: DataFrame) -> list[ShuffleStats]:
    """Execute `df` and return the stats for each shuffle in its physical plan."""

    def walk(plan) -> Iterator[ShuffleStats]:
        node_name = plan.nodeName()
        if node_name == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from walk(plan.plan())
        elif node_name == "Exchange":
            records_written = plan.metrics().apply("shuffleRecordsWritten").value()
            yield ShuffleStats(records_written, plan.numPartitions())
        for index in range(plan.children().size()):
            yield from walk(plan.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@contextmanager
def shuffles_of_writes() -> Iterator[list[ShuffleStats]]:
    """Capture shuffle stats for every Parquet write inside the `with` block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffles.extend(measure_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield shuffles


def max_avg_rows_per_task(shuffles: list[ShuffleStats]) -> float:
    """Return the highest average number of rows per task across the shuffles."""
    return max(shuffle.rows / shuffle.tasks for shuffle in shuffles)


def total_shuffled_rows(shuffles: list[ShuffleStats]) -> int:
    return sum(shuffle.rows for shuffle in shuffles)
