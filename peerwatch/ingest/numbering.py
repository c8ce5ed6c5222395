"""Assign sequential ids in chronological order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.ordered import GroupOrder, running_sum
from peerwatch.sources.inputs import read_table

NEW_ID_FORMAT = "T%07d"
# Duplicates of a row are exploded in chunks of at most this size.
COPIES_PER_RUN = 10_000


def assign_sequential_ids(
    transactions: DataFrame, run_length: int = COPIES_PER_RUN
) -> DataFrame:
    """Assign each row a 1-based `position` (null timestamps last) and a derived `new_tx_id`.

    No sort key can distinguish duplicate rows, so they are counted, assigned a range of positions
    as a group, and then exploded back into individual rows.
    """
    keys = transactions.select("tx_id", "tx_timestamp")
    order = GroupOrder.fit(
        keys, [], [F.isnull("tx_timestamp"), "tx_timestamp", "tx_id"]
    )
    row_count = F.col("count")
    start = F.col("start")
    length = F.col("length")
    chunks = (
        keys.groupBy(*keys.columns)
        .count()
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), row_count - 1, F.lit(run_length)))
        )
        .withColumn("length", F.least(row_count - start, F.lit(run_length)))
    )
    # Chunks of the same row tie on the sort key, so a heavily skewed key is spread over all tasks.
    with_running_total = order.with_columns(chunks, through=running_sum(length))
    offset = F.col("through") - row_count + start
    numbered = with_running_total.withColumn(
        "position", F.explode(F.sequence(offset + 1, offset + length))
    )
    new_id = F.format_string(NEW_ID_FORMAT, "position").alias("new_tx_id")
    return numbered.select("position", new_id, "tx_id", "tx_timestamp")


def chronological_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign gapless chronological ids to all transactions, for systems that need ordered ids."""
    return assign_sequential_ids(read_table(spark, input_dir, "card_transactions"))
