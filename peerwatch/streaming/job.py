"""Shared code for streaming jobs: source schemas, checkpointing and historical replay."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerwatch.functions.times import seconds_between
from peerwatch.operators.grouping import repartition_by_keys
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.sources.schemas import TABLES, to_ddl
from peerwatch.sources.scratch import resolve_output_folder, scratch_scope
from peerwatch.sources.snapshots import KeyedLog

# A payment is late if it is posted more than a day after it was made.
LATE_AFTER_SECONDS = 24 * 3600
REPLAY_BATCHES = 3
POSTED_DATE = "posted_date"


def is_late() -> Column:
    return seconds_between("tx_timestamp", "posted_at") > LATE_AFTER_SECONDS


def open_payment_log(spark: SparkSession, path: str) -> KeyedLog:
    """Open a log table keyed by `tx_id` and `posted_date`."""
    return KeyedLog(spark, path, ["tx_id", POSTED_DATE], POSTED_DATE)


def with_posted_date(df: DataFrame) -> DataFrame:
    return df.withColumn(POSTED_DATE, F.col("posted_at").cast("date"))


def deduplicate_payments(payments: DataFrame, seen_log: KeyedLog) -> DataFrame:
    """Return the distinct payments whose `tx_id` is not in `seen_log`, with `posted_date` added.

    Duplicates are identical in every column, so they share a posting date. Only the batch's dates
    are scanned, regardless of history size. A single shuffle on `tx_id` deduplicates both within
    the batch and against earlier batches.
    """
    batch_df = with_posted_date(payments)
    distinct_df = repartition_by_keys(batch_df, batch_df.count(), "tx_id").distinct()
    if not seen_log.exists:
        return distinct_df
    return distinct_df.join(seen_log.read(matching=batch_df), "tx_id", "left_anti")


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, **options: object
) -> DataFrame:
    """Stream the Parquet files under `<inbox>/<table>` using the table's declared schema."""
    reader = spark.readStream.options(recursiveFileLookup=True, **options)
    return reader.schema(to_ddl(TABLES[table])).parquet(f"{inbox}/{table}")


class StreamJob(ABC):
    """Base class for streaming queries whose micro-batches update tables in a per-job directory.

    After a restart, Spark retries the unfinished batch from its checkpoint. The tables skip batches
    they have already committed, which gives exactly-once semantics.

    Jobs that accept arbitrarily late data cannot use a watermark to evict Spark state. They keep
    their state in persisted tables instead, and each batch reads and writes only its own keys.
    """

    name: str
    source_tables: tuple[str, ...] = ("card_transactions",)
    arrival_column = "posted_at"
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{self.name}"

    def plan(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation, given one stream per source table."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `plan` output to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`, or with `availableNow` if none is given."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def watch(
        self, inbox: str | None = None, interval: str | None = None, **options: object
    ) -> StreamingQuery:
        """Start the query on files arriving in `inbox`, which defaults to the job's own inbox.

        `options` are passed to the file source; use `maxBytesPerTrigger` to batch a backlog.
        """
        folder = inbox or f"{self.folder}/inbox"
        streams = [
            read_input_stream(self.spark, folder, name, **options)
            for name in self.source_tables
        ]
        return self.start(*streams, interval=interval)

    def replay(self, input_dir: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Replay the source tables' full history through the job's inbox and return the result.

        Use this to backfill a new job before it goes live. Later calls ingest only the rows added
        to the input since, regardless of their age. Rows are copied once and read by a single query
        in approximately `batches` micro-batches.
        """
        columns = {table: list(TABLES[table]) for table in self.source_tables}
        loader = IncrementalBatches(
            self.spark, f"{self.folder}/inbox", columns, self.arrival_column
        )
        loader.take_evenly(input_dir, batches)
        num_files = max(len(loader.newest_files(table)) for table in self.source_tables)
        self.watch(maxFilesPerTrigger=max(num_files // batches, 1)).awaitTermination()
        return self.read()
