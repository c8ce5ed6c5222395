"""Streaming ingestion of payments, payment files and corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.payments import tx_date
from peerwatch.functions.times import seconds_between
from peerwatch.ingest.payment_files import (
    LINE_COLUMNS,
    MALFORMED,
    RECORD,
    is_kind,
    parse_lines,
    to_typed_records,
)
from peerwatch.operators.relational import filter_not_null
from peerwatch.sources.schemas import PAYMENT_FIELDS
from peerwatch.sources.scratch import materialize
from peerwatch.sources.snapshots import KeyedTable, SnapshotTable
from peerwatch.streaming.job import (
    POSTED_DATE,
    StreamJob,
    is_late,
    open_payment_log,
    deduplicate_payments,
    with_posted_date,
)

MATCH_WINDOW = timedelta(hours=168)
_MATCH_COLUMNS = ("tx_id", "status", "amount", "posted_at")


class TransactionIngest(StreamJob):
    """Deduplicates and stores incoming transactions, however far apart the duplicates arrive."""

    name = "transaction_ingest"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._stored = open_payment_log(spark, f"{self.folder}/transactions")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_status = (
            F.when(F.isnull("tx_timestamp"), "undated")
            .when(is_late(), "late")
            .otherwise("on_time")
        )
        deduplicated_df = deduplicate_payments(batch_df, self._stored)
        self._stored.append(
            deduplicated_df.withColumns(
                {"arrival": arrival_status, "tx_date": tx_date()}
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._stored.read().drop(POSTED_DATE)


class PaymentFileUpsert(StreamJob):
    """Parses incoming CSV lines and upserts the latest record for each payment."""

    name = "payment_file_upsert"
    source_tables = ("tx_csv_lines",)
    arrival_column = "line_id"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._stored = KeyedTable(spark, f"{self.folder}/transactions", ["tx_id"])
        self.quarantine = SnapshotTable(spark, f"{self.folder}/quarantine")

    def plan(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df, "lines")
        is_invalid = is_kind(MALFORMED) | (is_kind(RECORD) & F.isnull("tx_id"))
        self.quarantine.append(
            parsed_df.where(is_invalid).select(*LINE_COLUMNS), batch_id
        )

        value_columns = [
            name
            for name in (*PAYMENT_FIELDS, "line_id", "file_name")
            if name != "tx_id"
        ]
        records_df = filter_not_null(to_typed_records(parsed_df), "tx_id")
        versions_df = records_df.select(
            "tx_id", *value_columns, F.lit(1).alias("deliveries")
        )
        if self._stored.exists:
            versions_df = versions_df.unionByName(
                self._stored.read(matching=records_df)
            )
        merged_df = versions_df.groupBy("tx_id").agg(
            F.max_by(F.struct(*value_columns), "line_id").alias("last"),
            F.sum("deliveries").alias("deliveries"),
        )
        self._stored.upsert(merged_df.select("tx_id", "last.*", "deliveries"), batch_id)

    def read(self) -> DataFrame:
        return self._stored.read()


class CorrectionJoin(StreamJob):
    """Joins the correction stream to the payment stream, regardless of arrival order.

    Both sides are persisted in one log instead of Spark's state store, so rows may arrive any
    number of days out of order. Each batch looks up only its own transaction IDs, within a week of
    its posting dates.
    """

    name = "correction_match"
    source_tables = ("card_transactions", "tx_corrections")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._postings = open_payment_log(spark, f"{self.folder}/postings")
        self._matches = SnapshotTable(spark, f"{self.folder}/matches")

    def plan(self, stream: DataFrame, corrections: DataFrame) -> DataFrame:
        """Union both streams. Payment rows have a null `correction_id`."""
        changes_df = corrections.select(*_MATCH_COLUMNS, "correction_id", "change_type")
        postings_df = changes_df.unionByName(
            stream.select(*_MATCH_COLUMNS), allowMissingColumns=True
        )
        return with_posted_date(postings_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.withColumn("is_new", F.lit(True))
        min_date, max_date = batch_df.agg(
            F.min(POSTED_DATE), F.max(POSTED_DATE)
        ).first()
        if min_date and self._postings.exists:
            date_range = (min_date - MATCH_WINDOW, max_date + MATCH_WINDOW)
            existing_df = self._postings.read(batch_df.select("tx_id"), date_range)
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        deduplicated_df = candidates_df.groupBy(*batch_df.columns).agg(
            F.bool_and("is_new").alias("is_new")
        )
        postings_df = materialize(deduplicated_df, "postings")
        # Commit the postings last so that retrying a partially written batch finds the same new rows.
        self._matches.append(_find_new_matches(postings_df), batch_id)
        self._postings.append(postings_df.where("is_new").drop("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()


def _find_new_matches(postings_df: DataFrame) -> DataFrame:
    """Return payment-correction pairs within `MATCH_WINDOW` where at least one side is new."""
    payments_df = postings_df.where(F.isnull("correction_id")).alias("old")
    corrections_df = filter_not_null(postings_df, "correction_id").alias("new")
    delay = seconds_between("old.posted_at", "new.posted_at")
    is_in_window = delay.between(0, int(MATCH_WINDOW.total_seconds()))
    matched_df = corrections_df.join(payments_df, "tx_id").where(
        is_in_window & (F.col("old.is_new") | F.col("new.is_new"))
    )
    comparison_columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("status", "amount")
        for side in ("old", "new")
    ]
    delay_seconds = F.floor(delay).cast("long").alias("delay_seconds")
    return matched_df.select(
        "new.correction_id",
        "tx_id",
        "new.change_type",
        *comparison_columns,
        delay_seconds,
    )


def stream_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into a deduplicated table and flag late arrivals."""
    return TransactionIngest(spark, output_dir).replay(input_dir)


def stream_csv_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream payment files into a transaction table, upserting the latest record per `tx_id`."""
    return PaymentFileUpsert(spark, output_dir).replay(input_dir)


def stream_correction_match(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the payment and correction streams and return changes made within a week of posting."""
    return CorrectionJoin(spark, output_dir).replay(input_dir)
