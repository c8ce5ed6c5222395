"""Export transactions for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.csv_text import unquoted
from peerwatch.functions.times import whole_second_text
from peerwatch.sources.csv_files import write_minimal_csv
from peerwatch.sources.csv_records import CsvRecords
from peerwatch.sources.inputs import read_table
from peerwatch.sources.schemas import PAYMENT_FIELDS, validate_table_schema
from peerwatch.sources.scratch import resolve_output_folder


def export_transactions(transactions: DataFrame, path: str) -> None:
    """Overwrite `path` with minimally quoted CSV: nine payment fields, whole-second timestamps."""
    validate_table_schema(transactions, "card_transactions", PAYMENT_FIELDS)
    formatted = transactions.withColumn(
        "tx_timestamp", whole_second_text("tx_timestamp")
    )
    write_minimal_csv(
        formatted.select(*[F.col(name).cast("string") for name in PAYMENT_FIELDS]), path
    )


def csv_sink(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all transactions as CSV, and return the raw text of each written record."""
    path = f"{resolve_output_folder(spark, output_dir)}/exported_transactions.csv"
    export_transactions(read_table(spark, input_dir, "card_transactions"), path)
    first_field = F.regexp_extract("record", r'\A(?:(?:"[^"]*+")++|[^,]*+)', 0)
    return (
        CsvRecords(spark, path)
        .read()
        .select(unquoted(first_field).alias("tx_id"), "record")
    )
