"""Line-level parsing, auditing and type inference for received payment files.

Each line is a separate row, so even a single very large file is distributed across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.csv_text import (
    compatible_type_mask,
    narrowest_type,
    null_if_missing,
    parse_amount,
    parse_timestamp,
    split_record,
    unquoted,
    strip_bom_and_cr,
)
from peerwatch.operators.relational import with_group_aggregates
from peerwatch.sources.inputs import read_table
from peerwatch.sources.outputs import save_parquet_tables
from peerwatch.sources.schemas import PAYMENT_FIELDS, TABLES, validate_table_schema
from peerwatch.sources.scratch import materialize

EMPTY = "empty"
MALFORMED = "malformed"
HEADER = "header"
RECORD = "record"
LINE_COLUMNS = tuple(TABLES["tx_csv_lines"])


def is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by `kind` and parse its nine fields as strings, null if missing."""
    validate_table_schema(lines, "tx_csv_lines")
    record = strip_bom_and_cr(F.col("line_text"))
    # Wrap the split in explode so downstream filters don't re-evaluate it for each field they test.
    fields = F.explode(F.array(split_record(F.col("_record"), len(PAYMENT_FIELDS))))
    split_lines = lines.withColumn("_record", record).withColumn("_fields", fields)
    raw_values = {
        name: unquoted(F.get("_fields", index))
        for index, name in enumerate(PAYMENT_FIELDS)
    }
    kind = (
        F.when(F.col("_record") == "", EMPTY)
        .when(F.col("_fields").isNull(), MALFORMED)
        .when(raw_values["tx_id"] == "tx_id", HEADER)
        .otherwise(RECORD)
    )
    values = [null_if_missing(text).alias(name) for name, text in raw_values.items()]
    return split_lines.select(*LINE_COLUMNS, kind.alias("kind"), *values)


def to_typed_records(parsed: DataFrame) -> DataFrame:
    """Return the record lines with timestamp and amount cast, or null if they fail to parse."""
    typed_columns = {
        "tx_timestamp": parse_timestamp(F.col("tx_timestamp")),
        "amount": parse_amount(F.col("amount")),
    }
    return parsed.where(is_kind(RECORD)).withColumns(typed_columns)


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with line counts by kind and data quality metrics."""

    def is_unparseable(name: str, parsed_value: Column) -> Column:
        return is_kind(RECORD) & F.col(name).isNotNull() & parsed_value.isNull()

    flagged = parsed.select(
        "file_name",
        "line_no",
        "kind",
        F.when(is_kind(RECORD), F.col("tx_id")).alias("tx_id"),
        is_unparseable("tx_timestamp", parse_timestamp(F.col("tx_timestamp"))).alias(
            "bad_timestamp"
        ),
        is_unparseable("amount", parse_amount(F.col("amount"))).alias("bad_amount"),
    )
    is_bad = is_kind(MALFORMED) | F.col("bad_timestamp") | F.col("bad_amount")
    return flagged.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        *[
            F.count_if(is_kind(kind)).alias(f"{kind}_lines")
            for kind in (EMPTY, MALFORMED, HEADER)
        ],
        F.count_if(is_kind(RECORD)).alias("records"),
        F.count_if("bad_timestamp").alias("bad_timestamps"),
        F.count_if("bad_amount").alias("bad_amounts"),
        (F.count_if(is_kind(RECORD)) - F.count("tx_id")).alias("missing_ids"),
        (F.count("tx_id") - F.count_distinct("tx_id")).alias("repeated_ids"),
        F.min(F.when(is_bad, F.col("line_no"))).alias("first_bad_line"),
    )


def infer_types(parsed: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column, per file and across all files."""
    unpivoted = parsed.where(is_kind(RECORD)).unpivot(
        "file_name", list(PAYMENT_FIELDS), "column_name", "text"
    )
    per_file = unpivoted.groupBy("file_name", "column_name").agg(
        F.count("text").alias("filled"),
        F.bit_and(compatible_type_mask(F.col("text"))).alias("mask"),
    )
    type_masks = with_group_aggregates(
        materialize(per_file, "types"), ["column_name"], overall_mask=F.bit_and("mask")
    )
    return type_masks.select(
        "file_name",
        "column_name",
        "filled",
        narrowest_type(F.col("mask")).alias("inferred_type"),
        narrowest_type(F.col("overall_mask")).alias("overall_type"),
    )


def csv_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save received records as typed transactions, and quarantine the malformed lines."""
    parsed = _read_parsed_lines(spark, input_dir)
    outputs = {
        "received_transactions": to_typed_records(parsed).select(
            "line_id", *PAYMENT_FIELDS
        ),
        "malformed_lines": parsed.where(is_kind(MALFORMED)).select(*LINE_COLUMNS),
    }
    return save_parquet_tables(spark, outputs, output_dir)["received_transactions"]


def csv_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each received file's records, skipped lines and unparseable values."""
    return audit_files(_read_parsed_lines(spark, input_dir))


def csv_type_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer column types per received file and overall to detect schema drift."""
    return infer_types(_read_parsed_lines(spark, input_dir))


def _read_parsed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, input_dir, "tx_csv_lines"))
