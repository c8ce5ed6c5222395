"""Input table schemas and schema validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Columns = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""

# Payment fields as they appear in merchant files.
PAYMENT_FIELDS: Columns = {
    "tx_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "tx_timestamp": "timestamp_ntz",
    "amount": "decimal(18,2)",
    "channel": "string",
    "status": "string",
    "device_id": "string",
    "injected_scenario": "string",
}

TABLES: Mapping[str, Columns] = {
    "card_users": {
        "user_id": "string",
        "signup_date": "date",
        "age": "int",
        "city": "string",
        "segment": "string",
        "risk_profile": "string",
    },
    "merchants": {
        "merchant_id": "string",
        "category": "string",
        "mcc": "int",
        "city": "string",
        "registration_date": "date",
        "merchant_size": "string",
        "base_amount": "int",
    },
    "card_transactions": {**PAYMENT_FIELDS, "posted_at": "timestamp_ntz"},
    "injected_cases": {
        "object_type": "string",
        "object_id": "string",
        "scenario": "string",
    },
    "tx_corrections": {
        "correction_id": "bigint",
        "change_type": "string",
        **PAYMENT_FIELDS,
        "posted_at": "timestamp_ntz",
    },
    "user_updates": {
        "update_id": "bigint",
        "user_id": "string",
        "effective_at": "timestamp_ntz",
        "city": "string",
        "segment": "string",
        "risk_profile": "string",
    },
    "tx_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# Input tables for a review, in report order.
RAW_TABLES = ("card_users", "merchants", "card_transactions", "injected_cases")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, expected: Columns, table: str) -> DataFrame:
    """Return `df`, or raise a `SchemaError` listing every missing column and type mismatch."""
    actual = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df


def validate_table_schema(
    df: DataFrame, table: str, column_names: Iterable[str] | None = None
) -> DataFrame:
    """Validate the given columns (all by default) against the input table's declared schema."""
    schema = TABLES[table]
    return require_columns(
        df, {name: schema[name] for name in column_names or schema}, table
    )
