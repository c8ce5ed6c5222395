"""Builders for small test input tables. All names, ids and amounts are synthetic."""

import itertools
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from peerwatch.plans.ledger import Ledger, Parties
from peerwatch.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_id_counter = itertools.count(1)


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def payment(
    time="2026-03-01 12:00", user="u1", merchant="m1", amount="10", **others
) -> dict:
    """Build a payment row, by default approved, with a unique id and no posting delay."""
    return {
        "tx_id": f"t{next(_id_counter):06d}",
        "user_id": user,
        "merchant_id": merchant,
        "tx_timestamp": parse_timestamp(time),
        "amount": None if amount is None else Decimal(amount),
        "channel": "online",
        "status": "approved",
        "injected_scenario": "normal",
        **others,
        "posted_at": parse_timestamp(others.get("posted_at") or time or "2026-03-01"),
    }


def user(user_id="u1", **others) -> dict:
    defaults = {
        "signup_date": date(2020, 1, 1),
        "age": 40,
        "city": "Alton",
        "segment": "retail",
    }
    return {"user_id": user_id, "risk_profile": "low", **defaults, **others}


def merchant(merchant_id="m1", **others) -> dict:
    defaults = {"category": "food", "mcc": 1, "city": "Alton", "merchant_size": "small"}
    defaults |= {"registration_date": date(2020, 1, 1), "base_amount": 10}
    return {"merchant_id": merchant_id, **defaults, **others}


def _to_arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from a DDL schema like `"id string, n bigint"`, without Python workers."""
    columns = dict(column.split() for column in schema.split(", "))
    data = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(columns, data), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return make_df(spark, ", ".join(map(" ".join, TABLES[name].items())), rows)


def parties(spark: SparkSession, users=None, merchants=None) -> Parties:
    return Parties(
        table(spark, "card_users", users or [user()]),
        table(spark, "merchants", merchants or [merchant()]),
    )


def ledger(
    spark: SparkSession, payments: Iterable[dict], users=None, merchants=None
) -> Ledger:
    return Ledger(
        table(spark, "card_transactions", payments), parties(spark, users, merchants)
    )


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[name], rows), path)


def write_inputs(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `input_dir` and return its path. Omitted tables are empty."""
    for name in TABLES:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict indexed by `keys`, asserting that each key is unique."""
    rows = df.collect()
    by_key = {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key
