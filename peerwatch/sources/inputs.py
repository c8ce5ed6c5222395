"""Locate and read the issuer's input tables by name from a single folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from peerwatch.session import run_concurrently
from peerwatch.sources.csv_files import read_csv, read_csv_text
from peerwatch.sources.files import exists, is_same_path
from peerwatch.sources.schemas import TABLES, SchemaError

_FORMATS = ("parquet", "csv")
# Payment files from merchants have no posting time; the review itself does not need one.
_OPTIONAL_IN_CSV = {"card_transactions": ("posted_at",)}


def resolve_table_path(
    spark: SparkSession, folder: str, table: str, formats: Sequence[str] = _FORMATS
) -> str:
    """Return the path to `<table>.parquet`, else `<table>.csv`. The `card_` prefix is optional."""
    candidates = _candidate_file_names(table, formats)
    for candidate in candidates:
        if exists(spark, f"{folder}/{candidate}"):
            return f"{folder}/{candidate}"
    raise FileNotFoundError(f"{folder} holds none of {', '.join(candidates)}")


def has_table(spark: SparkSession, folder: str, table: str) -> bool:
    return any(
        exists(spark, f"{folder}/{name}")
        for name in _candidate_file_names(table, _FORMATS)
    )


def _candidate_file_names(table: str, formats: Sequence[str]) -> list[str]:
    names = dict.fromkeys([table, table.removeprefix("card_")])
    return [f"{name}.{extension}" for extension in formats for name in names]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an input table, using the stored schema for Parquet or the declared schema for CSV."""
    path = resolve_table_path(spark, folder, table)
    return (
        _read_csv(spark, [path], table)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )


def read_table_files(
    spark: SparkSession, path: str, table: str, files: list[str]
) -> DataFrame:
    """Read only the given files of the input table at `path`."""
    if path.endswith(".csv"):
        return _read_csv(spark, files, table)
    if is_same_path(spark, path, files[0]):
        return spark.read.parquet(path)
    return spark.read.option("basePath", path).parquet(*files)


def read_table_without_casting(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table's declared columns in their source types. CSV columns are strings."""
    if path.endswith(".csv"):
        return read_csv_text(
            spark, path, TABLES[table], _OPTIONAL_IN_CSV.get(table, ())
        )
    df = spark.read.parquet(path)
    if missing_columns := [name for name in TABLES[table] if name not in df.columns]:
        raise SchemaError(f"{path} lacks {', '.join(missing_columns)}")
    return df.select(*TABLES[table])


def _read_csv(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    return read_csv(
        spark, paths, TABLES[table], optional=_OPTIONAL_IN_CSV.get(table, ())
    )


def read_tables(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read input tables concurrently and return them keyed by name."""
    dfs = run_concurrently(
        spark, lambda table: read_table(spark, folder, table), tables
    )
    return dict(zip(tables, dfs, strict=True))
