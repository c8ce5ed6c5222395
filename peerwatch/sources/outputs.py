"""Output writers. Each overwrites its output and returns a DataFrame over the saved files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from peerwatch.functions.numbers import as_double
from peerwatch.session import run_concurrently
from peerwatch.sources.csv_files import read_written_csv, write_csv
from peerwatch.sources.schemas import Columns, to_ddl
from peerwatch.sources.scratch import resolve_output_folder


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for output."""
    decimal_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    ]
    return rows.withColumns({name: as_double(name) for name in decimal_columns})


def save_csv(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Save to the CSV folder `<name>.csv`, sorted by `order` across part files in name order."""
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{name}.csv"
    write_csv(rows.orderBy(*order) if order else rows, path)
    return read_written_csv(spark, path, dict(rows.dtypes))


def save_short_csv(
    rows: DataFrame, output_dir: str | None, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Save a table with a bounded row count, such as a top 20, as a single CSV file."""
    return save_csv(rows.repartition(1).sortWithinPartitions(*order), output_dir, name)


def save_parquet(
    rows: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save to the Parquet folder `<name>.parquet`, rebalancing skewed partitions across tasks."""
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{name}.parquet"
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def save_parquet_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Save tables concurrently to one folder, each as `<name>.parquet`."""
    folder = resolve_output_folder(spark, output_dir)
    saved_dfs = run_concurrently(
        spark, lambda name: save_parquet(tables[name], folder, name), tables
    )
    return dict(zip(tables, saved_dfs, strict=True))


def read_saved_output(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a saved output, inferring the format from its extension."""
    if path.endswith(".csv"):
        return read_written_csv(spark, path, columns)
    return spark.read.schema(to_ddl(columns)).parquet(path)
