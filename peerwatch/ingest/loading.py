"""Load raw inputs into typed, named tables."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.conversions import (
    safe_cast_columns,
    quoted_col,
    flag_cast_failures,
)
from peerwatch.functions.csv_text import DECIMAL_NUMBER, is_full_match
from peerwatch.functions.numbers import as_double, total
from peerwatch.functions.payments import tx_date
from peerwatch.operators.quality import profile_columns
from peerwatch.operators.relational import union_all
from peerwatch.session import run_concurrently
from peerwatch.sources.csv_files import read_csv_text
from peerwatch.sources.files import exists, is_same_path, list_dir, rename
from peerwatch.sources.inputs import read_table_without_casting, resolve_table_path
from peerwatch.sources.outputs import save_parquet
from peerwatch.sources.schemas import RAW_TABLES, TABLES
from peerwatch.sources.scratch import resolve_output_folder

logger = logging.getLogger(__name__)

QUARANTINE = "rejected_values"
CONFORMED_TABLES = ("card_users", "merchants", "card_transactions")

_COLUMN_KEY = ["table_name", "column_name"]
_QUARANTINE_SCHEMA = (
    "table_name string, row_id string, column_name string, original_text string"
)
_NUMBER_TYPES = ("int", "bigint", "double", "decimal")


class StagedTableLoad:
    """Writes tables to a staging folder and publishes them only after all writes succeed.

    A failed load leaves existing tables unchanged. Replaced tables are moved to `_replaced` for a
    retention job to clean up. The output folder can be used as the input of any job.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self._spark = spark
        self._folder = resolve_output_folder(spark, output_dir)
        self._name = uuid.uuid4().hex
        self._draft = f"{self._folder}/_loading/{self._name}"
        self._written: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._written[name] = save_parquet(df, self._draft, name, partition_by)

    def write_declared(self, paths: Mapping[str, str], by_date: bool = False) -> None:
        """Write input tables with their declared schemas, and quarantine values that fail to cast.

        The files are read a second time only if the first pass found cast failures.
        """

        def write_table(name: str) -> list[DataFrame]:
            raw_df = read_table_without_casting(self._spark, paths[name], name)
            observation = Observation()
            cast_failures = flag_cast_failures(raw_df, TABLES[name])
            rejected_count = sum(
                map(F.count_if, cast_failures.values()), F.count(F.lit(None))
            ).alias("rejected")
            typed_df = raw_df.observe(observation, rejected_count).select(
                *safe_cast_columns(raw_df, TABLES[name])
            )
            if by_date and "tx_timestamp" in typed_df.columns:
                self.write(name, typed_df.withColumn("tx_date", tx_date()), ["tx_date"])
            else:
                self.write(name, typed_df)
            if not (cast_failures and observation.get.get("rejected")):
                return []
            logger.warning(
                "%s: %d values went to %s",
                name,
                observation.get["rejected"],
                QUARANTINE,
            )
            return [_find_rejected_values(name, raw_df, cast_failures)]

        rejected_dfs = [
            df
            for result in run_concurrently(self._spark, write_table, paths)
            for df in result
        ]
        empty_df = self._spark.read.schema(_QUARANTINE_SCHEMA).parquet()
        self.write(QUARANTINE, union_all([empty_df, *rejected_dfs]))

    def publish(self) -> dict[str, DataFrame]:
        """Move the staged tables into place and register each as a temp view under its name."""
        tables = {}
        for name, df in self._written.items():
            path = f"{self._folder}/{name}.parquet"
            if exists(self._spark, path):
                rename(
                    self._spark,
                    path,
                    f"{self._folder}/_replaced/{self._name}/{name}.parquet",
                )
            rename(self._spark, f"{self._draft}/{name}.parquet", path)
            tables[name] = self._spark.read.schema(df.schema).parquet(path)
            tables[name].createOrReplaceTempView(f"`{name}`")
            if logger.isEnabledFor(logging.INFO):
                logger.info("stored %s: %d rows", name, tables[name].count())
        return tables


def load_csv_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four raw CSV inputs, and return row, null and distinct counts for each column.

    If any file's header is missing a column, the load fails and existing tables are unchanged.
    Values that fail to cast are loaded as null and recorded in the `rejected_values` table.
    """
    load = StagedTableLoad(spark, output_dir)
    load.write_declared(
        {
            name: resolve_table_path(spark, input_dir, name, ["csv"])
            for name in RAW_TABLES
        }
    )
    tables = load.publish()
    return profile_columns({name: tables[name] for name in RAW_TABLES})


def table_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw inputs with transactions partitioned by date, and count each table's rows.

    Partition pruning lets reviews of the output folder read only the dates in their window.
    """
    tables = _load_tables_from_dir(
        spark, input_dir, RAW_TABLES, output_dir, by_date=True
    )
    return union_all(
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in RAW_TABLES
    )


def conform_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast users, merchants and transactions to their declared schemas, and report cast failures.

    Inputs can be Parquet or CSV, with numbers stored as strings or any numeric type. Returns row,
    null, rejected and distinct counts for each column, plus the sum of each numeric column.
    """
    tables = _load_tables_from_dir(
        spark, input_dir, CONFORMED_TABLES, output_dir, by_date=False
    )
    rejected_counts = tables.pop(QUARANTINE).groupBy(*_COLUMN_KEY).count()
    summary = profile_columns(tables).join(
        _compute_control_totals(tables, text_lengths=False), _COLUMN_KEY
    )
    return summary.join(rejected_counts, _COLUMN_KEY, "left").select(
        *_COLUMN_KEY,
        "row_count",
        "null_count",
        F.zeroifnull("count").alias("rejected_count"),
        "distinct_count",
        "value_total",
    )


def load_inferred_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV inputs that have no declared schema, inferring types from a full scan.

    `csv_files` maps table names to files or folders; by default, each `<name>.csv` in the input
    folder is a table. A column is `bigint` if all values are non-null integers, otherwise `double`
    if all non-null values are numeric, otherwise `string`. Returns each column's type, its row,
    null and distinct counts, and the sum of its numeric values or string lengths.
    """
    if not csv_files:
        file_names = [
            name for name in list_dir(spark, input_dir) if name.endswith(".csv")
        ]
        csv_files = {
            name.removesuffix(".csv"): f"{input_dir}/{name}" for name in file_names
        }
    if not csv_files:
        raise FileNotFoundError(f"{input_dir} holds no CSV table")
    load = StagedTableLoad(spark, output_dir)

    def write_table(name: str) -> None:
        load.write(
            name, _cast_inferred_numeric_columns(read_csv_text(spark, csv_files[name]))
        )

    run_concurrently(spark, write_table, csv_files)
    tables = load.publish()
    summary = profile_columns(tables).join(
        _compute_control_totals(tables, text_lengths=True), _COLUMN_KEY
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return summary.select(*_COLUMN_KEY, "stored_type", *count_columns, "value_total")


def _load_tables_from_dir(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    output_dir: str | None,
    by_date: bool,
) -> dict[str, DataFrame]:
    if output_dir and is_same_path(spark, input_dir, output_dir):
        raise ValueError(
            "the stored tables would replace the inputs that they are read from"
        )
    load = StagedTableLoad(spark, output_dir)
    load.write_declared(
        {name: resolve_table_path(spark, input_dir, name) for name in names}, by_date
    )
    return load.publish()


def _find_rejected_values(
    table: str, raw_df: DataFrame, cast_failures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per cast failure, using the first declared column as `row_id`."""
    row_id = F.col(next(iter(TABLES[table]))).cast("string").alias("row_id")
    raw_values = [
        F.when(failed, F.col(name).cast("string"))
        for name, failed in cast_failures.items()
    ]
    wide_df = raw_df.select(row_id, *map(Column.alias, raw_values, cast_failures))
    long_df = wide_df.unpivot(
        "row_id", list(cast_failures), "column_name", "original_text"
    )
    return long_df.where(F.isnotnull("original_text")).withColumn(
        "table_name", F.lit(table)
    )


def _cast_inferred_numeric_columns(df: DataFrame) -> DataFrame:
    candidate_types = ("bigint", "double", "string")

    def infer_type_index(field: Column) -> Column:
        is_number = field.isNull() | is_full_match(field, DECIMAL_NUMBER)
        return (
            F.when(is_full_match(field, "[+-]?[0-9]{1,18}"), 0)
            .when(is_number, 1)
            .otherwise(2)
        )

    type_indices = df.agg(
        *[F.max(infer_type_index(quoted_col(name))) for name in df.columns]
    ).first()
    inferred_types = [
        "string" if index is None else candidate_types[index] for index in type_indices
    ]
    return df.select(
        *[
            quoted_col(name).cast(dtype)
            for name, dtype in zip(df.columns, inferred_types)
        ]
    )


def _compute_control_totals(
    tables: Mapping[str, DataFrame], text_lengths: bool
) -> DataFrame:
    """Return each column's `stored_type` and `value_total` (sum of values or lengths, or null)."""

    def summarize_column(name: str, dtype: str) -> Column:
        value_total = total(F.length(quoted_col(name))) if text_lengths else F.lit(None)
        if dtype.startswith(_NUMBER_TYPES):
            value_total = total(
                quoted_col(name).cast("decimal(28,0)" if dtype == "bigint" else dtype)
            )
        fields = [F.lit(name), F.lit(dtype), as_double(value_total)]
        return F.struct(
            *map(Column.alias, fields, ("column_name", "stored_type", "value_total"))
        )

    return union_all(
        df.agg(
            F.array(*[summarize_column(*column) for column in df.dtypes]).alias(
                "columns"
            )
        ).select(F.lit(table).alias("table_name"), F.inline("columns"))
        for table, df in tables.items()
    )
