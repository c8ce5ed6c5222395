"""Read and write CSV directories: UTF-8, a header in every file, and quotes escaped by doubling."""

import csv
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.conversions import safe_cast_columns, quoted_col
from peerwatch.functions.csv_text import (
    MISSING_TOKENS,
    compatible_type_mask,
    narrowest_type,
    null_if_missing,
)
from peerwatch.sources.csv_records import CsvRecords
from peerwatch.sources.schemas import Columns, SchemaError, to_ddl

# Spark reads any field equal to `nullValue` as null, even if it is quoted. Using two Unicode
# non-characters as the marker keeps quoted empty strings distinct from nulls.
_NULL_MARKER = chr(0xFDD0) + chr(0xFDD1)
_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT_OPTIONS, "nullValue": _NULL_MARKER}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory losslessly: nulls as empty fields, empty strings as `""`."""
    fields = [_format_field(name, dtype).alias(name) for name, dtype in df.dtypes]
    df.select(*fields).write.mode("overwrite").options(**_DIALECT_OPTIONS).csv(path)


def write_minimal_csv(text_df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory using minimal quoting. Empty fields are never quoted."""
    # The writer adds quotes when a line starts with the comment character (`#` by default).
    # Setting it to the quote character prevents this extra quoting.
    options = {**_DIALECT_OPTIONS, "emptyValue": "", "comment": '"'}
    text_df.write.mode("overwrite").options(**options).csv(path)


def read_written_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a directory written by `write_csv`. Its schema must match `columns` exactly.

    Each file was written by a single task, so a non-splittable `multiLine` read is acceptable.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=True, enforceSchema=False)
    text_df = reader.schema(to_ddl(dict.fromkeys(columns, "string"))).csv(path)
    return text_df.select(*[F.col(name).cast(dtype) for name, dtype in columns.items()])


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Columns | None = None,
    *,
    optional: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read CSV files with `read_csv_text` and cast to the types in `columns`, or inferred types.

    Values that fail to cast become null; the loading jobs report them.
    """
    text_df = read_csv_text(spark, paths, columns, optional, missing_tokens)
    return text_df.select(
        *safe_cast_columns(text_df, columns or _infer_column_types(text_df))
    )


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    names: Collection[str] | None = None,
    optional: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read the named columns (all by default) as strings from CSV files of any size.

    Each file is parsed using its own header, and `missing_tokens` become null. Raises
    `SchemaError` eagerly if any header is missing a column that is not `optional`.
    """
    records = CsvRecords(spark, paths)
    columns_by_header = {
        header: next(csv.reader([header])) for header in records.headers
    }
    names = names or dict.fromkeys(
        name for columns in columns_by_header.values() for name in columns
    )
    for columns in columns_by_header.values() or [[]]:
        missing_names = [name for name in names if name not in (*columns, *optional)]
        if missing_names or not columns:
            raise SchemaError(
                f"{paths}: a header lacks {', '.join(missing_names) or 'all names'}"
            )

    def parse_records(header: str, columns: list[str]) -> DataFrame:
        schema = ", ".join(f"field{index} string" for index in range(len(columns)))
        fields = F.from_csv("record", schema, _READ_OPTIONS).alias("fields")
        raw_cols = [
            (
                F.col(f"fields.field{columns.index(name)}")
                if name in columns
                else F.lit(None)
            )
            for name in names
        ]
        parsed_df = records.read().where(F.col("header") == header).select(fields)
        cleaned_cols = [
            null_if_missing(col.cast("string"), missing_tokens) for col in raw_cols
        ]
        return parsed_df.select(*cleaned_cols).toDF(*names)

    return reduce(DataFrame.union, starmap(parse_records, columns_by_header.items()))


def _infer_column_types(text_df: DataFrame) -> Columns:
    """Infer column types in one scan. Spark would infer string for numeric columns with `NA`."""
    type_exprs = [
        narrowest_type(F.bit_and(compatible_type_mask(quoted_col(name))))
        for name in text_df.columns
    ]
    type_overrides = {"timestamp": "timestamp_ntz", "empty": "string"}
    inferred_types = zip(text_df.columns, text_df.agg(*type_exprs).first(), strict=True)
    return {name: type_overrides.get(dtype, dtype) for name, dtype in inferred_types}


def _format_field(name: str, dtype: str) -> Column:
    """Format a column as a string, avoiding the scientific notation Java uses for doubles >= 1e7."""
    text = F.col(name).cast("string")
    if dtype != "double":
        return text
    fixed_point = F.call_function("format_number", F.col(name), F.lit("0.0" + "#" * 30))
    return F.when(text.contains("E"), fixed_point).otherwise(text)
