"""Safe casting of loosely typed columns to their declared types, with cast failure detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.csv_text import DECIMAL_NUMBER, is_full_match

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def safe_cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> list[Column]:
    """Cast each named column to its target type, returning null for NaN and uncastable values.

    Integer types accept in-range whole numbers, such as `1200.0`. Decimals round half away from
    zero, using a double's shortest decimal representation. Strings are unchanged, and timestamps
    are never shifted.
    """
    return [
        _safe_cast_column(name, dict(df.dtypes)[name], dtype)
        for name, dtype in target_types.items()
    ]


def flag_cast_failures(
    df: DataFrame, target_types: Mapping[str, str]
) -> dict[str, Column]:
    """For each column that needs a cast, flag non-NaN values that `safe_cast_columns` nulls out."""
    source_types = dict(df.dtypes)
    return {
        name: (quoted_col(name).cast("string") != "NaN")
        & _safe_cast_column(name, source_types[name], dtype).isNull()
        for name, dtype in target_types.items()
        if source_types[name] != dtype
    }


def _safe_cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return quoted_col(name)
    text = quoted_col(name).cast("string")
    value = text.try_cast(target_type)
    if target_type in _INTEGER_TYPES:
        decimal = F.when(
            is_full_match(F.trim(text), DECIMAL_NUMBER), text.try_cast("decimal(38,19)")
        )
        value = F.coalesce(
            value, F.when(decimal == F.floor(decimal), decimal.try_cast(target_type))
        )
    return value.alias(name)
