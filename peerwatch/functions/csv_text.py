"""Column expressions for strict CSV parsing.

Spark's `from_csv` repairs stray quotes and pads short lines. Such lines in incoming payment files
must be rejected instead, so the CSV grammar is defined explicitly here.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# A decimal number, optionally with a sign and an exponent.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_TIMESTAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AMOUNT = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
_INFERABLE_TYPES = ("bigint", "double", "timestamp")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return."""
    has_bom_or_cr = line.startswith("\N{BOM}") | line.endswith("\r")
    return F.when(
        has_bom_or_cr, F.regexp_replace(line, r"\A\x{FEFF}|\r\z", "")
    ).otherwise(line)


def split_record(record: Column, num_fields: int) -> Column:
    """Split a record into `num_fields` fields, keeping quotes; return null if it is malformed."""
    is_well_formed = is_full_match(
        record, rf"{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}"
    )
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"))
    plain_fields = F.split(record, ",")
    valid_plain_fields = F.when(F.size(plain_fields) == num_fields, plain_fields)
    return F.when(~record.contains('"'), valid_plain_fields).when(
        is_well_formed, fields
    )


def unquoted(field: Column) -> Column:
    """Strip a well-formed field's enclosing quotes and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.when(~text.isin(*tokens), text)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format; return null if it is invalid."""
    is_valid_format = is_full_match(text, _TIMESTAMP) & ~text.startswith("0000")
    return F.when(is_valid_format, text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal that fits `decimal(18,2)` without rounding; return null otherwise."""
    return F.when(is_full_match(text, _AMOUNT), text.try_cast("decimal(18,2)"))


def compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the inferable types a value matches; aggregate it with `bit_and`."""
    type_checks = [
        is_full_match(text, "-?[0-9]{1,18}"),
        is_full_match(text, r"-?[0-9]+(\.[0-9]+)?"),
        parse_timestamp(text).isNotNull(),
    ]
    type_mask = sum(check.cast("int") * 2**bit for bit, check in enumerate(type_checks))
    # Skip the regex checks for strings that sort after the digits, as all words do.
    return F.when(text > ":", 0).otherwise(type_mask)


def narrowest_type(type_mask: Column) -> Column:
    """Return the first type in the mask: `string` if no bit is set, `empty` if the mask is null."""
    type_names = [
        F.when(type_mask.bitwiseAND(2**bit) > 0, name)
        for bit, name in enumerate(_INFERABLE_TYPES)
    ]
    return F.coalesce(F.when(type_mask.isNull(), "empty"), *type_names, F.lit("string"))
