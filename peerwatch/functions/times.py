"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Several built-ins (`date_format`, `date_trunc`, `timestampdiff`, `unix_timestamp`) convert through
the session time zone and shift times that fall in a daylight-saving gap. These helpers do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_column

MICROS_PER_SECOND = 1_000_000


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)
    return (seconds * MICROS_PER_SECOND).cast("long")


def whole_second_text(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
