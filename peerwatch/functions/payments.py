"""Column expressions for payment attributes. All string comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerwatch.functions.numbers import total

APPROVED = "approved"
DECLINED = "declined"
# Night is hours 0 to 5, inclusive.
NIGHT_HOURS = 6
# Device ids that terminals send when they cannot identify the device.
PLACEHOLDER_DEVICES = ("", "unknown")


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def is_approved() -> Column:
    return F.col("status") == APPROVED


def is_declined() -> Column:
    return F.col("status") == DECLINED


def is_night() -> Column:
    return F.hour("tx_timestamp") < NIGHT_HOURS


def is_out_of_home_city() -> Column:
    """Check whether the user and merchant cities differ; null if either is null."""
    return F.col("user_city") != F.col("merchant_city")


def has_real_device() -> Column:
    return ~F.col("device_id").isin(*PLACEHOLDER_DEVICES)


def tx_date() -> Column:
    return F.col("tx_timestamp").cast("date").alias("tx_date")


def approved_amount() -> Column:
    """Return the amount for approved payments and null otherwise."""
    return F.when(is_approved(), F.col("amount"))


def approved_total() -> Column:
    """Return the exact sum of approved amounts, or 0 if there are none."""
    return total(approved_amount())
