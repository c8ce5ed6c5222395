"""Activity data underlying the metrics, at each grain from transaction to entity profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double
from peerwatch.functions.payments import (
    approved_total,
    indicator,
    is_night,
    is_out_of_home_city,
    tx_date,
)
from peerwatch.plans.entities import MERCHANT, USER
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.sources.outputs import cast_decimals_to_double

_DAILY_PEAK_COLUMNS = ("max_daily_tx_count", "max_daily_amount")


def trailing_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw transactions for the 91 days ending on the latest transaction date."""
    return Ledger.read(spark, input_dir).window()


def enrich_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inner-join the window's transactions to users and merchants, and add risk indicators."""
    enriched = Ledger.read(spark, input_dir).enriched()
    return enriched.select(
        "tx_id",
        "user_id",
        "merchant_id",
        "tx_timestamp",
        "amount",
        "channel",
        "status",
        "user_city",
        "segment",
        "risk_profile",
        "category",
        "merchant_city",
        "merchant_size",
        F.hour("tx_timestamp").cast("long").alias("tx_hour"),
        indicator(is_night()).alias("is_night"),
        indicator(is_out_of_home_city()).alias("is_out_of_home_city"),
    )


def user_daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the transaction count and approved amount per user and active date in the window."""
    payments = Ledger.read(spark, input_dir).enriched()
    return payments.groupBy("user_id", tx_date()).agg(
        F.count("*").alias("daily_tx_count"),
        as_double(approved_total()).alias("daily_amount"),
    )


def merchant_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active merchant's volume, distinct user count and transaction shares.

    Values are unrounded and do not include peer comparisons.
    """
    return cast_decimals_to_double(Review.read(spark, input_dir).profiles(MERCHANT))


def user_profile_with_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active user's volume, distinct merchant count, shares and daily peaks.

    Values are unrounded and do not include peer comparisons.
    """
    return cast_decimals_to_double(Review.read(spark, input_dir).profiles(USER))


def user_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active user's totals over the whole window."""
    return user_profile_with_peaks(spark, input_dir).drop(*_DAILY_PEAK_COLUMNS)


def user_daily_peaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each active user's maximum daily count and amount, possibly from different dates."""
    return user_profile_with_peaks(spark, input_dir).select(
        "user_id", *_DAILY_PEAK_COLUMNS
    )
