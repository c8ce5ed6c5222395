"""Sequential patterns in each user's full payment history.

Duplicate rows are counted once. `GroupOrder` splits high-volume users into slices to handle skew.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double
from peerwatch.functions.payments import (
    approved_amount,
    indicator,
    is_approved,
    is_declined,
)
from peerwatch.functions.times import seconds_between
from peerwatch.operators.ordered import GroupOrder, last_non_null, lag, running_sum
from peerwatch.operators.relational import filter_not_null
from peerwatch.operators.trailing import TrailingSum, fit_trailing_totals
from peerwatch.session import run_concurrently
from peerwatch.sources.inputs import read_table
from peerwatch.sources.scratch import materialize

TIME_ORDER = ("tx_timestamp", "tx_id")
MIN_DECLINE_RUN = 3
DOUBLE_CHARGE_SECONDS = 60
CITY_CHANGE_SECONDS = 3600


def compute_recent_activity(transactions: DataFrame) -> DataFrame:
    """Compute each payment's trailing user (1h and 24h) and merchant (1h) activity."""
    valid = filter_not_null(transactions, "user_id", "merchant_id", "tx_timestamp")
    projected = valid.select(
        "user_id", "merchant_id", *TIME_ORDER, approved_amount().alias("paid")
    )
    payments = materialize(projected.distinct(), "payments")

    one = F.lit(1)
    hour = timedelta(hours=1)
    day = timedelta(days=1)
    user_sums = {
        "user_tx_1h": TrailingSum(one, hour),
        "user_tx_24h": TrailingSum(one, day),
        "user_amount_24h": TrailingSum(F.col("paid"), day),
    }
    merchant_sums = {"merchant_tx_1h": TrailingSum(one, hour)}
    fit_tasks = [
        partial(
            fit_trailing_totals, payments, "user_id", "tx_timestamp", user_sums, "tx_id"
        ),
        partial(
            fit_trailing_totals, payments, "merchant_id", "tx_timestamp", merchant_sums
        ),
    ]
    add_user_totals, add_merchant_totals = run_concurrently(
        payments.sparkSession, lambda fit: fit(), fit_tasks
    )
    with_totals = add_merchant_totals(add_user_totals(payments).drop("user_id", "paid"))
    gap_seconds = F.floor(seconds_between("previous_time", "tx_timestamp")).cast("long")
    return with_totals.select(
        "tx_id",
        "user_tx_1h",
        "user_tx_24h",
        as_double("user_amount_24h"),
        "merchant_tx_1h",
        gap_seconds.alias("seconds_since_previous"),
    )


def find_decline_runs(
    transactions: DataFrame, min_length: int = MIN_DECLINE_RUN
) -> DataFrame:
    """Return one row per run of at least `min_length` consecutive declined payments by a user.

    Uses gaps and islands: the count of preceding non-declined payments is the same for a run and
    the payment that ends it, so grouping by it also shows whether the run ended in an approval.
    """
    payments = filter_not_null(transactions, "user_id", "tx_timestamp").select(
        "user_id", *TIME_ORDER, "merchant_id", "status"
    )
    run_end_flag = 1 - indicator(is_declined())
    with_run_ends = GroupOrder.fit(payments, ["user_id"], TIME_ORDER).with_columns(
        payments.distinct(), ends=running_sum(run_end_flag), after_end=lag(run_end_flag)
    )
    run_payments = with_run_ends.where(is_declined() | (F.col("after_end") == 0))
    first_decline = F.min(F.when(is_declined(), F.struct(*TIME_ORDER)))
    runs = run_payments.groupBy(
        "user_id", (F.col("ends") - run_end_flag).alias("run_no")
    ).agg(
        first_decline.tx_id.alias("first_tx_id"),
        first_decline.tx_timestamp.alias("run_start"),
        F.max(F.when(is_declined(), F.col("tx_timestamp"))).alias("run_end"),
        F.count_if(is_declined()).alias("declines"),
        F.count_distinct(F.when(is_declined(), F.col("merchant_id"))).alias(
            "distinct_merchants"
        ),
        (F.count_if(is_approved()) > 0).alias("then_approved"),
    )
    return runs.where(F.col("declines") >= min_length).select(
        "first_tx_id",
        "user_id",
        "run_start",
        "run_end",
        "declines",
        "distinct_merchants",
        "then_approved",
    )


def find_double_charges(
    transactions: DataFrame, max_gap_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find approved payments that repeat a user, merchant and amount within `max_gap_seconds`."""
    charge_keys = ["user_id", "merchant_id", "amount"]
    valid = filter_not_null(transactions, "user_id", "merchant_id", "tx_timestamp")
    charges = valid.where(is_approved() & (F.col("amount") > 0)).select(
        *charge_keys, *TIME_ORDER
    )
    order = GroupOrder.fit(charges, charge_keys, TIME_ORDER)

    lagged = order.with_columns(charges.distinct(), before=lag(F.struct(*TIME_ORDER)))
    is_repeat = (
        seconds_between("before.tx_timestamp", "tx_timestamp") <= max_gap_seconds
    )
    chain_start = F.when(is_repeat, None).otherwise(F.col("tx_id"))
    with_original_id = order.with_columns(
        lagged, original_tx_id=last_non_null(chain_start)
    )
    return with_original_id.where(is_repeat).select(
        "tx_id",
        *charge_keys,
        F.col("before.tx_id").alias("previous_tx_id"),
        "original_tx_id"
    )


def find_city_changes(
    transactions: DataFrame,
    merchants: DataFrame,
    max_gap_seconds: int = CITY_CHANGE_SECONDS,
) -> DataFrame:
    """Find a user's consecutive card-present payments that change city within `max_gap_seconds`."""
    valid = filter_not_null(transactions, "user_id", "tx_timestamp")
    card_present = valid.where(F.col("channel") == "card_present")
    payments = card_present.select("user_id", "merchant_id", *TIME_ORDER)
    cities = filter_not_null(merchants, "city").select("merchant_id", "city")
    with_city = payments.distinct().join(cities, "merchant_id")
    lagged = GroupOrder.fit(payments, ["user_id"], TIME_ORDER).with_columns(
        with_city, before=lag(F.struct(*TIME_ORDER, "city"))
    )
    gap_seconds = seconds_between("before.tx_timestamp", "tx_timestamp")
    return lagged.where(
        (gap_seconds <= max_gap_seconds) & (F.col("before.city") != F.col("city"))
    ).select(
        "tx_id",
        "user_id",
        F.col("before.tx_id").alias("previous_tx_id"),
        F.col("before.city").alias("from_city"),
        F.col("city").alias("to_city"),
        F.floor(gap_seconds).cast("long").alias("gap_seconds"),
    )


def transaction_velocity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each payment's trailing user and merchant activity, for intraday velocity rules."""
    return compute_recent_activity(read_table(spark, input_dir, "card_transactions"))


def decline_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs of three or more consecutive declines for a user, a sign of card testing."""
    return find_decline_runs(read_table(spark, input_dir, "card_transactions"))


def double_charges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find charges repeated within a minute under a new id, which duplicate counts miss."""
    return find_double_charges(read_table(spark, input_dir, "card_transactions"))


def rapid_city_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find cards presented in two cities within an hour, a sign of card cloning."""
    transactions = read_table(spark, input_dir, "card_transactions")
    return find_city_changes(transactions, read_table(spark, input_dir, "merchants"))
