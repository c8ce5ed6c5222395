"""Approximate aggregations using bounded-size, mergeable sketches where exact ones are costly."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double
from peerwatch.functions.payments import is_approved, tx_date
from peerwatch.operators.relational import filter_not_null, union_all
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger
from peerwatch.sources.inputs import read_table
from peerwatch.sources.outputs import save_parquet

PERCENTILES = (50, 90, 95, 99)
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A sketch keeps 2^13 user hashes: exact below that, with a standard error of 1.1% above.
SKETCH_SIZE_LOG2 = 13
SPAN_DAYS = (7, 30, WINDOW_DAYS)
HEAVY_HITTER_COLUMNS = ("user_id", "merchant_id", "device_id")
HEAVY_HITTER_MIN_SHARE = 0.002


def compute_category_quantiles(
    transactions: DataFrame,
    merchants: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of approved amounts, using one sketch per category."""
    approved = filter_not_null(transactions.where(is_approved()), "amount").join(
        merchants, "merchant_id"
    )
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = approved.groupBy("category").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            as_double("amount"), probabilities, QUANTILE_ACCURACY
        ).alias("amounts"),
    )
    percent = (
        F.get(F.lit(list(percentiles)), F.col("pos")).cast("long").alias("percent")
    )
    exploded = quantiles.select("category", "n", F.posexplode("amounts"))
    return exploded.select("category", percent, "n", F.col("col").alias("amount"))


def build_daily_user_sketches(ledger: Ledger) -> DataFrame:
    """Aggregate `tx_count` and a `users` sketch per merchant and date in the analysis window.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """
    return (
        ledger.enriched()
        .groupBy("merchant_id", tx_date())
        .agg(
            F.count("*").alias("tx_count"),
            F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE_LOG2).alias("users"),
        )
    )


def merge_user_sketches(
    sketches: DataFrame, end_date: date | None, span_days: Sequence[int] = SPAN_DAYS
) -> DataFrame:
    """Merge daily sketches into per-merchant totals over trailing windows ending on `end_date`."""
    age_days = F.datediff(F.lit(end_date).cast("date"), "tx_date")
    exploded = sketches.withColumn(
        "span_days", F.explode(F.lit(list(span_days)).cast("array<long>"))
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_SIZE_LOG2))
    return (
        exploded.where(age_days.between(0, F.col("span_days") - 1))
        .groupBy("merchant_id", "span_days")
        .agg(F.sum("tx_count").alias("tx_count"), estimate.alias("unique_users"))
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find and count the values that make up at least `min_share` of a column's non-null rows.

    A frequent-items pass returns at most 2 / `min_share` candidates, with no false negatives. Only
    the candidates are then counted, so no other id is ever shuffled.
    """
    values = filter_not_null(df, column).select(F.col(column).alias("key_value"))
    frequent_items = values.freqItems(["key_value"], min_share / 2)
    candidates = frequent_items.select(
        F.explode(frequent_items.columns[0]).alias("candidate")
    )
    counts = (
        values.join(
            F.broadcast(candidates), F.col("key_value") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("approx_count"))
    )
    candidate_struct = F.when(
        F.col("candidate").isNotNull(), F.struct("candidate", "approx_count")
    )
    candidate_counts = counts.agg(
        F.collect_list(candidate_struct).alias("counts"),
        F.sum("approx_count").alias("total_rows"),
    ).select(F.lit(column).alias("key_column"), F.inline("counts"), "total_rows")
    heavy_hitters = candidate_counts.where(
        F.col("approx_count") / F.col("total_rows") >= min_share
    )
    return heavy_hitters.withColumnRenamed("candidate", "key_value")


def approx_amount_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of approved amounts per merchant category."""
    transactions = read_table(spark, input_dir, "card_transactions")
    return compute_category_quantiles(
        transactions, read_table(spark, input_dir, "merchants")
    )


def approx_unique_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily sketches and merge them to estimate 7-, 30- and 91-day unique users per merchant."""
    ledger = Ledger.read(spark, input_dir)
    sketches = save_parquet(
        build_daily_user_sketches(ledger), output_dir, "merchant_day_sketches"
    )
    return merge_user_sketches(sketches, ledger.latest_date)


def approx_heavy_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the users, merchants and devices that each account for at least 0.2% of all payments."""
    transactions = read_table(spark, input_dir, "card_transactions")
    return union_all(
        find_heavy_hitters(transactions, column) for column in HEAVY_HITTER_COLUMNS
    )
