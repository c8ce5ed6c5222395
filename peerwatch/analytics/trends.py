"""Portfolio trends by month, by merchant cohort and by dashboard dimension."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio, total
from peerwatch.operators.grouping import repartition_by_keys
from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.entities import MERCHANT
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.profiles import MEASURES, to_activity, aggregate_activity
from peerwatch.plans.review import Review
from peerwatch.sources.inputs import read_tables
from peerwatch.sources.scratch import materialize

DASHBOARD_DIMENSIONS = ("category", "merchant_city", "channel", "risk_level")


def aggregate_by_category_month(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate by category and calendar month, adding the month-over-month turnover ratio."""
    enriched = _monthly_activity(transactions).join(merchants, "merchant_id")
    monthly_totals = enriched.groupBy("category", "tx_month").agg(
        F.sum("tx_count").alias("tx_count"),
        _turnover(),
        F.count_distinct("merchant_id").alias("active_merchants"),
        F.count_distinct("user_id").alias("unique_users"),
        _share_of_transactions("night_count").alias("night_tx_share"),
        _share_of_transactions("declined_count").alias("declined_share"),
    )
    previous = F.lag(F.struct("tx_month", "turnover")).over(
        Window.partitionBy("category").orderBy("tx_month")
    )
    is_consecutive = F.add_months(previous.tx_month, 1) == F.col("tx_month")
    turnover_ratio = F.when(is_consecutive, ratio("turnover", previous.turnover))
    return monthly_totals.withColumn("turnover_vs_previous", turnover_ratio)


def aggregate_by_cohort_month(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate merchant activity by registration cohort and months since registration."""
    cohort_month = F.trunc("registration_date", "month").alias("cohort_month")
    cohorts = filter_not_null(merchants, "registration_date").select(
        "merchant_id", cohort_month
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )

    months_since = _month_number("tx_month") - _month_number("cohort_month")
    merchant_months = aggregate_activity(
        _monthly_activity(transactions), ["merchant_id", "tx_month"]
    )
    cohort_activity = merchant_months.join(cohorts, "merchant_id").where(
        months_since >= 0
    )
    totals = cohort_activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_merchants"),
        F.sum("tx_count").alias("tx_count"),
        _turnover(),
        _share_of_transactions("declined_count").alias("declined_share"),
    )
    return totals.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_merchants",
        ratio("active_merchants", "cohort_size").alias("active_share"),
        "tx_count",
        "turnover",
        "declined_share",
    )


def build_dashboard_cube(ledger: Ledger, merchant_scores: DataFrame) -> DataFrame:
    """Aggregate the review window over every grouping set of the dashboard dimensions.

    Rows are pre-aggregated per user at the finest grain and repartitioned by user. The 16x
    grouping-set expansion is then aggregated within each partition, whereas `cube` would shuffle
    all of it. Partitions are sized for the expanded row count, which the shuffle size does not
    reflect.
    """
    merchant_dims = merchant_scores.select(
        "merchant_id", "category", F.col("city").alias("merchant_city"), "risk_level"
    )
    payments = (
        to_activity(ledger.window(), keep=["channel"])
        .join(ledger.parties.users, "user_id", "left_semi")
        .join(materialize(merchant_dims, "levels"), "merchant_id")
    )
    user_totals = aggregate_activity(payments, [*DASHBOARD_DIMENSIONS, "user_id"])
    grouping_sets = _cube_cells(DASHBOARD_DIMENSIONS)
    by_user = repartition_by_keys(
        user_totals, ledger.window().count() * len(grouping_sets), "user_id"
    )
    expanded = by_user.select("user_id", *MEASURES, F.inline(F.array(*grouping_sets)))
    group_keys = ["grouped_by", *DASHBOARD_DIMENSIONS]
    return (
        aggregate_activity(expanded, [*group_keys, "user_id"])
        .groupBy(*group_keys)
        .agg(
            F.sum("tx_count").alias("tx_count"),
            _turnover(),
            F.count("*").alias("unique_users"),
            _share_of_transactions("declined_count").alias("declined_share"),
        )
    )


def _cube_cells(dimensions: Sequence[str]) -> list[Column]:
    """Return one labelled struct per grouping set, with the excluded dimensions set to null."""
    return [
        F.struct(
            F.lit(",".join(subset) or "all").alias("grouped_by"),
            *[
                (F.col(name) if name in subset else F.lit(None)).alias(name)
                for name in dimensions
            ],
        )
        for size in range(len(dimensions) + 1)
        for subset in itertools.combinations(dimensions, size)
    ]


def monthly_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly turnover, unique users, night share and decline rate per category."""
    return aggregate_by_category_month(
        *_read_transactions_and_merchants(spark, input_dir)
    )


def merchant_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute retention, turnover and decline rate for each monthly merchant cohort."""
    return aggregate_by_cohort_month(
        *_read_transactions_and_merchants(spark, input_dir)
    )


def dashboard_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute totals for every combination of category, city, channel and merchant risk level."""
    ledger = Ledger.read(spark, input_dir)
    return build_dashboard_cube(
        ledger, Review.of(ledger).scores(MERCHANT, peer_ranks=False)
    )


def _read_transactions_and_merchants(
    spark: SparkSession, input_dir: str
) -> list[DataFrame]:
    return list(
        read_tables(spark, input_dir, ["card_transactions", "merchants"]).values()
    )


def _monthly_activity(transactions: DataFrame) -> DataFrame:
    activity = to_activity(filter_not_null(transactions, "tx_timestamp"))
    return activity.withColumn("tx_month", F.trunc("tx_date", "month"))


def _month_number(date_col: str) -> Column:
    return (F.year(date_col) * 12 + F.month(date_col)).cast("long")


def _turnover() -> Column:
    return as_double(total("approved_amount")).alias("turnover")


def _share_of_transactions(count_col: str) -> Column:
    return ratio(F.sum(count_col), F.sum("tx_count"))
