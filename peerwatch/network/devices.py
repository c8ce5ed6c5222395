"""Link users who paid with the same device at any point in the transaction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import total
from peerwatch.functions.payments import has_real_device
from peerwatch.operators.graph import connected_components, find_nearest_sources
from peerwatch.operators.relational import filter_not_null, with_group_aggregates
from peerwatch.plans.entities import USER
from peerwatch.review.cases import distinct_labels
from peerwatch.sources.inputs import read_tables
from peerwatch.sources.scratch import materialize


def find_shared_device_users(transactions: DataFrame) -> DataFrame:
    """Return the users of each multi-user device, with its lowest user ID as `first_user`."""
    device_users = (
        filter_not_null(transactions, "user_id")
        .where(has_real_device())
        .select("device_id", "user_id")
    )
    with_counts = with_group_aggregates(
        device_users.distinct(),
        ["device_id"],
        users=F.count("*"),
        first_user=F.min("user_id"),
    )
    return materialize(
        with_counts.where(F.col("users") > 1).drop("users"), "shared-devices"
    )


def find_rings(transactions: DataFrame, cases: DataFrame) -> DataFrame:
    """Return one row per linked user, with their ring's user, device and known case counts.

    Linking each user of a device to its `first_user` connects them all with one edge per user.
    """
    device_users = find_shared_device_users(transactions)
    members = connected_components(device_users.select("user_id", "first_user")).toDF(
        "user_id", "ring_id"
    )
    # Attribute each device to its first user so that it is counted only once.
    device_counts = (
        device_users.where(F.col("user_id") == F.col("first_user"))
        .groupBy("user_id")
        .count()
    )
    labelled = _get_labelled_users(cases).withColumn("is_case", F.lit(True))
    enriched = members.join(device_counts, "user_id", "left").join(
        labelled, "user_id", "left"
    )
    return with_group_aggregates(
        enriched,
        ["ring_id"],
        ring_size=F.count("*"),
        ring_devices=total("count"),
        ring_cases=F.count("is_case"),
    ).drop("count", "is_case")


def compute_hops_from_cases(transactions: DataFrame, cases: DataFrame) -> DataFrame:
    """Return each reachable user's nearest labelled user and its distance in shared-device hops."""
    memberships = find_shared_device_users(transactions).select("user_id", "device_id")
    nearest_cases = find_nearest_sources(
        memberships.toDF("node", "hub"), _get_labelled_users(cases)
    )
    return nearest_cases.toDF("user_id", "hops", "nearest_case")


def device_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of users who share devices and count the known cases in each."""
    return find_rings(*_read_transactions_and_cases(spark, input_dir))


def hops_to_known_case(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the number of shared-device hops from each user to the nearest known case."""
    return compute_hops_from_cases(*_read_transactions_and_cases(spark, input_dir))


def _get_labelled_users(cases: DataFrame) -> DataFrame:
    users = distinct_labels(cases).where(F.col("object_type") == USER.name)
    return users.select(F.col("object_id").alias("user_id"))


def _read_transactions_and_cases(
    spark: SparkSession, input_dir: str
) -> list[DataFrame]:
    return list(
        read_tables(spark, input_dir, ["card_transactions", "injected_cases"]).values()
    )
