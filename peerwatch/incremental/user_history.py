"""User profile history (SCD Type 2) and point-in-time enrichment of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.payments import indicator, is_out_of_home_city
from peerwatch.operators.ordered import GroupOrder, lead, lag, rank
from peerwatch.operators.relational import filter_not_null, latest_per_key
from peerwatch.operators.trailing import join_as_of
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.sources.inputs import read_table, read_tables
from peerwatch.sources.schemas import TABLES, validate_table_schema
from peerwatch.sources.scratch import materialize, resolve_output_folder
from peerwatch.sources.snapshots import KeyedLog, KeyedTable

PROFILE_COLUMNS = ("city", "segment", "risk_profile")


def _initial_states(users: DataFrame) -> DataFrame:
    return validate_table_schema(
        users, "card_users", ["user_id", *PROFILE_COLUMNS]
    ).select(
        "user_id",
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("long").alias("update_id"),
        *PROFILE_COLUMNS,
    )


def _updated_states(updates: DataFrame) -> DataFrame:
    valid_from = F.col("effective_at").alias("valid_from")
    return validate_table_schema(updates, "user_updates").select(
        "user_id", valid_from, "update_id", *PROFILE_COLUMNS
    )


def _versions(states: DataFrame) -> DataFrame:
    """Keep the latest update per user and timestamp, drop no-ops, and assign version numbers."""
    order = GroupOrder.fit(states, ["user_id"], ["valid_from"])
    deduplicated = latest_per_key(
        states, ["user_id", "valid_from"], ["update_id"]
    ).drop("update_id")
    profile = F.struct(*PROFILE_COLUMNS)
    with_previous = order.with_columns(deduplicated, earlier=lag(profile))
    changes = with_previous.where(~profile.eqNullSafe(F.col("earlier"))).drop("earlier")
    versioned = order.with_columns(
        changes, version_no=rank(), valid_to=lead("valid_from")
    )
    return versioned.select(
        "user_id", "version_no", "valid_from", "valid_to", *PROFILE_COLUMNS
    )


def build_user_versions(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per user profile version. A null `valid_from` or `valid_to` is unbounded."""
    return _versions(_initial_states(users).unionByName(_updated_states(updates)))


class UserHistory:
    """A persisted SCD Type 2 user table that accepts out-of-order updates.

    All updates are retained, because a backdated update can turn a later no-op into a real change.
    A merge rebuilds versions only for the users in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._states = KeyedLog(spark, f"{folder}/user_states", ["user_id"])
        self._versions = KeyedTable(spark, f"{folder}/user_history", ["user_id"])

    def start(self, users: DataFrame) -> None:
        """Store each user's initial version if the tables do not exist yet."""
        if not self._states.exists:
            self._states.append(_initial_states(users))
        if not self._versions.exists:
            self._versions.upsert(_versions(self._states.read()))

    def merge(self, updates: DataFrame, batch: int) -> None:
        self._states.append(_updated_states(updates), batch)
        if not self._versions.includes(batch):
            self._versions.upsert(_versions(self._states.read(matching=updates)), batch)

    def read(self) -> DataFrame:
        return self._versions.read()


def join_profile_as_of(
    transactions: DataFrame, merchants: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join deduplicated payments to the user profile version valid at transaction time.

    Payments without a user id, a timestamp or a known merchant are dropped.
    """
    merchant_cities = merchants.select(
        "merchant_id", F.col("city").alias("merchant_city")
    )
    valid_transactions = filter_not_null(
        transactions, "user_id", "merchant_id", "tx_timestamp"
    )
    payments = valid_transactions.select(
        "tx_id", "user_id", "merchant_id", "tx_timestamp"
    ).distinct()
    profiles = versions.drop("valid_to").withColumnRenamed("city", "user_city")
    enriched = join_as_of(
        materialize(payments, "payments"),
        materialize(profiles, "versions"),
        "user_id",
        "tx_timestamp",
        "valid_from",
    )
    return enriched.join(merchant_cities, "merchant_id").select(
        "tx_id",
        "user_id",
        "version_no",
        "user_city",
        "segment",
        "risk_profile",
        "merchant_city",
        indicator(is_out_of_home_city()).alias("is_out_of_home_city"),
    )


def user_history_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the users, merge their profile updates in batches, and return the versioned table."""
    folder = resolve_output_folder(spark, output_dir)
    history = UserHistory(spark, folder)
    history.start(read_table(spark, input_dir, "card_users"))
    source_columns = {"user_updates": list(TABLES["user_updates"])}
    batch_source = IncrementalBatches(
        spark, f"{folder}/user_history/deliveries", source_columns, "update_id"
    )
    for batch_id in batch_source.take_evenly(input_dir, batches):
        history.merge(batch_source.batch("user_updates", batch_id), batch_id)
    return history.read()


def point_in_time_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich payments with point-in-time user profiles so relocation is not mistaken for travel."""
    names = ["card_transactions", "merchants", "card_users", "user_updates"]
    transactions, merchants, users, updates = read_tables(
        spark, input_dir, names
    ).values()
    return join_profile_as_of(
        transactions, merchants, build_user_versions(users, updates)
    )
