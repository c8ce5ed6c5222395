"""Streaming jobs for user signals: burst alerts, spending sessions and shared devices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, total
from peerwatch.functions.payments import (
    approved_amount,
    has_real_device,
    indicator,
    is_declined,
    tx_date,
)
from peerwatch.functions.times import MICROS_PER_SECOND, epoch_micros, seconds_between
from peerwatch.operators.relational import (
    join_null_safe,
    filter_not_null,
    top_n_per_group,
)
from peerwatch.plans.entities import USER
from peerwatch.plans.ledger import Parties
from peerwatch.sources.outputs import cast_decimals_to_double
from peerwatch.sources.scratch import materialize
from peerwatch.sources.snapshots import KeyedLog, KeyedTable, collect_distinct_dates
from peerwatch.streaming.job import (
    POSTED_DATE,
    StreamJob,
    is_late,
    open_payment_log,
    deduplicate_payments,
)

BURST_THRESHOLD = int(USER.scorecard.rule_for("max_daily_tx_count").threshold)
SESSION_GAP_SECONDS = 30 * 60


class BurstAlerts(StreamJob):
    """Alerts as soon as a user's daily count reaches the burst threshold, then keeps it updated."""

    name = "burst_alerts"
    _DAY = ["user_id", "tx_date"]

    def __init__(
        self, spark: SparkSession, parties: Parties, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._parties = parties
        self._payments = KeyedLog(
            spark, f"{self.folder}/payments", self._DAY, "tx_date"
        )
        self._alerts = KeyedTable(spark, f"{self.folder}/alerts", self._DAY)

    def plan(self, stream: DataFrame) -> DataFrame:
        return filter_not_null(stream, "tx_timestamp").select(
            "user_id",
            "merchant_id",
            "tx_timestamp",
            tx_date(),
            approved_amount().alias("paid"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched = self._parties.enrich(batch_df).select(
            *self._DAY,
            "merchant_id",
            "tx_timestamp",
            F.lit(1).cast("long").alias("payments"),
            F.zeroifnull("paid").cast("decimal(28,2)").alias("paid"),
        )
        self._payments.append(enriched, batch_id)

        # Scan only keys and counts to find the few burst days, then read full rows for just those.
        affected = self._payments.read(matching=batch_df)
        daily_counts = affected.groupBy(*self._DAY).agg(F.sum("payments").alias("size"))
        burst_days = materialize(
            daily_counts.where(F.col("size") >= BURST_THRESHOLD), "user-days"
        )
        burst_payments = materialize(self._payments.read(matching=burst_days), "bursts")

        totals = burst_payments.groupBy(*self._DAY).agg(
            F.sum("payments").alias("daily_tx_count"),
            F.count_distinct("merchant_id").alias("distinct_merchants"),
            as_double(F.sum("paid")).alias("daily_amount"),
        )
        cum_count = F.sum("payments").over(
            Window.partitionBy(*self._DAY).orderBy("place")
        )
        threshold_times = (
            top_n_per_group(
                burst_payments, self._DAY, ["tx_timestamp"], BURST_THRESHOLD, "place"
            )
            .withColumn(
                "reached_at",
                F.when(cum_count >= BURST_THRESHOLD, F.col("tx_timestamp")),
            )
            .groupBy(*self._DAY)
            .agg(F.min("reached_at").alias("reached_at"))
        )
        alerts = totals.join(threshold_times, self._DAY).join(
            self._parties.users, "user_id"
        )
        measures = [
            "daily_tx_count",
            "distinct_merchants",
            "daily_amount",
            "reached_at",
        ]
        self._alerts.upsert(alerts.select(*self._DAY, "segment", *measures), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that are at most the session gap apart.

    Partial sessions that start in the same 30-minute bucket always merge. Pre-aggregating them
    before the shuffle limits the window function to 48 rows per user per day, regardless of volume.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return df.groupBy("user_id", group_key.alias("_group")).agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("declined_count").alias("declined_count"),
            total("amount").cast("decimal(28,2)").alias("amount"),
        )

    bucket_id = F.floor(
        epoch_micros("session_start") / (SESSION_GAP_SECONDS * MICROS_PER_SECOND)
    )
    buckets = aggregate_sessions(partial_sessions, bucket_id)
    window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = indicator(
        seconds_between(previous_end, "session_start") > SESSION_GAP_SECONDS
    )
    numbered = buckets.withColumn("opens", is_new).withColumn(
        "number", F.sum("opens").over(window)
    )
    return aggregate_sessions(numbered.drop("_group"), F.col("number")).drop("_group")


class UserSessions(StreamJob):
    """Sessionizes each user's payments. The result includes sessions that are still open."""

    name = "user_sessions"
    _KEY = ["user_id", "session_end", "end_date"]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._seen = open_payment_log(spark, f"{self.folder}/seen")
        self._sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            self._KEY,
            "end_date",
            value_column="tx_count",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        on_time = filter_not_null(stream, "user_id", "tx_timestamp").where(~is_late())
        return on_time.select(
            "tx_id",
            "posted_at",
            "user_id",
            F.col("tx_timestamp").alias("session_start"),
            indicator(is_declined()).alias("declined_count"),
            approved_amount().alias("amount"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(deduplicate_payments(batch_df, self._seen), "payments")
        partials = new_df.withColumns(
            {"session_end": F.col("session_start"), "tx_count": F.lit(1)}
        )
        affected = self._sessions_near(partials)
        merged = merge_sessions(partials.select(*affected.columns).union(affected))
        # Add a tombstone (key-only row) for each stored session that was re-merged.
        changes = merged.unionByName(
            affected["user_id", "session_end"], allowMissingColumns=True
        )
        end_date = F.col("session_end").cast("date")
        # Commit the ids last so that a retry of this batch treats the same payments as new.
        self._sessions.upsert(changes.withColumn("end_date", end_date), batch_id)
        self._seen.append(new_df.select("tx_id", POSTED_DATE), batch_id)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._sessions.read()).drop("end_date")

    def _sessions_near(self, new_df: DataFrame) -> DataFrame:
        """Return the stored sessions within one session gap of a new payment by the same user."""
        start = F.col("session_start")
        gap = F.lit(timedelta(seconds=SESSION_GAP_SECONDS))
        times = new_df.select("user_id", start, start.cast("date")).toDF(
            "payer", "time", "paid_on"
        )
        dates = self._sessions.exists and collect_distinct_dates(times, "paid_on")
        if not dates:
            return merge_sessions(new_df.limit(0))
        date_range = (min(dates) - timedelta(days=1), date.max)
        stored = self._sessions.read(new_df.select("user_id"), date_range).drop(
            "end_date"
        )
        lower = start - gap
        upper = F.col("session_end") + gap
        covered_date = F.explode(F.sequence(lower.cast("date"), upper.cast("date")))
        # A user has at most about 48 sessions a day, which bounds the comparisons per payment.
        by_day = stored.withColumn("day", covered_date).where(F.col("day").isin(dates))
        join_on = F.expr("user_id = payer AND day = paid_on") & F.col("time").between(
            lower, upper
        )
        matched = by_day.join(times, join_on, "left_semi")
        return materialize(matched.drop("day").distinct(), "sessions")


class SharedDevices(StreamJob):
    """Detects devices that more than one user has paid with.

    Each device row stores its two earliest users and a user count. The device-user pairs live in a
    separate table, so updating even a hot key such as a public kiosk reads only a few rows.
    """

    name = "shared_devices"
    _USE = ["device_id", "user_id"]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._uses = KeyedTable(spark, f"{self.folder}/uses", self._USE)
        self._devices = KeyedTable(spark, f"{self.folder}/devices", ["device_id"])

    def plan(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_not_null(stream, "user_id", "tx_timestamp").where(
            has_real_device()
        )
        return valid_df.select(*self._USE, "tx_timestamp")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        pairs = batch_df.groupBy(*self._USE).agg(
            F.min("tx_timestamp").alias("since"),
            F.max("tx_timestamp").alias("last_seen"),
        )
        batch_usage = materialize(self._with_news(pairs), "uses")
        combined_usage = batch_usage
        if self._devices.exists:
            stored = self._devices.read(matching=batch_usage).select(
                "*", F.posexplode("earliest")
            )
            count_on_first_row = F.when(F.col("pos") == 0, F.col("user_count")).alias(
                "user_count"
            )
            combined_usage = batch_usage.unionByName(
                stored.select("device_id", "col.*", "last_seen", count_on_first_row)
            )

        users = combined_usage.groupBy(*self._USE).agg(F.min("since").alias("since"))
        first_two_users = top_n_per_group(
            users, ["device_id"], ["since", "user_id"], 2, "no"
        )
        earliest_users = first_two_users.groupBy("device_id").agg(
            F.sort_array(F.collect_list(F.struct("since", "user_id"))).alias("earliest")
        )
        totals = combined_usage.groupBy("device_id").agg(
            F.sum("user_count").alias("user_count"),
            F.max("last_seen").alias("last_seen"),
        )
        # Commit the pairs last so that a retry of this batch treats the same users as new.
        self._devices.upsert(totals.join(earliest_users, "device_id"), batch_id)
        self._uses.upsert(
            batch_usage.where(F.col("user_count") == 1).select(*self._USE), batch_id
        )

    def read(self) -> DataFrame:
        first_user = F.get("earliest", 0)
        second_user = F.get("earliest", 1)
        shared = self._devices.read().where(F.col("user_count") > 1)
        return shared.select(
            "device_id",
            "user_count",
            first_user.user_id.alias("first_user_id"),
            second_user.user_id.alias("second_user_id"),
            second_user.since.alias("shared_since"),
            "last_seen",
        )

    def _with_news(self, pairs: DataFrame) -> DataFrame:
        """Add `user_count`: 1 if the device-user pair was not in an earlier batch, else 0."""
        is_new = F.lit(True)
        if self._uses.exists:
            stored_pairs = self._uses.read(matching=pairs).withColumn(
                "seen", F.lit(True)
            )
            pairs = pairs.join(stored_pairs, self._USE, "left")
            is_new = F.isnull("seen")
        return pairs.withColumn("user_count", indicator(is_new)).drop("seen")


def stream_burst_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and alert as soon as a user reaches 25 payments in a day."""
    return BurstAlerts(spark, Parties.read(spark, input_dir), output_dir).replay(
        input_dir
    )


def stream_user_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into spending sessions that end after 30 minutes of inactivity."""
    return UserSessions(spark, output_dir).replay(input_dir)


def stream_shared_devices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and report each device once a second user pays with it."""
    return SharedDevices(spark, output_dir).replay(input_dir)
