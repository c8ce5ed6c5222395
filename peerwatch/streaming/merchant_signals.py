"""Streaming jobs for daily turnover, merchant alerts and merchant scores."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio, total
from peerwatch.functions.payments import is_approved, tx_date
from peerwatch.incremental.rolling_scores import TrailingWindowStore
from peerwatch.operators.grouping import repartition_by_keys
from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.entities import MERCHANT
from peerwatch.plans.ledger import SCORING_INPUT_COLUMNS, Parties
from peerwatch.plans.profiles import to_activity, aggregate_activity
from peerwatch.plans.queue import queue_order
from peerwatch.sources.outputs import cast_decimals_to_double
from peerwatch.sources.scratch import materialize
from peerwatch.sources.snapshots import (
    DatePartitionedTable,
    KeyedLog,
    KeyedTable,
    SnapshotTable,
    collect_distinct_dates,
)
from peerwatch.streaming.job import StreamJob, is_late

ALERT_WINDOW = timedelta(hours=24)
ALERT_SLIDE = timedelta(hours=6)
# Shares computed from fewer payments than this are too noisy to alert on.
ALERT_MIN_PAYMENTS = 10


class DailyTurnover(StreamJob):
    """Approved turnover per date. State is one row per date, so late data is never dropped."""

    name = "daily_turnover"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._days = DatePartitionedTable(spark, f"{self.folder}/days", "tx_date")

    def plan(self, stream: DataFrame) -> DataFrame:
        posted_after_tx_date = F.col("posted_at").cast("date") > F.col("tx_date")
        approved = filter_not_null(stream.where(is_approved()), "tx_timestamp")
        return (
            approved.withColumn("tx_date", tx_date())
            .groupBy("tx_date")
            .agg(
                F.count("*").alias("tx_count"),
                total("amount").alias("amount"),
                F.count_if(posted_after_tx_date).alias("late_count"),
                total(F.when(posted_after_tx_date, F.col("amount"))).alias(
                    "late_amount"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df, "days")
        self._days.replace_dates(
            collect_distinct_dates(updates, "tx_date"), updates, batch_id
        )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._days.read())


class MerchantAlerts(StreamJob):
    """Alerts on sliding 24-hour windows where a merchant triggers the night or declined share rule.

    An alert is retracted if later payments bring the shares back below their thresholds.

    Each payment is counted and stored once, in a *slot*: the tumbling window between two sliding
    window starts. Windows affected by a batch are recomputed from their slots, and only the
    resulting alerts are stored.
    """

    name = "merchant_alerts"
    _KEY = ["merchant_id", "window_start", "window_date"]
    _SLOT = ["merchant_id", "slot_start", "slot_date"]
    _COUNTS = ["tx_count", "night_count", "declined_count"]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        if SnapshotTable(spark, f"{self.folder}/windows").exists:
            raise ValueError(
                f"{self.folder} holds windows, not slots; replay into a new folder"
            )
        merchant_day_key = ["merchant_id", "slot_date"]
        self._slots = KeyedLog(
            spark, f"{self.folder}/slots", merchant_day_key, "slot_date"
        )
        self._alerts = KeyedTable(
            spark,
            f"{self.folder}/alerts",
            self._KEY,
            "window_date",
            value_column="tx_count",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        on_time = filter_not_null(stream, "merchant_id", "tx_timestamp").where(
            ~is_late()
        )
        slot = F.window("tx_timestamp", f"{ALERT_SLIDE.total_seconds():.0f} seconds")
        return (
            to_activity(on_time, keep=["tx_timestamp"])
            .withColumn("slot_start", slot.start)
            .withColumn("slot_date", F.col("slot_start").cast("date"))
            .select(*self._SLOT, *self._COUNTS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_slots = materialize(
            aggregate_activity(batch_df, self._SLOT, self._COUNTS), "slots"
        )
        slots = new_slots.withColumn("is_new", F.lit(True))
        if self._slots.exists:
            dates = F.sequence(F.date_sub("slot_date", 1), F.date_add("slot_date", 1))
            lookup_keys = new_slots.select(
                "merchant_id", F.explode(dates).alias("slot_date")
            )
            stored_slots = materialize(self._slots.read(matching=lookup_keys), "slots")
            slots = slots.unionByName(stored_slots.withColumn("is_new", F.lit(False)))
        # Commit the slots last so that a retry of this batch computes the same alerts.
        self._alerts.upsert(self._changed_alerts(slots), batch_id)
        self._slots.append(new_slots, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read().drop("window_date")

    def _changed_alerts(self, slots: DataFrame) -> DataFrame:
        """Recompute alerts for windows with an `is_new` slot. Key-only rows are tombstones."""
        steps = range(ALERT_WINDOW // ALERT_SLIDE)
        starts = F.array(
            *[F.col("slot_start") - F.lit(step * ALERT_SLIDE) for step in steps]
        )
        previous_counts = [
            F.sum(F.when(~F.col("is_new"), F.col(name))) for name in self._COUNTS
        ]
        return (
            repartition_by_keys(slots, slots.count() * len(steps), "merchant_id")
            .withColumn("window_start", F.explode(starts))
            .groupBy("merchant_id", "window_start")
            .agg(
                F.bool_or("is_new").alias("is_touched"),
                self._alert(*previous_counts).alias("before"),
                self._alert(*map(F.sum, self._COUNTS)).alias("after"),
            )
            .where(F.col("is_touched") & (F.isnotnull("before") | F.isnotnull("after")))
            .withColumn("window_date", F.col("window_start").cast("date"))
            .select(*self._KEY, "after.*")
        )

    def _alert(
        self, tx_count: Column, night_count: Column, declined_count: Column
    ) -> Column:
        """Return a struct of the window's count and shares if they trigger an alert, else null."""
        shares = {
            "night_tx_share": ratio(night_count, tx_count),
            "declined_share": ratio(declined_count, tx_count),
        }
        night_rule_hit, declined_rule_hit = (
            share >= MERCHANT.scorecard.rule_for(name).threshold
            for name, share in shares.items()
        )
        alert = F.struct(
            tx_count.alias("tx_count"), *map(Column.alias, shares.values(), shares)
        )
        return F.when(
            (tx_count >= ALERT_MIN_PAYMENTS) & (night_rule_hit | declined_rule_hit),
            alert,
        )


class MerchantScores(StreamJob):
    """Maintains the merchant queue over all payments so far, using the stored trailing window."""

    name = "merchant_scores"

    def __init__(
        self, spark: SparkSession, parties: Parties, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._window = TrailingWindowStore(
            spark, f"{self.folder}/window", MERCHANT, parties
        )
        self._scores = SnapshotTable(spark, f"{self.folder}/scores")

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.select(*SCORING_INPUT_COLUMNS["card_transactions"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._window.add(batch_df, batch_id)
        scores = self._window.scores()
        order = GroupOrder.fit(
            scores, [], queue_order(MERCHANT.ratio_column, MERCHANT.id_column)
        )
        queue = order.with_columns(scores, rank=rank()).select(
            "merchant_id",
            "tx_count",
            "turnover",
            "unique_users",
            "risk_score",
            "risk_level",
            "risk_reasons",
            "rank",
        )
        self._scores.replace(queue, batch_id)

    def read(self) -> DataFrame:
        return self._scores.read()


def stream_daily_turnover(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into daily approved turnover, updating past days as late data arrives."""
    return DailyTurnover(spark, output_dir).replay(input_dir)


def stream_merchant_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and alert on 24-hour windows with a high night or declined share."""
    return MerchantAlerts(spark, output_dir).replay(input_dir)


def stream_merchant_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and keep each merchant's score and queue rank up to date."""
    return MerchantScores(spark, Parties.read(spark, input_dir), output_dir).replay(
        input_dir
    )
