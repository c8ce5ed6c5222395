"""Update scores incrementally from a persisted trailing window, without rescanning history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.entities import USER, EntityType
from peerwatch.plans.ledger import (
    SCORING_INPUT_COLUMNS,
    WINDOW_DAYS,
    Parties,
    filter_to_window,
    get_latest_tx_date,
)
from peerwatch.plans.profiles import (
    PAIR_KEY,
    PARTY_MEASURES,
    ProfileSource,
    to_activity,
    join_known_parties,
    aggregate_activity,
)
from peerwatch.plans.review import Review
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.sources.files import Journal
from peerwatch.sources.scratch import materialize, resolve_output_folder, scratch_scope
from peerwatch.sources.snapshots import DatePartitionedTable, SnapshotTable

REFRESH_PERIOD = timedelta(days=7)

_STORED_MEASURES = (*PARTY_MEASURES, "counterparties")


class TrailingWindowStore(ProfileSource):
    """The trailing window for one entity type, stored as append-only daily aggregates.

    A counterparty is counted on the date of its latest transaction with the entity, and the count
    moves when a later one arrives. This makes distinct counts additive across dates, so expired
    partitions can be dropped without a rewrite. Each batch is joined to the user and merchant data
    available at processing time.
    """

    def __init__(
        self, spark: SparkSession, path: str, entity: EntityType, parties: Parties
    ):
        self.parties = parties
        self.scope = []
        self._spark = spark
        self._entity = entity
        self._clock = Journal(spark, f"{path}/clock")
        self._days = DatePartitionedTable(spark, f"{path}/days", "tx_date")
        self._meetings = DatePartitionedTable(spark, f"{path}/meetings", "tx_date")

    def add(self, transactions: DataFrame, batch: int) -> None:
        if self._meetings.includes(batch):
            return
        latest_date = self._advance(get_latest_tx_date(transactions))
        stored_dates = self._days.dates | self._meetings.dates
        expired_dates = {
            day for day in stored_dates if (latest_date - day).days >= WINDOW_DAYS
        }
        daily_activity = aggregate_activity(
            to_activity(filter_to_window(transactions, latest_date)),
            [*PAIR_KEY, "tx_date"],
        )
        with scratch_scope(self._spark):
            matched_activity = materialize(
                join_known_parties(daily_activity, self.parties), "activity"
            )
            pair_updates = materialize(
                self._moves(matched_activity, stored_dates - expired_dates), "moves"
            )
            unpivoted = pair_updates.unpivot(
                self._entity.id_column, ["last", "earlier"], "end", "tx_date"
            )
            delta = F.when(F.col("end") == "last", 1).otherwise(-1)
            count_deltas = filter_not_null(unpivoted, "tx_date").withColumn(
                "counterparties", delta
            )
            partial_sums = matched_activity.unionByName(
                count_deltas, allowMissingColumns=True
            )
            daily_totals = aggregate_activity(
                partial_sums, [self._entity.id_column, "tx_date"], _STORED_MEASURES
            )
            # Commit last-seen dates last so that a retry of this batch computes the same updates.
            self._days.replace_dates(expired_dates, daily_totals, batch)
            last_seen = pair_updates.select(*PAIR_KEY, F.col("last").alias("tx_date"))
            self._meetings.replace_dates(expired_dates, last_seen, batch)

    def scores(self) -> DataFrame:
        """Return scores equivalent to a full recompute over all transactions added so far."""
        return Review(self).scores(self._entity, peer_ranks=False)

    def totals(self, entity: str) -> DataFrame:
        return aggregate_activity(self._days.read(), [entity], _STORED_MEASURES)

    def days(self, entity: str) -> DataFrame:
        return aggregate_activity(self._days.read(), [entity, "tx_date"])

    def _advance(self, batch_max_date: date | None) -> date | None:
        """Advance and return the high-water mark date. Payments between unknown parties count too."""
        if batch_max_date and str(batch_max_date) > self._clock.latest.get("date", ""):
            self._clock.record({"date": str(batch_max_date)})
        return (
            date.fromisoformat(self._clock.latest["date"])
            if self._clock.latest
            else None
        )

    def _moves(self, activity: DataFrame, dates: set[date]) -> DataFrame:
        """Return pairs with a new `last` transaction date, and any `earlier` one in the window."""
        pair_dates = activity.select(
            *PAIR_KEY, "tx_date", F.lit(None).cast("date").alias("earlier")
        )
        if self._meetings.exists:
            existing_pairs = self._meetings.read(dates).join(
                activity, list(PAIR_KEY), "left_semi"
            )
            pair_dates = pair_dates.unionByName(
                existing_pairs.withColumn("earlier", F.col("tx_date"))
            )
        pairs = pair_dates.groupBy(*PAIR_KEY).agg(
            F.max("tx_date").alias("last"), F.max("earlier").alias("earlier")
        )
        return pairs.where(~F.col("last").eqNullSafe(F.col("earlier")))


class RollingUserScores:
    """Persisted user scores, including each user's score before the last refresh."""

    def __init__(self, spark: SparkSession, folder: str, parties: Parties):
        self._spark = spark
        self._window = TrailingWindowStore(
            spark, f"{folder}/user_window", USER, parties
        )
        self._scores = SnapshotTable(spark, f"{folder}/rolling_user_scores")

    def refresh(self, transactions: DataFrame, batch: int) -> None:
        """Add new transactions and rescore all users, as sliding the window shifts all peer means."""
        self._window.add(transactions, batch)
        if self._scores.includes(batch):
            return
        with scratch_scope(self._spark):
            current_scores = self._window.scores().select(
                "user_id",
                "tx_count",
                "distinct_merchants",
                "max_daily_tx_count",
                "total_amount",
                "risk_score",
                "risk_level",
            )
            snapshot = (
                self._scores.read()
                if self._scores.exists
                else current_scores.where(F.lit(False))
            )
            previous_scores = snapshot.select(
                "user_id", F.col("risk_score").alias("previous_score")
            )
            self._scores.replace(
                current_scores.join(previous_scores, "user_id", "left"), batch
            )

    def read(self) -> DataFrame:
        return self._scores.read()


def incremental_user_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score users as of a week ago, then refresh using only the transactions posted since."""
    folder = resolve_output_folder(spark, output_dir)
    scores = RollingUserScores(spark, folder, Parties.read(spark, input_dir))
    source_columns = {
        "card_transactions": [*SCORING_INPUT_COLUMNS["card_transactions"], "posted_at"]
    }
    batch_source = IncrementalBatches(
        spark, f"{folder}/rolling_user_scores/deliveries", source_columns, "posted_at"
    )
    cutoffs = F.array(F.max("posted_at") - F.lit(REFRESH_PERIOD))
    for batch_id in batch_source.take(input_dir, cutoffs):
        scores.refresh(batch_source.batch("card_transactions", batch_id), batch_id)
    return scores.read()
