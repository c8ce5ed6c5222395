"""Incremental daily merchant aggregates that account for late-arriving payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import total
from peerwatch.functions.payments import indicator
from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.ledger import SCORING_INPUT_COLUMNS
from peerwatch.plans.profiles import to_activity
from peerwatch.sources.deliveries import IncrementalBatches
from peerwatch.sources.outputs import cast_decimals_to_double
from peerwatch.sources.scratch import materialize, resolve_output_folder, scratch_scope
from peerwatch.sources.snapshots import DatePartitionedTable, collect_distinct_dates

_DAY = ["merchant_id", "tx_date"]
_VISIT_KEYS = [*_DAY, "user_id"]
_SUM_COLUMNS = ("tx_count", "night_count", "declined_count", "turnover")


def _sum_by_keys(df: DataFrame, keys: list[str], *sum_columns: str) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        *[total(name).alias(name) for name in sum_columns],
        F.max("last_posted_at").alias("last_posted_at"),
    )
    return aggregated.withColumn("turnover", F.col("turnover").cast("decimal(28,2)"))


class MerchantDailyStore:
    """Persisted daily merchant aggregates, plus the distinct users per merchant and date.

    The visits table makes the exact distinct user count additive: each batch contributes only
    previously unseen users. A batch reads and rewrites only the date partitions it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._days = DatePartitionedTable(spark, f"{folder}/merchant_days", "tx_date")
        self._visits = DatePartitionedTable(
            spark, f"{folder}/merchant_visits", "tx_date"
        )

    def add(self, transactions: DataFrame, batch: int) -> None:
        if self._visits.includes(batch):
            return
        valid_transactions = filter_not_null(
            transactions, "merchant_id", "tx_timestamp"
        )
        activity = to_activity(
            valid_transactions, keep=["posted_at"]
        ).withColumnsRenamed(
            {"approved_amount": "turnover", "posted_at": "last_posted_at"}
        )
        dates = collect_distinct_dates(activity, "tx_date") & self._days.dates
        with scratch_scope(self._spark):
            visits = materialize(
                self._with_news(
                    _sum_by_keys(activity, _VISIT_KEYS, *_SUM_COLUMNS), dates
                ),
                "visits",
            )
            partial_sums = visits.drop("user_id")
            if dates:
                partial_sums = partial_sums.unionByName(self._days.read(dates))
            # Commit visits last so that a retry of this batch identifies the same new users.
            self._days.replace_dates(
                dates,
                _sum_by_keys(partial_sums, _DAY, *_SUM_COLUMNS, "unique_users"),
                batch,
            )
            self._visits.append(
                visits.where(F.col("unique_users") == 1).select(*_VISIT_KEYS), batch
            )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._days.read())

    def _with_news(self, visits: DataFrame, dates: set) -> DataFrame:
        """Add `unique_users`: 1 for a non-null user new to that merchant and date, otherwise 0."""
        is_new = F.col("user_id").isNotNull()
        if self._visits.exists:
            existing_visits = self._visits.read(dates).withColumn("seen", F.lit(True))
            visits = visits.join(existing_visits, _VISIT_KEYS, "left")
            is_new &= F.isnull("seen")
        return visits.withColumn("unique_users", indicator(is_new)).drop("seen")


def incremental_merchant_days(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge unprocessed transactions into the daily merchant summary in batches, and return it."""
    folder = resolve_output_folder(spark, output_dir)
    store = MerchantDailyStore(spark, folder)
    source_columns = {
        "card_transactions": [*SCORING_INPUT_COLUMNS["card_transactions"], "posted_at"]
    }
    batch_source = IncrementalBatches(
        spark, f"{folder}/merchant_days/deliveries", source_columns, "posted_at"
    )
    for batch_id in batch_source.take_evenly(input_dir, batches):
        store.add(batch_source.batch("card_transactions", batch_id), batch_id)
    return store.read()
