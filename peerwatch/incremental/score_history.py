"""Historical scoring: weekly backfills, risk level migration and the persistent case table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import exact_sum, ratio
from peerwatch.functions.payments import indicator
from peerwatch.operators.scorecard import needs_review
from peerwatch.plans.entities import ENTITY_KEY
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger
from peerwatch.plans.review import Review
from peerwatch.plans.windows import AS_OF_DATE, MAX_WINDOWS
from peerwatch.sources.scratch import materialize, resolve_output_folder
from peerwatch.sources.snapshots import DatePartitionedTable, SnapshotTable

BACKFILL_WEEKS = 8
INACTIVE = "inactive"
OPEN, CLEARED = "open", "cleared"

_CASE_SCHEMA = (
    "object_type string, object_id string, first_flagged date, last_flagged date, "
    "runs_flagged bigint, peak_score double, reopenings bigint, case_state string"
)


def as_of_dates(
    end_date: date | None, count: int = BACKFILL_WEEKS, days_apart: int = 7
) -> list[date]:
    """Return evenly spaced dates ending on `end_date`, oldest first; empty if it is None."""
    if end_date is None:
        return []
    return [
        end_date - timedelta(days=days_apart * offset)
        for offset in reversed(range(count))
    ]


def backfill(
    ledger: Ledger, dates: Sequence[date], history: DatePartitionedTable
) -> None:
    """Batch-score the windows ending on `dates` and overwrite only those history partitions."""
    columns = [AS_OF_DATE, *ENTITY_KEY, "tx_count", "risk_score", "risk_level", "rank"]
    for start in range(0, max(len(dates), 1), MAX_WINDOWS):
        chunk = dates[start : start + MAX_WINDOWS]
        history.replace_dates(
            chunk, Review.as_of_each(ledger, chunk).queue().select(*columns)
        )


def count_level_transitions(scored: DataFrame, current_date: date | None) -> DataFrame:
    """Count risk level transitions from the single previous as-of date to the current one."""
    is_current = F.col(AS_OF_DATE) == F.lit(current_date).cast("date")

    def max_where(condition: Column, name: str) -> Column:
        return F.max(F.when(condition, F.col(name)))

    def mean(score_column: str) -> Column:
        return ratio(exact_sum(score_column), F.count(score_column))

    transitions = scored.groupBy(*ENTITY_KEY).agg(
        F.coalesce(max_where(~is_current, "risk_level"), F.lit(INACTIVE)).alias(
            "from_level"
        ),
        F.coalesce(max_where(is_current, "risk_level"), F.lit(INACTIVE)).alias(
            "to_level"
        ),
        max_where(~is_current, "risk_score").alias("before"),
        max_where(is_current, "risk_score").alias("after"),
    )
    from_level_total = F.sum(F.count("*")).over(
        Window.partitionBy("object_type", "from_level")
    )
    return transitions.groupBy("object_type", "from_level", "to_level").agg(
        F.count("*").alias("entities"),
        ratio(F.count("*"), from_level_total).alias("share"),
        mean("before").alias("mean_score_before"),
        mean("after").alias("mean_score_after"),
    )


class CaseTable:
    """A persistent table with one row per entity ever flagged by a scoring run."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = SnapshotTable(spark, f"{folder}/review_cases")

    def awaits(self, as_of: date) -> bool:
        """Check whether `as_of` is later than every run applied so far."""
        return as_of.toordinal() > (self._table.last_batch or 0)

    def apply_run(self, scored: DataFrame, as_of: date) -> None:
        """Open, update, clear and reopen cases. Runs must be applied in date order."""
        batch_id = as_of.toordinal()
        if self._table.includes(batch_id):
            return
        if not self.awaits(as_of):
            raise ValueError(f"a run later than {as_of} has already been applied")
        flagged = scored.where(needs_review()).select(*ENTITY_KEY, "risk_score")
        is_flagged = F.col("risk_score").isNotNull()
        flagged_on = F.when(is_flagged, F.lit(as_of))
        is_reopened = is_flagged & (F.col("case_state") == CLEARED)
        updates = {
            "first_flagged": F.least("first_flagged", flagged_on),
            "last_flagged": F.greatest("last_flagged", flagged_on),
            "runs_flagged": F.zeroifnull("runs_flagged") + indicator(is_flagged),
            "peak_score": F.greatest("peak_score", "risk_score"),
            "reopenings": F.zeroifnull("reopenings") + indicator(is_reopened),
            "case_state": F.when(is_flagged, OPEN).otherwise(CLEARED),
        }
        merged = self.read().join(flagged, ENTITY_KEY, "full").withColumns(updates)
        self._table.replace(merged.drop("risk_score"), batch_id)

    def read(self) -> DataFrame:
        if self._table.exists:
            return self._table.read()
        return self._spark.read.schema(_CASE_SCHEMA).parquet()


def score_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and save the merchant and user queues as of each of the last eight weeks."""
    ledger = Ledger.read(spark, input_dir)
    history = DatePartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/score_history", AS_OF_DATE
    )
    dates = as_of_dates(ledger.latest_date)
    backfill(ledger, dates, history)
    return history.read(dates)


def risk_level_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize merchant and user risk level transitions from the previous to the current window."""
    ledger = Ledger.read(spark, input_dir)
    dates = as_of_dates(ledger.latest_date, count=2, days_apart=WINDOW_DAYS)
    return count_level_transitions(
        Review.as_of_each(ledger, dates).scored(), ledger.latest_date
    )


def review_case_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the last eight weekly runs into the case table, oldest first, and return the table."""
    ledger = Ledger.read(spark, input_dir)
    cases = CaseTable(spark, resolve_output_folder(spark, output_dir))
    pending_dates = [
        day for day in as_of_dates(ledger.latest_date) if cases.awaits(day)
    ]
    if pending_dates:
        scored = Review.as_of_each(ledger, pending_dates).scored()
        flagged = materialize(scored.where(needs_review()), "flagged")
        for day in pending_dates:
            cases.apply_run(flagged.where(F.col(AS_OF_DATE) == day), day)
    return cases.read()
