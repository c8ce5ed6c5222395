"""Detection delay and amount missed for each known case under a daily review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, total
from peerwatch.functions.payments import approved_amount
from peerwatch.operators.relational import join_lookup
from peerwatch.operators.scorecard import needs_review
from peerwatch.plans.entities import ENTITY_KEY, MERCHANT, USER
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.replay import compute_daily_scores
from peerwatch.plans.windows import AS_OF_DATE
from peerwatch.review.cases import distinct_labels
from peerwatch.sources.inputs import read_table
from peerwatch.sources.schemas import validate_table_schema
from peerwatch.sources.scratch import materialize

# The `injected_scenario` value that identifies episode payments for each entity type.
EPISODE_SCENARIOS = {MERCHANT: "merchant_spike", USER: "user_burst"}


def compute_detection_delays(ledger: Ledger, cases: DataFrame) -> DataFrame:
    """Return one row per episode: a labelled entity's payments tagged with its scenario.

    A review is assumed to run on every date with at least one posting. An episode starts on its
    first posting date and is detected by the first run on or after it that rates the entity medium
    or high. If it is never detected, the detection columns are null and its full approved amount
    counts as missed. Duplicate rows count towards the scores, as in any review, but are
    deduplicated for the amounts.
    """
    postings = materialize(
        _aggregate_episode_postings(ledger.transactions, cases), "episodes"
    )
    onsets = postings.groupBy(*ENTITY_KEY).agg(F.min("posted_date").alias("onset_date"))
    run_dates = ledger.transactions.select(
        F.col("posted_at").cast("date").alias(AS_OF_DATE)
    ).distinct()
    flagged = compute_daily_scores(ledger, onsets).where(needs_review())
    detections = (
        join_lookup(flagged, run_dates, AS_OF_DATE, "left_semi")
        .join(onsets, ENTITY_KEY)
        .where(F.col(AS_OF_DATE) >= F.col("onset_date"))
        .groupBy(*ENTITY_KEY)
        .agg(
            F.min(AS_OF_DATE).alias("detected_date"),
            F.min_by("risk_score", AS_OF_DATE).alias("detected_score"),
        )
    )
    is_missed = F.isnull("detected_date") | (
        F.col("posted_date") <= F.col("detected_date")
    )
    episodes = (
        postings.join(detections, ENTITY_KEY, "left")
        .groupBy(*ENTITY_KEY, "detected_date", "detected_score")
        .agg(
            F.min("posted_date").alias("onset_date"),
            as_double(total("paid")).alias("episode_amount"),
            as_double(total(F.when(is_missed, F.col("paid")))).alias("missed_amount"),
        )
    )
    return episodes.select(
        *ENTITY_KEY,
        "onset_date",
        "detected_date",
        "detected_score",
        F.datediff("detected_date", "onset_date").cast("long").alias("delay_days"),
        "episode_amount",
        "missed_amount",
    )


def case_detection_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the daily review to measure each known case's detection delay and missed amount."""
    cases = read_table(spark, input_dir, "injected_cases")
    return compute_detection_delays(Ledger.read(spark, input_dir), cases)


def _aggregate_episode_postings(transactions: DataFrame, cases: DataFrame) -> DataFrame:
    """Sum each episode's deduplicated approved amounts by `posted_date` into `paid`."""
    validate_table_schema(
        transactions, "card_transactions", ["tx_id", "injected_scenario", "posted_at"]
    )
    scenario_col = F.col("injected_scenario")
    entity_keys = [
        F.when(scenario_col == scenario_name, F.struct(*entity.identity()))
        for entity, scenario_name in EPISODE_SCENARIOS.items()
    ]
    episode_payments = transactions.where(
        scenario_col.isin(*EPISODE_SCENARIOS.values())
    ).select(
        "tx_id",
        *[F.coalesce(*entity_keys)[name].alias(name) for name in ENTITY_KEY],
        F.col("posted_at").cast("date").alias("posted_date"),
        approved_amount().alias("paid"),
    )
    daily_totals = (
        episode_payments.distinct()
        .groupBy(*ENTITY_KEY, "posted_date")
        .agg(total("paid").alias("paid"))
    )
    return daily_totals.join(distinct_labels(cases), ENTITY_KEY)
