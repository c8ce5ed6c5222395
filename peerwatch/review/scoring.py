"""Jobs that compute metrics, scores and review queues and save them as CSV for analysts."""

from pyspark.sql import DataFrame, SparkSession

from peerwatch.plans.entities import (
    ENTITY_KEY,
    ENTITY_TYPES,
    MERCHANT,
    USER,
    EntityType,
)
from peerwatch.plans.queue import ScoreTables, get_queue_top_n
from peerwatch.plans.review import Review
from peerwatch.review.outputs import save_output
from peerwatch.sources.csv_files import read_written_csv
from peerwatch.sources.scratch import resolve_output_folder


def merchant_risk_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each active merchant and compare it with its peers in the same category and city.

    Falls back to the whole category if the merchant has fewer than three such peers.
    """
    return _save_metrics(Review.read(spark, input_dir), MERCHANT, output_dir)


def user_behavior_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each active user, including daily peaks, against their segment and city group."""
    return _save_metrics(Review.read(spark, input_dir), USER, output_dir)


def merchant_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Save each merchant's flags, risk score, risk level and reasons, plus the top 20 queue.

    If `metrics_dir` is set, metrics are read from that directory instead of being recomputed.
    """
    return _save_scores(spark, MERCHANT, input_dir, output_dir, metrics_dir)


def user_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    metrics_dir: str | None = None,
) -> DataFrame:
    """Save each user's flags, risk score, risk level and reasons, plus the top 20 queue.

    If `metrics_dir` is set, metrics are read from that directory instead of being recomputed.
    """
    return _save_scores(spark, USER, input_dir, output_dir, metrics_dir)


def top_risky_merchants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the 20 highest-risk merchants with their metrics and reasons."""
    return _save_queue(
        Review.read(spark, input_dir).scores(MERCHANT), MERCHANT, output_dir
    )


def top_risky_users(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the 20 highest-risk users with their metrics and reasons."""
    return _save_queue(Review.read(spark, input_dir).scores(USER), USER, output_dir)


def queue_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the review queue rank of every scored merchant and user within its entity type."""
    queue_df = Review.read(spark, input_dir).queue()
    return queue_df.select(*ENTITY_KEY, "rank", "risk_score", "risk_level")


def read_saved_scores(spark: SparkSession, scores_dir: str) -> ScoreTables:
    """Read the score tables that the merchant and user scoring jobs saved in `scores_dir`."""
    return {
        entity: read_written_csv(
            spark, f"{scores_dir}/{entity.scores_output}.csv", entity.score_columns
        )
        for entity in ENTITY_TYPES
    }


def _save_metrics(
    review: Review, entity: EntityType, output_dir: str | None
) -> DataFrame:
    return save_output(review.metrics(entity), output_dir, entity.metrics_output)


def _save_scores(
    spark: SparkSession,
    entity: EntityType,
    input_dir: str,
    output_dir: str | None,
    metrics_dir: str | None,
) -> DataFrame:
    if metrics_dir:
        path = f"{metrics_dir}/{entity.metrics_output}.csv"
        metrics_df = read_written_csv(spark, path, entity.metric_columns)
    else:
        metrics_df = Review.read(spark, input_dir).metrics(entity)
    resolved_dir = resolve_output_folder(spark, output_dir)
    scores_df = save_output(
        entity.scorecard.apply(metrics_df), resolved_dir, entity.scores_output
    )
    _save_queue(scores_df, entity, resolved_dir)
    return scores_df


def _save_queue(
    scores_df: DataFrame, entity: EntityType, output_dir: str | None
) -> DataFrame:
    return save_output(
        get_queue_top_n(scores_df, entity), output_dir, entity.queue_output
    )
