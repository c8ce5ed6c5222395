"""Score explainability: one table per scoring step, from peer group selection to risk reasons.

Model validators audit each step separately, and analysts use them to justify individual cases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, round_half_away
from peerwatch.operators.peers import PeerScheme, compare_with_peers
from peerwatch.operators.relational import union_all
from peerwatch.operators.scorecard import Rule
from peerwatch.plans.entities import ENTITY_KEY, MERCHANT, USER, EntityType
from peerwatch.plans.queue import ScoreTables
from peerwatch.plans.review import Review


def peer_group_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each merchant's group size at every peer level, including the merchant itself."""
    member_count = (F.col("peer_group_size") + 1).alias("members")
    return _compare_at_all_peer_levels(spark, input_dir).select(
        "merchant_id", "peer_group_level", member_count
    )


def leave_one_out_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each merchant's leave-one-out mean turnover, count and ticket size per peer level."""
    comparison_df = _compare_at_all_peer_levels(spark, input_dir)
    return comparison_df.select(
        "merchant_id", "peer_group_level", *_peer_mean_columns(MERCHANT)
    )


def peer_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each merchant's peer level after fallback, with its peer count and peer means."""
    return _compare_profiles_with_peers(
        Review.read(spark, input_dir), MERCHANT, MERCHANT.peers
    ).select(
        "merchant_id",
        "peer_group_level",
        "peer_group_size",
        *_peer_mean_columns(MERCHANT)
    )


def inclusive_peer_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the size and means of each user's segment and city group, including the user."""
    comparison_df = _compare_profiles_with_peers(
        Review.read(spark, input_dir), USER, USER.peers
    )
    return comparison_df.select("user_id", "peer_group_size", *_peer_mean_columns(USER))


def peer_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's amount, count and ticket size with their peer means and peer ratios."""

    def unpivot_comparisons(entity: EntityType, scores_df: DataFrame) -> DataFrame:
        comparison_structs = [
            F.struct(
                F.lit(comparison.measure).alias("measure"),
                as_double(comparison.measure).alias("own_value"),
                F.col(comparison.peer_mean).alias("peer_mean"),
                F.col(comparison.peer_ratio).alias("peer_ratio"),
            )
            for comparison in entity.comparisons
        ]
        return scores_df.select(
            *entity.identity(), F.inline(F.array(*comparison_structs))
        )

    score_tables = Review.read(spark, input_dir).score_tables()
    return union_all(
        unpivot_comparisons(entity, df) for entity, df in score_tables.items()
    )


def peer_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's rank by approved amount within each of its peer groups."""
    score_tables = Review.read(spark, input_dir).score_tables(peer_ranks=True)
    return union_all(
        scores_df.unpivot(entity.identity(), list(entity.peer_ranks), "ranking", "rank")
        for entity, scores_df in score_tables.items()
    )


def excess_component(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the excess of each entity's peer ratios over the baseline, normalized to [0, 1]."""
    return _unpivot_rule_components(spark, input_dir, lambda rule: rule.baseline != 0)


def capped_component(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's shares and counts, normalized to [0, 1] by their caps."""
    return _unpivot_rule_components(spark, input_dir, lambda rule: rule.baseline == 0)


def merchant_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five rule flags for each merchant."""
    return _select_score_columns(
        spark, input_dir, MERCHANT, *MERCHANT.scorecard.flags()
    )


def user_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the six rule flags for each user."""
    return _select_score_columns(spark, input_dir, USER, *USER.scorecard.flags())


def merchant_weighted_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each merchant's risk score and its five input metrics."""
    metrics = [rule.metric for rule in MERCHANT.scorecard.rules]
    return _select_score_columns(spark, input_dir, MERCHANT, *metrics, "risk_score")


def user_weighted_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each user's risk score and its six input metrics."""
    metrics = [rule.metric for rule in USER.scorecard.rules]
    return _select_score_columns(spark, input_dir, USER, *metrics, "risk_score")


def merchant_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a human-readable description of the rules each merchant triggered."""
    return _select_score_columns(spark, input_dir, MERCHANT, "risk_reasons")


def user_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a human-readable description of the rules each user triggered."""
    return _select_score_columns(spark, input_dir, USER, "risk_reasons")


def risk_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each entity's risk level, for downstream systems that do not need a ranking."""
    return (
        Review.read(spark, input_dir)
        .scored()
        .select(*ENTITY_KEY, "risk_score", "risk_level")
    )


def score_contributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the points each rule contributes to each score, ranked in descending order."""
    return compute_rule_contributions(Review.read(spark, input_dir).score_tables())


def compute_rule_contributions(scores: ScoreTables) -> DataFrame:
    """Return one row per entity and rule, ranking rules with an array sort to avoid a shuffle."""

    def rank_contributions(entity: EntityType, df: DataFrame) -> DataFrame:
        structs = []
        for index, rule in enumerate(entity.scorecard.rules):
            points = 100 * rule.weight * rule.component()
            detail = F.struct(
                F.lit(rule.metric).alias("metric"),
                as_double(rule.metric).alias("metric_value"),
                rule.component().alias("component"),
                F.col(rule.flag).alias("flag"),
                points.alias("points"),
            )
            sort_key = (-round_half_away(points, 6)).alias("shortfall")
            structs.append(
                F.struct(sort_key, F.lit(index).alias("rule"), detail.alias("detail"))
            )
        ranked_df = df.select(
            *entity.identity(), F.posexplode(F.sort_array(F.array(*structs)))
        )
        driver_rank = (F.col("pos") + 1).cast("long").alias("driver_rank")
        return ranked_df.select(*ENTITY_KEY, "col.detail.*", driver_rank)

    return union_all(rank_contributions(entity, df) for entity, df in scores.items())


def _compare_profiles_with_peers(
    review: Review, entity: EntityType, scheme: PeerScheme
) -> DataFrame:
    return compare_with_peers(review.profiles(entity), scheme, entity.comparisons)


def _compare_at_all_peer_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    review = Review.read(spark, input_dir)
    return union_all(
        _compare_profiles_with_peers(
            review, MERCHANT, PeerScheme((level,), exclude_self=True)
        )
        for level in MERCHANT.peers.levels
    )


def _peer_mean_columns(entity: EntityType) -> list[str]:
    return [comparison.peer_mean for comparison in entity.comparisons]


def _select_score_columns(
    spark: SparkSession, input_dir: str, entity: EntityType, *column_names: str
) -> DataFrame:
    scores_df = Review.read(spark, input_dir).scores(entity, peer_ranks=False)
    return scores_df.select(entity.id_column, *column_names)


def _unpivot_rule_components(
    spark: SparkSession, input_dir: str, predicate: Callable[[Rule], bool]
) -> DataFrame:
    return union_all(
        scores_df.unpivot(
            entity.identity(),
            [
                rule.component().alias(rule.metric)
                for rule in filter(predicate, entity.scorecard.rules)
            ],
            "metric",
            "component",
        )
        for entity, scores_df in Review.read(spark, input_dir).score_tables().items()
    )
