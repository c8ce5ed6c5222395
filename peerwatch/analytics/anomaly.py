"""Robust anomaly scoring without hand-tuned weights, and its agreement with rule-based scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio, ratio_or_zero, round_half_away
from peerwatch.operators.ordered import GroupOrder, rank, running_sum
from peerwatch.operators.quantiles import group_medians
from peerwatch.operators.relational import join_null_safe, top_n_per_group, union_all
from peerwatch.operators.scorecard import needs_review
from peerwatch.plans.entities import ENTITY_KEY
from peerwatch.plans.queue import (
    DEFAULT_QUEUE_LENGTH,
    ScoreTables,
    queue_order,
    union_score_tables,
)
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import materialize

# Scales the median absolute deviation (MAD) to match the standard deviation for normal data.
MAD_SCALE = 1.4826
ANOMALY_ALERT_THRESHOLD = 3.5

_SIGNALS = ("count", "amount", "night")
_PEER_GROUP_KEYS = ["object_type", "peer_group"]


def compute_robust_z_scores(score_tables: ScoreTables) -> DataFrame:
    """Compute each entity's deviation from its peer group median, in units of scaled MAD."""
    all_signals = union_all(
        table.select(
            *entity.identity(),
            F.array(*entity.peer_keys).alias("peer_group"),
            F.col("tx_count").alias("count"),
            F.col(entity.amount_column).alias("amount"),
            F.col("night_tx_share").alias("night"),
        )
        for entity, table in score_tables.items()
    )
    signals = materialize(all_signals, "signals")
    medians = group_medians(
        signals, _PEER_GROUP_KEYS, **{f"mid_{name}": F.col(name) for name in _SIGNALS}
    )
    deviations = {name: F.col(name) - F.col(f"mid_{name}") for name in _SIGNALS}
    centred = materialize(
        join_null_safe(signals, medians, _PEER_GROUP_KEYS)
        .withColumns(deviations)
        .select(*signals.columns),
        "centred",
    )

    mads = group_medians(
        centred, _PEER_GROUP_KEYS, **{f"mad_{name}": F.abs(name) for name in _SIGNALS}
    )
    z_scores = {
        f"{name}_z": ratio_or_zero(name, MAD_SCALE * F.col(f"mad_{name}"))
        for name in _SIGNALS
    }
    score = round_half_away(F.greatest(*z_scores, F.lit(0.0)), 4).alias("anomaly_score")
    scaled = join_null_safe(centred, mads, _PEER_GROUP_KEYS).withColumns(z_scores)
    return scaled.select(*ENTITY_KEY, *z_scores, score)


def measure_agreement(rule_scores: DataFrame, anomaly_scores: DataFrame) -> DataFrame:
    """Compute the scores' Spearman correlation, alert overlap and top-N overlap per entity type."""
    joined = rule_scores.join(anomaly_scores, ENTITY_KEY).select(
        *ENTITY_KEY, "risk_score", "peer_ratio", "risk_level", "anomaly_score"
    )
    scores = materialize(joined, "paired")

    ranked = scores
    for rank_col, score_col in {
        "rule_rank": "risk_score",
        "anomaly_rank": "anomaly_score",
    }.items():
        order = GroupOrder.fit(scores, ["object_type"], [score_col])
        ranked = order.with_columns(
            ranked, scores, first=rank(), last=running_sum(F.lit(1))
        )
        ranked = ranked.withColumn(rank_col, (F.col("first") + F.col("last")) / 2).drop(
            "first", "last"
        )
    stddev_product = F.stddev_pop("rule_rank") * F.stddev_pop("anomaly_rank")
    is_rule_alert = needs_review()
    is_anomaly_alert = F.col("anomaly_score") >= ANOMALY_ALERT_THRESHOLD
    agreement = ranked.groupBy("object_type").agg(
        F.count("*").alias("entities"),
        ratio(F.covar_pop("rule_rank", "anomaly_rank"), stddev_product).alias(
            "rank_correlation"
        ),
        F.count_if(is_rule_alert & is_anomaly_alert).alias("both_alert"),
        F.count_if(is_rule_alert & ~is_anomaly_alert).alias("rules_only"),
        F.count_if(~is_rule_alert & is_anomaly_alert).alias("anomaly_only"),
        F.count_if(~is_rule_alert & ~is_anomaly_alert).alias("no_alert"),
    )

    def get_top_entities(order: list[Column]) -> DataFrame:
        top_n = top_n_per_group(
            scores, ["object_type"], order, DEFAULT_QUEUE_LENGTH, "rank"
        )
        return top_n.select(*ENTITY_KEY)

    overlap_col = f"shared_in_{DEFAULT_QUEUE_LENGTH}"
    overlap = get_top_entities(queue_order()).intersect(
        get_top_entities([F.desc("anomaly_score"), F.col("object_id")])
    )
    overlap_counts = overlap.groupBy("object_type").agg(F.count("*").alias(overlap_col))
    return agreement.join(overlap_counts, "object_type", "left").fillna(
        {overlap_col: 0}
    )


def peer_anomaly_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every merchant and user against peer medians, which are robust to outliers."""
    return compute_robust_z_scores(Review.read(spark, input_dir).score_tables())


def rule_vs_anomaly_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how closely the rule-based and anomaly scores agree on rankings and alerts."""
    scores = Review.read(spark, input_dir).score_tables()
    return measure_agreement(
        union_score_tables(scores), compute_robust_z_scores(scores)
    )
