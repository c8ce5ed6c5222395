"""Stratified sampling for manual audit, to estimate the review queue's false negatives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.lots import DEFAULT_SEED, sampling_hash
from peerwatch.functions.numbers import ratio
from peerwatch.operators.ordered import GroupOrder, group_sum, rank
from peerwatch.operators.scorecard import HIGH, LOW, MEDIUM
from peerwatch.plans.entities import ENTITY_KEY
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import materialize

# Audit one in every N entities at each risk level.
AUDIT_SAMPLING_INTERVALS = {HIGH: 1, MEDIUM: 10, LOW: 100}


def stratified_sample(
    scored: DataFrame,
    intervals: Mapping[str, int] = AUDIT_SAMPLING_INTERVALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the lowest-hash entities per type and risk level, adding a sampling `weight`."""
    entities = materialize(
        scored.select(*ENTITY_KEY, "risk_level", "risk_score"), "scores"
    )
    order = GroupOrder.fit(
        entities,
        ["object_type", "risk_level"],
        [sampling_hash("object_id", seed), "object_id"],
    )
    ranked = order.with_columns(
        entities, place=rank(), stratum_size=group_sum(F.lit(1))
    )
    interval = F.coalesce(
        *[F.when(F.col("risk_level") == level, n) for level, n in intervals.items()]
    )
    sample_size = F.ceil(F.col("stratum_size") / interval)
    sampled = ranked.where(F.col("place") <= sample_size)
    return sampled.withColumn("weight", ratio("stratum_size", sample_size)).drop(
        "place"
    )


def audit_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deterministically sample 100% of high-, 10% of medium- and 1% of low-risk entities."""
    return stratified_sample(Review.read(spark, input_dir).scored())
