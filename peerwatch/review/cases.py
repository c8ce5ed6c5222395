"""Evaluate the queue against known cases. Labels are used only after scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import ENTITY_KEY, EntityType
from peerwatch.plans.queue import (
    DEFAULT_QUEUE_LENGTH,
    ScoreTables,
    get_queue_top_n,
    rank_all_entities,
)
from peerwatch.plans.review import Review
from peerwatch.review.outputs import save_output
from peerwatch.review.scoring import read_saved_scores
from peerwatch.sources.inputs import read_table
from peerwatch.sources.schemas import validate_table_schema

RECALL_K_VALUES = (5, 10, 20)


def distinct_labels(cases: DataFrame) -> DataFrame:
    """Return the labelled entity keys, deduplicated across scenarios."""
    return (
        validate_table_schema(cases, "injected_cases", ENTITY_KEY)
        .select(*ENTITY_KEY)
        .distinct()
    )


def with_case_flag(entities: DataFrame, cases: DataFrame) -> DataFrame:
    """Add `is_case`, which is true when a label matches both the entity's type and id."""
    case_flags = distinct_labels(cases).withColumn("is_case", F.lit(True))
    return entities.join(case_flags, ENTITY_KEY, "left").fillna({"is_case": False})


def case_ranks(scores: ScoreTables, cases: DataFrame) -> DataFrame:
    """Return the rank of each scored, labelled entity among all entities of its type."""
    labelled = rank_all_entities(scores).join(
        distinct_labels(cases), ENTITY_KEY, "left_semi"
    )
    return labelled.select(
        *ENTITY_KEY, "rank", "risk_score", "risk_level", "risk_reasons"
    )


def case_recall(
    scores: ScoreTables, cases: DataFrame, depths: Sequence[int] = RECALL_K_VALUES
) -> DataFrame:
    """Compute recall@k per entity type for each k in `depths`. Unscored cases count as misses."""
    labels = distinct_labels(cases)

    def compute_recall(entity_type: EntityType, score_table: DataFrame) -> DataFrame:
        top_entities = get_queue_top_n(score_table, entity_type, max(depths)).select(
            *entity_type.identity(), "rank"
        )
        labels_for_type = labels.where(F.col("object_type") == entity_type.name)
        hit = F.when(F.col("rank").isNotNull(), F.struct("object_id", "rank"))
        # `top_entities` has at most max(depths) rows, which bounds the broadcast and the hit list.
        hit_summary = labels_for_type.join(
            F.broadcast(top_entities), ENTITY_KEY, "left"
        ).agg(
            F.count("*").alias("injected_cases_total"),
            F.sort_array(F.collect_list(hit)).alias("hits"),
        )
        per_depth = hit_summary.withColumn(
            "top_n", F.explode(F.lit(list(depths)).cast("array<long>"))
        )
        found_ids = F.filter("hits", lambda case: case.rank <= F.col("top_n")).object_id
        return per_depth.select(
            F.lit(entity_type.name).alias("object_type"),
            "top_n",
            "injected_cases_total",
            F.size(found_ids).cast("long").alias("injected_cases_found"),
            (
                F.rint(ratio(F.size(found_ids) * 1e4, "injected_cases_total")) / 1e4
            ).alias("recall_at_n"),
            F.array_join(found_ids, ", ").alias("found_object_ids"),
        )

    return union_all(
        compute_recall(entity_type, score_table)
        for entity_type, score_table in scores.items()
    )


def injected_case_ranks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Save the queue rank, score and reasons for every labelled merchant and user.

    If `scores_dir` is set, saved scores are read from it instead of being recomputed.
    """
    ranks = case_ranks(*_read_scores_and_cases(spark, input_dir, scores_dir))
    return save_output(ranks, output_dir, "injected_case_ranks")


def injected_case_recall(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scores_dir: str | None = None,
) -> DataFrame:
    """Save the recall of labelled cases in the top 5, 10 and 20 of each queue.

    If `scores_dir` is set, saved scores are read from it instead of being recomputed.
    """
    recall = case_recall(*_read_scores_and_cases(spark, input_dir, scores_dir))
    return save_output(recall, output_dir, "injected_case_recall")


def top_case_ranks(
    spark: SparkSession, input_dir: str, length: int = DEFAULT_QUEUE_LENGTH
) -> DataFrame:
    """Return the first `length` labelled cases, ordered by type (merchants first), then rank."""
    ranks = case_ranks(*_read_scores_and_cases(spark, input_dir))
    return ranks.orderBy("object_type", "rank").limit(length)


def _read_scores_and_cases(
    spark: SparkSession, input_dir: str, scores_dir: str | None = None
) -> tuple[ScoreTables, DataFrame]:
    cases = read_table(spark, input_dir, "injected_cases")
    if scores_dir:
        return read_saved_scores(spark, scores_dir), cases
    return Review.read(spark, input_dir).score_tables(), cases
