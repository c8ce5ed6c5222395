"""Evaluation of scores, flags and alternative weights against the labelled cases."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio
from peerwatch.operators.ordered import GroupOrder, group_sum, rank
from peerwatch.operators.relational import union_all
from peerwatch.operators.scorecard import weighted_score
from peerwatch.plans.entities import MERCHANT, EntityType
from peerwatch.plans.queue import DEFAULT_QUEUE_LENGTH, ScoreTables, queue_order
from peerwatch.plans.review import Review
from peerwatch.review.cases import distinct_labels, with_case_flag
from peerwatch.sources.inputs import read_table
from peerwatch.sources.scratch import materialize

# Candidate weights are integer multiples of 1 / WEIGHT_PARTS.
WEIGHT_PARTS = 4


def counts_by_score(labelled: DataFrame) -> DataFrame:
    """Count `entities` and `cases` by entity type and score.

    Scores range from 0 to 100 in steps of 0.1, so the result has at most 1,001 rows per type
    regardless of the entity count, and a plain window function over it is safe.
    """
    return labelled.groupBy("object_type", "risk_score").agg(
        F.count("*").alias("entities"), F.count_if("is_case").alias("cases")
    )


def sweep_thresholds(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute flagged count, precision, recall and F1 using each distinct score as a threshold."""
    label_counts = (
        distinct_labels(cases).groupBy("object_type").agg(F.count("*").alias("labels"))
    )
    counts = counts_by_score(with_case_flag(scored, cases)).join(
        label_counts, "object_type", "left"
    )
    type_window = Window.partitionBy("object_type")
    score_desc_window = type_window.orderBy(F.desc("risk_score"))
    cumulative = counts.select(
        "object_type",
        F.col("risk_score").alias("threshold"),
        F.sum("entities").over(score_desc_window).alias("flagged"),
        F.sum("cases").over(score_desc_window).alias("found"),
        F.coalesce("labels", F.lit(0)).alias("labels"),
    )
    metrics = cumulative.withColumns(
        {
            "precision": ratio("found", "flagged"),
            "recall": ratio("found", "labels"),
            "f1": ratio(2 * F.col("found"), F.col("flagged") + F.col("labels")),
        }
    )
    is_best = (
        F.row_number().over(type_window.orderBy(F.desc("f1"), F.desc("threshold"))) == 1
    )
    return metrics.withColumn("is_best", is_best).drop("labels")


def measure_ranking(queue: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute ROC AUC, average precision and depth to 50% and 100% of ranked cases, per type."""
    labelled = with_case_flag(queue, cases).select(
        "object_type", "risk_score", "rank", "is_case"
    )
    negatives = F.col("entities") - F.col("cases")
    score_asc_window = Window.partitionBy("object_type").orderBy("risk_score")
    score_counts = counts_by_score(labelled).withColumn(
        "outscored", F.sum(negatives).over(score_asc_window) - negatives / 2
    )
    pair_count = as_double(F.sum("cases")) * F.sum(negatives)
    auc_metrics = score_counts.groupBy("object_type").agg(
        F.sum("entities").alias("entities"),
        F.sum("cases").alias("cases"),
        ratio(F.sum(F.col("cases") * F.col("outscored")), pair_count).alias("roc_auc"),
    )

    positives = materialize(labelled.where("is_case"), "cases")
    ranked_positives = GroupOrder.fit(
        positives, ["object_type"], ["rank"]
    ).with_columns(positives, seen=rank(), all_cases=group_sum(F.lit(1)))
    reaches_half_recall = 2 * F.col("seen") >= F.col("all_cases")
    rank_metrics = ranked_positives.groupBy("object_type").agg(
        F.avg(ratio("seen", "rank")).alias("average_precision"),
        F.min(F.when(reaches_half_recall, F.col("rank"))).alias("depth_for_half"),
        F.max("rank").alias("depth_for_all"),
    )
    return auc_metrics.join(rank_metrics, "object_type", "left")


def measure_flags(scores: ScoreTables, cases: DataFrame) -> DataFrame:
    """Compute each flag's trigger count, precision, recall, lift and uniquely detected cases."""

    def aggregate_flag_counts(entity: EntityType, score_table: DataFrame) -> DataFrame:
        flags = [rule.flag for rule in entity.scorecard.rules]
        labelled = with_case_flag(score_table.select(*entity.identity(), *flags), cases)
        is_case = F.col("is_case")
        has_one_flag = sum(map(F.col, flags)) == 1

        def build_count_struct(flag: str) -> Column:
            is_raised = F.col(flag) == 1
            return F.struct(
                F.lit(flag).alias("flag"),
                F.count_if(is_raised).alias("raised"),
                F.count_if(is_raised & is_case).alias("raised_cases"),
                F.count_if(is_raised & is_case & has_one_flag).alias("sole_cases"),
            )

        totals = labelled.agg(
            F.count("*").alias("entities"),
            F.count_if(is_case).alias("cases"),
            F.array(*map(build_count_struct, flags)).alias("flags"),
        )
        object_type = F.lit(entity.name).alias("object_type")
        return totals.select(object_type, F.inline("flags"), "entities", "cases")

    flag_counts = union_all(
        aggregate_flag_counts(entity, table) for entity, table in scores.items()
    )
    precision = ratio("raised_cases", "raised")
    metrics = {
        "precision": precision,
        "recall": ratio("raised_cases", "cases"),
        "lift": ratio(precision, ratio("cases", "entities")),
    }
    return flag_counts.withColumns(metrics).drop("entities", "cases")


def generate_weight_grid(num_rules: int, parts: int = WEIGHT_PARTS) -> list[str]:
    """List every allocation of `parts` (at most 9) to the rules, encoded as one digit per rule."""
    allocations = itertools.product(range(parts + 1), repeat=num_rules)
    return [
        "".join(map(str, allocation))
        for allocation in allocations
        if sum(allocation) == parts
    ]


def search_weights(
    metrics: DataFrame, entity: EntityType, cases: DataFrame, parts: int = WEIGHT_PARTS
) -> DataFrame:
    """Score and rank all entities under every candidate weighting and summarize the case ranks."""
    scorecard = entity.scorecard
    weight_grid = F.explode(
        F.lit(generate_weight_grid(len(scorecard.rules), parts))
    ).alias("weights")
    components = metrics.select(
        *entity.identity(),
        F.col(entity.ratio_column).alias("peer_ratio"),
        *[rule.component().alias(rule.metric) for rule in scorecard.rules],
    )
    labelled = materialize(with_case_flag(components, cases), "components")

    weights = [
        F.substring("weights", index + 1, 1).cast("int") / parts
        for index in range(len(scorecard.rules))
    ]
    score = weighted_score(weights, [F.col(rule.metric) for rule in scorecard.rules])
    scored = labelled.select("*", weight_grid).select(
        "weights", "object_id", "peer_ratio", "is_case", score.alias("risk_score")
    )
    ranked = GroupOrder.fit(scored, ["weights"], queue_order()).with_columns(
        scored, rank=rank()
    )

    # A placeholder row keeps each candidate in the output even when nothing was scored.
    placeholders = metrics.sparkSession.range(1, numPartitions=1).select(weight_grid)
    case_rank = F.when(F.col("is_case"), F.col("rank"))
    results = (
        ranked.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("weights")
        .agg(
            F.count_if(F.col("risk_score") >= scorecard.high_from).alias(
                f"high_{entity.name}s"
            ),
            F.count_if(case_rank <= DEFAULT_QUEUE_LENGTH).alias(
                f"found_in_{DEFAULT_QUEUE_LENGTH}"
            ),
            ratio(F.sum(case_rank), F.count(case_rank)).alias("mean_case_rank"),
        )
    )
    # Only one row per candidate remains, so an unpartitioned window is safe.
    best_weights = F.min_by("weights", F.struct("mean_case_rank", "weights")).over(
        Window.partitionBy()
    )
    is_best = F.col("mean_case_rank").isNotNull() & (F.col("weights") == best_weights)
    return results.withColumn("is_best", is_best)


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute workload, precision and recall at every score threshold to calibrate risk levels."""
    return sweep_thresholds(
        Review.read(spark, input_dir).scored(), _read_cases(spark, input_dir)
    )


def ranking_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well each full queue ranks labelled cases above all other entities."""
    return measure_ranking(
        Review.read(spark, input_dir).queue(), _read_cases(spark, input_dir)
    )


def flag_effectiveness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision, recall and lift for each of the eleven rules."""
    return measure_flags(
        Review.read(spark, input_dir).score_tables(), _read_cases(spark, input_dir)
    )


def scorecard_weight_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Grid-search all 70 weightings of the five merchant rules in steps of 0.25."""
    metrics = Review.read(spark, input_dir).metrics(MERCHANT, peer_ranks=False)
    return search_weights(metrics, MERCHANT, _read_cases(spark, input_dir))


def _read_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "injected_cases")
