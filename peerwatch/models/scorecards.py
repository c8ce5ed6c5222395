"""Fit challenger scorecard weights and calibrate risk scores against labelled cases."""

import operator
from collections.abc import Sequence

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.evaluation.ranking import counts_by_score
from peerwatch.functions.numbers import as_double, ratio
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import ENTITY_TYPES, EntityType
from peerwatch.plans.review import Review
from peerwatch.review.cases import with_case_flag
from peerwatch.session import run_concurrently
from peerwatch.sources.inputs import read_table
from peerwatch.sources.scratch import materialize

# Regularisation strength: loss = mean log loss + L2_PENALTY * sum of squared weights.
L2_PENALTY = 0.0005

# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7
_OBJECTIVE_TOLERANCE = 1e-12


def solve_logistic_regression(
    examples: DataFrame, features: Sequence[str], penalty: float
) -> list[float]:
    """Return the intercept and weights that minimise the L2-regularised mean log loss of `label`.

    The weights are published, so they must be fully converged. With few features, Newton's method
    converges in about ten aggregations, while L-BFGS stops short of the optimum after many more.
    """
    terms = [F.lit(1.0), *map(F.col, features)]
    upper_indices = np.triu_indices(len(terms))
    ridge = np.diag([0.0] + [2 * penalty] * len(features))
    margin = F.col("margin")
    prob = F.col("chance")
    label = F.col("label")
    log_loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    agg_exprs = [
        F.avg(log_loss),
        F.array(*[F.avg((prob - label) * term) for term in terms]),
        F.array(
            *[
                F.avg(prob * (1 - prob) * terms[i] * terms[j])
                for i, j in zip(*upper_indices)
            ]
        ),
    ]

    def compute_newton_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective value and the Newton step at the given weights."""
        predictions = examples.withColumn(
            "margin", sum(map(operator.mul, terms, weights.tolist()))
        )
        predictions = predictions.withColumn("chance", 1 / (1 + F.exp(-margin)))
        loss, gradient, hessian_upper = predictions.agg(*agg_exprs).first()
        hessian = np.zeros_like(ridge)
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ weights)
        return loss + weights @ ridge @ weights / 2, step

    weights = np.zeros(len(terms))
    objective, step = compute_newton_step(weights)
    while np.abs(step).max() > _STEP_TOLERANCE:
        next_objective, next_step = compute_newton_step(weights - step)
        if next_objective <= objective + _OBJECTIVE_TOLERANCE:
            weights, objective, step = weights - step, next_objective, next_step
        else:
            step = step / 2
    return (weights - step).tolist()


def fit_weights(metrics: DataFrame, entity: EntityType, cases: DataFrame) -> DataFrame:
    """Fit a logistic regression of the case label on the rule components.

    Returns one row per term, or no rows unless both classes are present.
    """
    rules = entity.scorecard.rules
    feature_cols = [rule.metric for rule in rules]
    components = metrics.select(
        *entity.identity(), *[r.component().alias(r.metric) for r in rules]
    )
    labelled = with_case_flag(components, cases).select(
        *feature_cols, as_double("is_case").alias("label")
    )
    examples = materialize(labelled, "components")
    counts = examples.agg(
        F.count("*").alias("entities"), F.count_if(F.col("label") == 1).alias("cases")
    )

    entity_count, case_count = counts.first()
    coefficients = (
        solve_logistic_regression(examples, feature_cols, L2_PENALTY)
        if 0 < case_count < entity_count
        else []
    )
    exploded = counts.select(
        "*", F.posexplode(F.lit(coefficients).cast("array<double>"))
    )
    return exploded.select(
        F.lit(entity.name).alias("object_type"),
        F.get(F.lit(["intercept", *feature_cols]), F.col("pos")).alias("term"),
        F.col("col").alias("coefficient"),
        "entities",
        "cases",
    )


def calibrate_scores(scored: DataFrame, cases: DataFrame) -> DataFrame:
    """Map each entity type's distinct scores to a non-decreasing case `probability`.

    Isotonic regression needs only the counts per score, not the entity-level rows.
    """
    counts = materialize(counts_by_score(with_case_flag(scored, cases)), "score-counts")
    regression = IsotonicRegression(
        featuresCol="risk_score",
        labelCol="share",
        weightCol="entities",
        predictionCol="probability",
    )

    def calibrate_entity_type(entity: EntityType) -> DataFrame:
        entity_counts = counts.where(F.col("object_type") == entity.name)
        case_rates = entity_counts.withColumn("share", ratio("cases", "entities"))
        return regression.fit(case_rates).transform(entity_counts)

    return union_all(map(calibrate_entity_type, ENTITY_TYPES))


def fitted_scorecard_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit component weights to the labelled cases as a challenger to the manually set weights."""
    review = Review.read(spark, input_dir)
    cases = read_table(spark, input_dir, "injected_cases")

    def fit_entity_type(entity: EntityType) -> DataFrame:
        return fit_weights(review.metrics(entity, peer_ranks=False), entity, cases)

    return union_all(run_concurrently(spark, fit_entity_type, ENTITY_TYPES))


def score_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each heuristic score to the calibrated probability of being a labelled case."""
    cases = read_table(spark, input_dir, "injected_cases")
    return calibrate_scores(Review.read(spark, input_dir).scored(), cases)
