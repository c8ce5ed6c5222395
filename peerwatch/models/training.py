"""Shared helpers for model training, persistence, scoring and evaluation."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio, zero_if_missing
from peerwatch.operators.grouping import rows_per_task, estimate_num_partitions
from peerwatch.operators.ordered import GroupOrder, running_sum
from peerwatch.sources.outputs import save_short_csv
from peerwatch.sources.scratch import materialize

logger = logging.getLogger(__name__)

MODEL_SEED = 42
# Payment-level models are evaluated on the window's last days, which are excluded from training.
HOLDOUT_DAYS = 14
# Iterative fits should stop on tolerance. A fit that hits this limit is rejected as not converged.
MAX_ITERATIONS = 1000


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit before converging."""


def select_features(
    df: DataFrame, keep: Sequence[str], features: Mapping[str, Column]
) -> DataFrame:
    """Select the `keep` columns, plus the named features as doubles with 0 for missing values."""
    return df.select(
        *keep, *[zero_if_missing(expr).alias(name) for name, expr in features.items()]
    )


def build_assembler(
    features: Sequence[str], output: str = "features"
) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output)


def fit_saved_model(
    stages: Sequence[Estimator | Transformer], training: DataFrame, path: str
) -> PipelineModel:
    """Fit a pipeline, overwrite the model at `path`, and return the reloaded model.

    Raises `NotConvergedError` without saving if an iterative stage does not converge.
    """
    model = Pipeline(stages=list(stages)).fit(training)
    for stage in model.stages:
        if stage.hasParam("maxIter"):
            summary = stage.summary
            num_iter = (
                summary.numIter
                if isinstance(stage, KMeansModel)
                else summary.totalIterations
            )
            if num_iter >= stage.getMaxIter():
                raise NotConvergedError(
                    f"{stage.uid} has not converged in {num_iter} iterations"
                )
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def fit_and_predict_probability(
    examples: DataFrame,
    label: str,
    features: Sequence[str],
    classifier: Estimator,
    path: str,
) -> DataFrame:
    """Train on the labelled non-holdout rows and add a predicted `probability` to every row.

    If the training set lacks either class, skip fitting and use its positive rate instead.
    """
    labelled = examples.where(~F.col("is_holdout") & F.col(label).isNotNull())
    training = labelled.withColumn("label", as_double(label))
    positive_rate, row_count = training.agg(
        zero_if_missing(F.avg("label")), F.count("*")
    ).first()
    if positive_rate in (0.0, 1.0):
        return examples.withColumn("probability", F.lit(positive_rate))
    if row_count > rows_per_task(training):
        # Fitting holds each partition in memory as one block, many times its size in Parquet. It
        # also makes several passes over the input, so persist to avoid repeating the shuffle.
        training = training.repartition(
            estimate_num_partitions(training, row_count)
        ).persist()
    try:
        model = fit_saved_model([build_assembler(features), classifier], training, path)
    finally:
        training.unpersist()
    scored = model.transform(examples)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def roc_auc(df: DataFrame, label: str, **scores: Column) -> DataFrame:
    """Return `rows`, `positives` and the exact `roc_auc` per named score. Ties count as 0.5."""
    score_cols = [score.alias(name) for name, score in scores.items()]
    unpivoted = df.unpivot(label, score_cols, "score", "value")
    class_counts = unpivoted.groupBy("score", "value").agg(
        F.count_if(label).alias("hits"), F.count_if(~F.col(label)).alias("misses")
    )
    thresholds = materialize(class_counts, "score-steps")
    cumulative = GroupOrder.fit(thresholds, ["score"], ["value"]).with_columns(
        thresholds, up_to=running_sum("misses")
    )
    concordant = F.col("hits") * (F.col("up_to") - F.col("misses") / 2)
    return cumulative.groupBy("score").agg(
        F.sum(F.col("hits") + F.col("misses")).alias("rows"),
        F.sum("hits").alias("positives"),
        ratio(F.sum(concordant), as_double(F.sum("hits")) * F.sum("misses")).alias(
            "roc_auc"
        ),
    )


def report_holdout_metrics(metrics: DataFrame, output_dir: str, model: str) -> None:
    """Save and log a model's holdout metrics, which must be small enough to collect."""
    saved = save_short_csv(metrics, output_dir, f"{model}_quality", metrics.columns[:1])
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s, held out: %s", model, [row.asDict() for row in saved.collect()]
        )
