"""User-level models: a supervised case classifier and an unsupervised anomaly detector."""

import itertools
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.analytics.bursts import find_peak_windows
from peerwatch.functions.lots import is_held_out
from peerwatch.models.training import (
    MAX_ITERATIONS,
    report_holdout_metrics,
    roc_auc,
    select_features,
    fit_and_predict_probability,
)
from peerwatch.operators.relational import join_null_safe
from peerwatch.plans.entities import USER
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.review.cases import with_case_flag
from peerwatch.sources.inputs import read_table
from peerwatch.sources.outputs import save_parquet
from peerwatch.sources.scratch import materialize, resolve_output_folder

# Added to the diagonal to keep the covariance invertible for constant features or tiny segments.
COVARIANCE_RIDGE = 0.001


def predict_case_probabilities(
    ledger: Ledger, cases: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each active user's probability of being a case using logistic regression.

    Cases can predate the window, so the features cover each user's busiest four days in the full
    history as well as the window's metrics.
    """
    scores = Review.of(ledger).scores(USER, peer_ranks=False)
    bursts = find_peak_windows(ledger.transactions, ledger.parties)
    users = with_case_flag(scores.select("*", *USER.identity()), cases).join(
        bursts, "user_id"
    )
    features = {
        "burst_size": F.log1p("burst_tx_count"),
        "burst_breadth": F.log1p("burst_merchants"),
        "burst_concentration": F.col("burst_share"),
        "burst_nights": F.log1p(F.col("burst_night_share") * F.col("burst_tx_count")),
        "burst_declines": F.log1p(
            F.col("burst_declined_share") * F.col("burst_tx_count")
        ),
        "daily_peak": F.log1p("max_daily_tx_count"),
        "regularity": F.log1p("active_days"),
        "count_against_peers": F.log1p("tx_count_peer_ratio"),
        "amount_against_peers": F.asinh("total_amount_peer_ratio"),
        "nights": F.col("night_tx_share"),
        "declines": F.col("declined_share"),
        "travel": F.col("out_of_home_city_share"),
    }
    split = users.withColumn("is_holdout", is_held_out("user_id"))
    keep_cols = ["user_id", "is_case", "is_holdout"]
    examples = materialize(
        select_features(split, [*keep_cols, "risk_score"], features), "user-features"
    )

    classifier = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-4)
    path = f"{output_dir}/user_case_model"
    scored = fit_and_predict_probability(
        examples, "is_case", list(features), classifier, path
    )
    score_cols = {"model": F.col("probability"), "rules": F.col("risk_score") / 100}
    holdout_metrics = roc_auc(scored.where("is_holdout"), "is_case", **score_cols)
    report_holdout_metrics(holdout_metrics, output_dir, "user_case_model")
    return scored.select(*keep_cols, "probability")


def build_behaviour_vectors(metrics: DataFrame) -> tuple[DataFrame, int]:
    """Return each user's segment and `features` array, along with the number of features."""
    features = [
        F.log("tx_count"),
        F.log("distinct_merchants"),
        F.log("max_daily_tx_count"),
        F.log1p(F.greatest("total_amount", F.lit(0.0))),
        F.col("night_tx_share"),
        F.col("declined_share"),
    ]
    return metrics.select(
        "user_id", "segment", F.array(*features).alias("features")
    ), len(features)


def fit_gaussians(vectors: DataFrame, keys: Sequence[str], dim: int) -> DataFrame:
    """Compute each group's size (`members`), `mean` and regularised population `covariance`."""

    def covariance(row: int, column: int) -> Column:
        pair = [F.col("features")[index] for index in sorted([row, column])]
        return F.covar_pop(*pair) + (COVARIANCE_RIDGE if row == column else 0.0)

    matrix = [
        F.array(*[covariance(row, column) for column in range(dim)])
        for row in range(dim)
    ]
    return vectors.groupBy(*keys).agg(
        F.count("*").alias("members"),
        F.array(*[F.avg(F.col("features")[index]) for index in range(dim)]).alias(
            "mean"
        ),
        F.array(*matrix).alias("covariance"),
    )


def with_mahalanobis_distance(
    vectors: DataFrame, gaussians: DataFrame, keys: Sequence[str], dim: int
) -> DataFrame:
    """Add each vector's squared Mahalanobis `distance` from its group's Gaussian.

    Computes the Cholesky factor L of the covariance and solves L z = x - mean by forward
    substitution. Both steps are unrolled into column expressions, so they run in the JVM for any
    number of groups.
    """

    def cholesky_entry(row: int, column: int) -> Column:
        return F.col(f"_l{row}_{column}")

    for column, row in itertools.combinations_with_replacement(range(dim), 2):
        partial_sum = sum(
            cholesky_entry(row, k) * cholesky_entry(column, k) for k in range(column)
        )
        residual = F.col("covariance")[row][column] - partial_sum
        entry = (
            F.sqrt(residual)
            if row == column
            else residual / cholesky_entry(column, column)
        )
        gaussians = gaussians.withColumn(f"_l{row}_{column}", entry)

    whitened = join_null_safe(vectors, gaussians.drop("covariance"), keys)
    for row in range(dim):
        partial_sum = sum(cholesky_entry(row, k) * F.col(f"_z{k}") for k in range(row))
        centred = F.col("features")[row] - F.col("mean")[row]
        whitened = whitened.withColumn(
            f"_z{row}", (centred - partial_sum) / cholesky_entry(row, row)
        )
    distance = sum(F.col(f"_z{row}") ** 2 for row in range(dim))
    return whitened.select(*vectors.columns, "members", distance.alias("distance"))


def user_case_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on labelled users and predict a case probability for every active user."""
    cases = read_table(spark, input_dir, "injected_cases")
    return predict_case_probabilities(
        Ledger.read(spark, input_dir), cases, resolve_output_folder(spark, output_dir)
    )


def user_multivariate_anomaly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each user by squared Mahalanobis distance from their segment's mean behaviour."""
    metrics = Review.read(spark, input_dir).metrics(USER, peer_ranks=False)
    vectors, dim = build_behaviour_vectors(metrics)
    gaussians = save_parquet(
        fit_gaussians(vectors, ["segment"], dim), output_dir, "segment_behaviour"
    )
    return with_mahalanobis_distance(vectors, gaussians, ["segment"], dim).select(
        "user_id",
        "segment",
        F.col("members").alias("segment_users"),
        F.col("distance").alias("anomaly_score"),
    )
