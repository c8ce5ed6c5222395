"""Tests for model holdout performance, exact reference solutions and data leakage."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from peerwatch import MERCHANT, USER, Ledger, Review
from peerwatch.models.merchants import (
    cluster_merchants,
    learned_peer_groups,
    merchant_category_check,
)
from peerwatch.models.payments import (
    expected_amount_model,
    predict_expected_amounts,
    build_payment_features,
    transaction_scenario_model,
)
from peerwatch.models.scorecards import (
    L2_PENALTY,
    fitted_scorecard_weights,
    solve_logistic_regression,
)
from peerwatch.models.training import (
    NotConvergedError,
    build_assembler,
    fit_saved_model,
    roc_auc,
)
from peerwatch.models.users import user_case_model, user_multivariate_anomaly
from peerwatch.specs import build_spec_sql
from tests.builders import (
    collect_by_key,
    make_df,
    ledger,
    merchant,
    payment,
    user,
    write_inputs,
)
from tests.compare import assert_same_rows, read_csv_records, connect_duckdb


def compute_auc(predictions, label_col):
    positives, negatives = (
        predictions.probability[predictions[label_col] == label].values
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def run_spec_sql(input_dir, name):
    with connect_duckdb(input_dir) as connection:
        return connection.sql(build_spec_sql(name)).df()


def logistic_gradient(features, labels, weights):
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
    return (
        design_matrix.T @ residuals / len(labels)
        + 2 * L2_PENALTY * np.r_[0, weights[1:]]
    )


def test_user_model_separates_holdout_cases(spark, sample_dir, tmp_path):
    predictions = user_case_model(spark, sample_dir, str(tmp_path)).toPandas()
    holdout_auc = compute_auc(predictions[predictions.is_holdout], "is_case")
    assert min(holdout_auc, compute_auc(predictions, "is_case")) > 0.9
    reported = {
        row["score"]: row
        for row in read_csv_records(tmp_path / "user_case_model_quality.csv")
    }
    assert set(reported) == {"model", "rules"}
    assert float(reported["model"]["roc_auc"]) == pytest.approx(holdout_auc, abs=0.001)


def test_payment_model_separates_holdout_scenarios(spark, sample_dir):
    predictions = transaction_scenario_model(spark, sample_dir).toPandas()
    assert sorted(predictions.tx_id) == sorted(
        set(run_spec_sql(sample_dir, "enrich_transactions").tx_id)
    )
    assert predictions.probability.between(0, 1).all()
    assert compute_auc(predictions[predictions.is_holdout], "is_planted") > 0.9


def test_payment_features_do_not_leak_future_payments_or_labels(spark, awkward_dir):
    tx_ledger = Ledger.read(spark, awkward_dir)
    is_before_cutoff = F.col("tx_timestamp") < F.lit("2026-03-01").cast("timestamp_ntz")
    truncated_df = tx_ledger.transactions.where(
        is_before_cutoff | (F.col("user_id") == "stranger")
    )
    unlabelled_df = truncated_df.withColumn("injected_scenario", F.lit("normal"))
    full_features, truncated_features = (
        collect_by_key(
            build_payment_features(replace(tx_ledger, transactions=df))[0].drop(
                "is_planted"
            ),
            "tx_id",
        )
        for df in (tx_ledger.transactions, unlabelled_df)
    )
    assert 100 < len(truncated_features) < len(full_features)
    assert all(full_features[tx_id] == row for tx_id, row in truncated_features.items())


def test_expected_amount_model_beats_geometric_mean_baseline(spark, sample_dir):
    predictions = expected_amount_model(spark, sample_dir).toPandas()
    log_amounts = np.log(predictions.amount.astype(float))
    baseline_mse = (
        (
            log_amounts[predictions.is_holdout]
            - log_amounts[~predictions.is_holdout].mean()
        )
        ** 2
    ).mean()
    assert (
        np.log(predictions.amount_ratio[predictions.is_holdout]) ** 2
    ).mean() < 0.5 * baseline_mse


def test_holdout_amounts_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    tx_ledger = Ledger.read(spark, awkward_dir)
    is_holdout = tx_ledger.is_recent(F.to_date("tx_timestamp"), 14)
    inflated_amount = F.when(is_holdout, F.col("amount") * 50).otherwise(
        F.col("amount")
    )
    inflated_df = tx_ledger.transactions.withColumn(
        "amount", inflated_amount.cast("decimal(18,2)")
    )
    original_predictions, inflated_predictions = (
        predict_expected_amounts(replace(tx_ledger, transactions=df), str(tmp_path))
        .select("tx_id", F.round("expected_amount", 6))
        .collect()
        for df in (tx_ledger.transactions, inflated_df)
    )
    assert all(amount > 0 for _, amount in original_predictions)
    assert_same_rows(original_predictions, inflated_predictions)


def test_merchant_categories_are_predicted_from_payments(spark, sample_dir):
    predictions = merchant_category_check(spark, sample_dir).toPandas()
    holdout = predictions[predictions.is_holdout & predictions.category.notna()]
    assert (holdout.category == holdout.predicted_category).mean() > 0.5
    assert set(predictions.predicted_category) <= set(
        predictions.category[~predictions.is_holdout].dropna()
    )


def test_clusters_are_compact_and_model_is_saved(spark, sample_dir, tmp_path):
    metrics_df = Review.read(spark, sample_dir).metrics(MERCHANT)
    clusters = learned_peer_groups(spark, sample_dir, str(tmp_path)).toPandas()
    merchants = clusters.merge(
        metrics_df.toPandas(), on="merchant_id", suffixes=("", "_declared")
    )
    features = np.column_stack(
        [
            np.log(merchants[["tx_count", "avg_ticket"]]),
            merchants.filter(regex="_share$"),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[merchants.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(8)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == merchants.cluster_id).mean() > 0.97
    assert squared_distances.min(axis=1).sum() < 0.5 * (features**2).sum()
    peer_turnover = (
        merchants.groupby("cluster_id").turnover.transform("sum") - merchants.turnover
    )
    assert np.allclose(
        merchants.turnover_peer_ratio,
        merchants.turnover / (peer_turnover / merchants.peer_group_size),
    )
    assert (
        len(
            PipelineModel.load(f"{tmp_path}/peer_group_model")
            .stages[-1]
            .clusterCenters()
        )
        == 8
    )


def test_models_handle_single_payment(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        card_transactions=[
            payment("2026-01-01"),
            payment("2026-03-01", user="stranger"),
        ],
        card_users=[user()],
        merchants=[merchant()],
    )
    assert user_case_model(spark, input_dir).first().probability == 0
    assert transaction_scenario_model(spark, input_dir).first().probability == 0
    assert expected_amount_model(
        spark, input_dir
    ).first().expected_amount == pytest.approx(10)
    assert (
        merchant_category_check(spark, input_dir).first().predicted_category == "food"
    )
    metrics_df = Review.of(ledger(spark, [payment()])).metrics(MERCHANT)
    assert cluster_merchants(metrics_df, f"{tmp_path}/model").collect() == [
        ("m1", 10, 0, 0, 0)
    ]


def test_mahalanobis_distances_match_numpy(spark, awkward_dir):
    actual = collect_by_key(user_multivariate_anomaly(spark, awkward_dir), "user_id")
    for _, users in run_spec_sql(awkward_dir, "user_behavior_metrics").groupby(
        "segment", dropna=False
    ):
        log_counts = np.log(
            users[["tx_count", "distinct_merchants", "max_daily_tx_count"]]
        )
        shares = users[["night_tx_share", "declined_share"]]
        features = np.column_stack(
            [log_counts, np.log1p(users.total_amount.clip(lower=0)), shares]
        )
        centered = features - features.mean(axis=0)
        inverse_covariance = np.linalg.inv(
            centered.T @ centered / len(users) + 0.001 * np.eye(6)
        )
        expected = np.einsum("ij,jk,ik->i", centered, inverse_covariance, centered)
        assert [
            actual[user_id].anomaly_score for user_id in users.user_id
        ] == pytest.approx(expected)
        assert {actual[user_id].segment_users for user_id in users.user_id} == {
            len(users)
        }


def test_fitted_weights_are_optimal(spark, awkward_dir):
    fitted = collect_by_key(
        fitted_scorecard_weights(spark, awkward_dir), "object_type", "term"
    )
    contributions = run_spec_sql(awkward_dir, "score_contributions")
    cases = run_spec_sql(awkward_dir, "injected_case_ranks")
    for object_type in (MERCHANT.name, USER.name):
        type_contributions = contributions[contributions.object_type == object_type]
        components = type_contributions.pivot(
            index="object_id", columns="metric", values="component"
        )
        labels = components.index.isin(
            cases.object_id[cases.object_type == object_type]
        )
        weights = np.array(
            [
                fitted[object_type, term].coefficient
                for term in ["intercept", *components]
            ]
        )
        assert np.abs(logistic_gradient(components, labels, weights)).max() < 1e-12
        assert tuple(fitted[object_type, "intercept"])[3:] == (
            len(labels),
            labels.sum(),
        )


def test_logistic_regression_converges_on_imbalanced_separable_data(spark):
    rows = [(0.0, 0.5, 0.0)] * 2000 + [(1.0, 0.5, 1.0)]
    training_df = make_df(spark, "x double, constant double, label double", rows)
    weights = np.array(
        solve_logistic_regression(training_df, ["x", "constant"], L2_PENALTY)
    )
    matrix = np.array(rows)
    assert np.abs(logistic_gradient(matrix[:, :2], matrix[:, 2], weights)).max() < 1e-12


def test_roc_auc_distinguishes_tiny_probabilities(spark, tiny_slices):
    rng = np.random.default_rng(1)
    labels = rng.random(300) < 0.3
    probabilities = (rng.integers(0, 40, 300) + 15 * labels) * 1e-9
    df = make_df(
        spark,
        "is_case boolean, probability double",
        zip(labels.tolist(), probabilities),
    )
    reported_auc = roc_auc(df, "is_case", model=F.col("probability")).first().roc_auc
    assert (
        reported_auc == pytest.approx(compute_auc(df.toPandas(), "is_case"))
        and reported_auc > 0.7
    )


@pytest.mark.parametrize("kind", [KMeans, LogisticRegression])
def test_fit_raises_when_max_iterations_reached(spark, tmp_path, kind):
    df = make_df(
        spark, "x double, label double", [(n * n, n % 3 // 2) for n in range(30)]
    )
    with pytest.raises(NotConvergedError):
        fit_saved_model(
            [build_assembler(["x"]), kind(maxIter=1, tol=0.0)], df, f"{tmp_path}/model"
        )
    assert not (tmp_path / "model").exists()
