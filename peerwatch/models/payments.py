"""Payment-level models, evaluated on the window's last two weeks and trained on the rest."""

from datetime import timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.evaluation.scenarios import SCENARIOS
from peerwatch.functions.numbers import ratio, zero_if_missing
from peerwatch.functions.payments import (
    indicator,
    is_approved,
    is_declined,
    is_night,
    tx_date,
)
from peerwatch.models.training import (
    HOLDOUT_DAYS,
    MODEL_SEED,
    build_assembler,
    fit_saved_model,
    report_holdout_metrics,
    roc_auc,
    select_features,
    fit_and_predict_probability,
)
from peerwatch.operators.trailing import TrailingSum, fit_trailing_totals
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger
from peerwatch.sources.scratch import materialize, resolve_output_folder

# Lookback period before each payment, used as the baseline for recent activity.
BASELINE_DAYS = 42
# A payment is large if it is at least this multiple of the merchant's base amount.
LARGE_AMOUNT_MULTIPLIER = 2
# Number of hash buckets for categorical features. With hashing, unseen values need no special case.
NUM_HASH_FEATURES = 1024


def build_payment_features(ledger: Ledger) -> tuple[DataFrame, list[str]]:
    """Return one row of point-in-time features per payment in the window, and the feature names."""
    amount_factor = ratio("amount", "base_amount")
    input_cols = ["tx_id", "tx_timestamp", "amount", "status", "injected_scenario"]
    history = ledger.distinct_payments(
        *input_cols, dates=WINDOW_DAYS + BASELINE_DAYS
    ).select(
        "tx_id",
        "user_id",
        "merchant_id",
        "tx_timestamp",
        F.col("injected_scenario")
        .isin([scenario.name for scenario in SCENARIOS])
        .alias("is_planted"),
        amount_factor.alias("amount_factor"),
        indicator(is_night()).alias("night"),
        indicator(is_declined()).alias("declined"),
        indicator(amount_factor >= LARGE_AMOUNT_MULTIPLIER).alias("large"),
    )
    payments = materialize(history, "payments")

    one = F.lit(1)
    baseline_window = timedelta(days=BASELINE_DAYS)
    user_window = timedelta(days=3)
    merchant_window = timedelta(days=7)
    trailing_sums_by_key = {
        "user_id": {
            "user_recent": TrailingSum(one, user_window),
            "user_nights": TrailingSum(F.col("night"), user_window),
            "user_declines": TrailingSum(F.col("declined"), user_window),
            "user_usual": TrailingSum(one, baseline_window),
        },
        "merchant_id": {
            "merchant_recent": TrailingSum(one, merchant_window),
            "merchant_nights": TrailingSum(F.col("night"), merchant_window),
            "merchant_large": TrailingSum(F.col("large"), merchant_window),
            "merchant_usual": TrailingSum(one, baseline_window),
        },
    }
    enriched = payments
    for key, trailing_sums in trailing_sums_by_key.items():
        enriched = fit_trailing_totals(payments, key, "tx_timestamp", trailing_sums)(
            enriched
        )
    features = {
        **{name: F.col(name) for name in ("amount_factor", "night", "declined")},
        "user_recent": F.col("user_recent"),
        "user_night_share": ratio("user_nights", "user_recent"),
        "user_declined_share": ratio("user_declines", "user_recent"),
        "user_surge": ratio("user_recent", "user_usual"),
        "merchant_recent": F.col("merchant_recent"),
        "merchant_night_share": ratio("merchant_nights", "merchant_recent"),
        "merchant_large_share": ratio("merchant_large", "merchant_recent"),
        "merchant_surge": ratio("merchant_recent", "merchant_usual"),
    }
    dataset = enriched.where(ledger.is_recent(tx_date(), WINDOW_DAYS)).withColumn(
        "is_holdout", ledger.is_recent(tx_date(), HOLDOUT_DAYS)
    )
    return select_features(
        dataset, ["tx_id", "is_planted", "is_holdout"], features
    ), list(features)


def predict_scenario_probabilities(ledger: Ledger, output_dir: str) -> DataFrame:
    """Predict each payment's probability of belonging to a spike or burst with a random forest."""
    dataset, feature_cols = build_payment_features(ledger)
    classifier = RandomForestClassifier(numTrees=20, maxDepth=7, seed=MODEL_SEED)
    model_name = "transaction_scenario_model"
    predictions = fit_and_predict_probability(
        materialize(dataset, "features"),
        "is_planted",
        feature_cols,
        classifier,
        f"{output_dir}/{model_name}",
    )
    holdout_metrics = roc_auc(
        predictions.where("is_holdout"), "is_planted", model=F.col("probability")
    )
    report_holdout_metrics(holdout_metrics, output_dir, model_name)
    return predictions.select("tx_id", "is_planted", "is_holdout", "probability")


def predict_expected_amounts(ledger: Ledger, output_dir: str) -> DataFrame:
    """Predict each approved payment's expected amount with ridge regression on the log amount.

    The normal equations are accumulated in one pass over the training rows.
    """
    categorical_features = {
        **{
            name: F.col(name)
            for name in ("category", "merchant_size", "segment", "channel")
        },
        "trade_code": F.col("mcc"),
        "has_usual_amount": F.col("base_amount") > 0,
        "at_night": is_night(),
    }
    distinct_payments = ledger.distinct_payments(
        "tx_id", "tx_timestamp", "amount", "status", "channel"
    )
    approved_payments = distinct_payments.where(is_approved() & (F.col("amount") > 0))
    payment_features = approved_payments.select(
        "tx_id",
        "amount",
        ledger.is_recent(tx_date(), HOLDOUT_DAYS).alias("is_holdout"),
        zero_if_missing(F.log("base_amount")).alias("usual_amount"),
        *[
            F.coalesce(expr.cast("string"), F.lit("")).alias(name)
            for name, expr in categorical_features.items()
        ],
    )
    payments = materialize(payment_features, "payments")
    train_df = payments.where(~F.col("is_holdout")).withColumn("label", F.log("amount"))
    if train_df.isEmpty():
        predictions = payments.withColumn("prediction", F.col("usual_amount"))
    else:
        stages = [
            FeatureHasher(
                numFeatures=NUM_HASH_FEATURES,
                inputCols=list(categorical_features),
                outputCol="context",
            ),
            build_assembler(["usual_amount", "context"]),
            LinearRegression(regParam=0.001, solver="normal"),
        ]
        model = fit_saved_model(stages, train_df, f"{output_dir}/expected_amount_model")
        predictions = model.transform(payments)

    expected_amount = F.exp("prediction")
    results = predictions.select(
        "tx_id",
        "amount",
        "is_holdout",
        expected_amount.alias("expected_amount"),
        ratio("amount", expected_amount).alias("amount_ratio"),
    )
    holdout_metrics = results.where("is_holdout").agg(
        F.count("*").alias("rows"),
        F.avg(F.log("amount_ratio") ** 2).alias("mean_squared_log_error"),
    )
    report_holdout_metrics(holdout_metrics, output_dir, "expected_amount_model")
    return results


def transaction_scenario_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on point-in-time features to detect payments in a spike or burst."""
    return predict_scenario_probabilities(
        Ledger.read(spark, input_dir), resolve_output_folder(spark, output_dir)
    )


def expected_amount_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Model payment amounts from their context and return each actual-to-expected ratio."""
    return predict_expected_amounts(
        Ledger.read(spark, input_dir), resolve_output_folder(spark, output_dir)
    )
