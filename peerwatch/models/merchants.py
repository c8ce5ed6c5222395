"""Clustering and classification models that validate a merchant's declared peer group."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.lots import is_held_out
from peerwatch.functions.numbers import as_double
from peerwatch.functions.payments import indicator, is_declined, is_out_of_home_city
from peerwatch.models.training import (
    MAX_ITERATIONS,
    MODEL_SEED,
    build_assembler,
    fit_saved_model,
    report_holdout_metrics,
    select_features,
)
from peerwatch.operators.peers import (
    Comparison,
    PeerLevel,
    PeerScheme,
    compare_with_peers,
)
from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.entities import MERCHANT
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import materialize, resolve_output_folder

DEFAULT_NUM_CLUSTERS = 8
_CLUSTER_PEER_SCHEME = PeerScheme(
    (PeerLevel("cluster", ("cluster_id",)),), exclude_self=True
)
_HOURS_PER_DAYPART = 4


def cluster_merchants(
    metrics: DataFrame, model_path: str, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster merchants by behaviour and compare each one's turnover with its cluster peers."""
    features = {
        "volume": F.log("tx_count"),
        "ticket": F.log("avg_ticket"),
        "nights": F.col("night_tx_share"),
        "visitors": F.col("out_of_home_city_share"),
        "declines": F.col("declined_share"),
    }
    eligible = metrics.where(F.col("avg_ticket") > 0)
    with_decimal_turnover = eligible.withColumn(
        "turnover", F.col("turnover").cast("decimal(28,2)")
    )
    merchants = materialize(
        select_features(with_decimal_turnover, ["merchant_id", "turnover"], features),
        "features",
    )
    has_variance = F.min(F.struct(*features)) != F.max(F.struct(*features))
    if not merchants.agg(has_variance).first()[0]:
        clustered = merchants.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=num_clusters, maxIter=MAX_ITERATIONS, tol=0.02, seed=MODEL_SEED
        )
        stages = [
            build_assembler(features, "unscaled"),
            StandardScaler(withMean=True, inputCol="unscaled", outputCol="features"),
            k_means.setPredictionCol("cluster_id"),
        ]
        clustered = fit_saved_model(stages, merchants, model_path).transform(merchants)
    assignments = clustered.select(
        "merchant_id", "turnover", F.col("cluster_id").cast("long")
    )
    comparison = Comparison("turnover", "peer_avg_turnover", "turnover_peer_ratio")
    return compare_with_peers(assignments, _CLUSTER_PEER_SCHEME, [comparison]).select(
        "merchant_id",
        as_double("turnover").alias("turnover"),
        "cluster_id",
        "peer_group_size",
        "turnover_peer_ratio",
    )


def predict_categories(ledger: Ledger, output_dir: str) -> DataFrame:
    """Predict each active merchant's category from its payment channels, timing and amounts."""
    features = _payment_feature_aggregates()
    merchant_features = (
        ledger.enriched()
        .groupBy("merchant_id", "category")
        .agg(*[expr.alias(name) for name, expr in features.items()])
        .fillna(0, subset=list(features))
    )
    merchants = materialize(
        merchant_features.withColumn("is_holdout", is_held_out("merchant_id")), "habits"
    )
    train_df = filter_not_null(merchants, "category").where(~F.col("is_holdout"))
    if train_df.isEmpty():
        predictions = merchants.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        model = _fit_category_classifier(
            train_df, list(features), f"{output_dir}/merchant_category_model"
        )
        predictions = model.transform(merchants)

    is_mismatch = F.coalesce(
        F.col("category") != F.col("predicted_category"), F.lit(False)
    )
    results = predictions.select(
        "merchant_id",
        "category",
        "is_holdout",
        "predicted_category",
        is_mismatch.alias("is_mismatch"),
    )
    holdout_metrics = filter_not_null(
        results.where("is_holdout"), "category", "predicted_category"
    ).agg(
        F.count("*").alias("rows"),
        F.avg(indicator(~F.col("is_mismatch"))).alias("accuracy"),
    )
    report_holdout_metrics(holdout_metrics, output_dir, "merchant_category_model")
    return results


def _fit_category_classifier(
    train_df: DataFrame, feature_cols: list[str], model_path: str
) -> PipelineModel:
    """Fit and save a random forest that predicts the merchant category.

    Labels are indexed outside the pipeline so the saved model does not need a `category` column.
    """
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train_df)
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=8, featureSubsetStrategy="0.5", seed=MODEL_SEED
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category"
    )
    stages = [
        build_assembler(feature_cols),
        classifier,
        label_converter.setLabels(label_indexer.labels),
    ]
    return fit_saved_model(stages, label_indexer.transform(train_df), model_path)


def _payment_feature_aggregates() -> dict[str, Column]:
    """Build per-merchant payment aggregates that do not use any merchant-declared attributes."""
    amount = F.col("amount")
    log_amount = F.log(F.when(amount > 0, amount))
    daypart = F.floor(F.hour("tx_timestamp") / _HOURS_PER_DAYPART)
    share_conditions = {
        "in_person": F.col("channel") == "card_present",
        "online": F.col("channel") == "online",
        "mobile": F.col("channel") == "mobile",
        "weekend": F.weekday(F.col("tx_timestamp").cast("date")) >= 5,
        "declined": is_declined(),
        "visitors": is_out_of_home_city(),
        "whole_hundreds": amount == F.round(amount, -2),
        **{
            f"daypart_{part}": daypart == part
            for part in range(24 // _HOURS_PER_DAYPART)
        },
    }
    return {
        "usual_amount": F.avg(log_amount),
        "amount_spread": F.stddev_pop(log_amount),
        "volume": F.log(F.count("*")),
        **{
            name: F.avg(indicator(condition))
            for name, condition in share_conditions.items()
        },
    }


def learned_peer_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each merchant with its behavioural cluster, regardless of declared peer group."""
    metrics = Review.read(spark, input_dir).metrics(MERCHANT, peer_ranks=False)
    return cluster_merchants(
        metrics, f"{resolve_output_folder(spark, output_dir)}/peer_group_model"
    )


def merchant_category_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag merchants whose payments suggest they are in the wrong category and peer group."""
    return predict_categories(
        Ledger.read(spark, input_dir), resolve_output_folder(spark, output_dir)
    )
