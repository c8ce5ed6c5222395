"""Distribution drift in the scoring metrics between the previous and current windows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio, zero_if_missing
from peerwatch.incremental.score_history import as_of_dates
from peerwatch.operators.ordered import GroupOrder, group_sum, running_sum
from peerwatch.operators.relational import union_all
from peerwatch.plans.entities import EntityType
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger
from peerwatch.plans.review import Review
from peerwatch.plans.windows import AS_OF_DATE
from peerwatch.sources.scratch import materialize

DECILES = 10
# Added to every bin's count, so that an empty bin has a finite logarithm.
PSEUDO_COUNT = 0.5

_METRIC_KEYS = ["object_type", "metric"]


def measure_drift(metric_values: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance `ks` and population stability index `psi` per metric.

    `is_after` assigns each `value` to the baseline (false) or current (true) sample. Rows where it
    is null are placeholders that keep the metric in the output. The PSI bins' upper edges are the
    distinct baseline deciles. Both statistics are exact, and null if either sample is empty.
    """
    count_exprs = [
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    ]
    counts = materialize(
        metric_values.groupBy(*_METRIC_KEYS, "value").agg(*count_exprs), "values"
    )
    cumulative_counts = GroupOrder.fit(counts, _METRIC_KEYS, ["value"]).with_columns(
        counts,
        through_before=running_sum("before"),
        through_after=running_sum("after"),
        n_before=group_sum("before"),
        n_after=group_sum("after"),
    )
    bin_index = _count_deciles_up_to_rank(F.col("through_before") - F.col("before"))
    cdf_diff = F.abs(
        ratio("through_before", "n_before") - ratio("through_after", "n_after")
    )
    group_keys = [*_METRIC_KEYS, "n_before", "n_after"]
    bins = cumulative_counts.groupBy(*group_keys, bin_index).agg(
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
        F.max(cdf_diff).alias("gap"),
        F.count_if(
            _count_deciles_up_to_rank(F.col("through_before")) > bin_index
        ).alias("cuts"),
    )
    with_num_bins = bins.withColumn(
        "bins", 1 + F.sum("cuts").over(Window.partitionBy(*_METRIC_KEYS))
    )
    # The bin above the last edge has no row if it is empty, so add its PSI term separately.
    empty_bin_psi = (F.col("bins") - F.count("*")) * _psi_term(F.lit(0), F.lit(0))
    psi = F.sum(_psi_term(F.col("before"), F.col("after"))) + empty_bin_psi
    drift_exprs = [
        F.max("gap").alias("ks"),
        F.when(F.max("gap").isNotNull(), psi).alias("psi"),
    ]
    return with_num_bins.groupBy(*group_keys, "bins").agg(*drift_exprs).drop("bins")


def _count_deciles_up_to_rank(rank: Column) -> Column:
    """Count how many of the baseline's nine decile boundaries fall at or below `rank`."""
    return F.least(F.floor(ratio(rank * DECILES, "n_before")), F.lit(DECILES - 1))


def _psi_term(baseline_count: Column, current_count: Column) -> Column:
    baseline_share, current_share = (
        (count + PSEUDO_COUNT) / (F.col(size_col) + PSEUDO_COUNT * F.col("bins"))
        for count, size_col in (
            (baseline_count, "n_before"),
            (current_count, "n_after"),
        )
    )
    return (current_share - baseline_share) * F.log(current_share / baseline_share)


def metric_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure drift in the risk score and each scoring metric since the previous window."""
    ledger = Ledger.read(spark, input_dir)
    dates = as_of_dates(ledger.latest_date, count=2, days_apart=WINDOW_DAYS)
    is_after = (F.col(AS_OF_DATE) == F.lit(ledger.latest_date).cast("date")).alias(
        "is_after"
    )

    def unpivot_metrics(entity: EntityType, scores: DataFrame) -> DataFrame:
        metric_cols = ["risk_score", *(rule.metric for rule in entity.scorecard.rules)]
        wide = scores.select(
            is_after, *(zero_if_missing(name).alias(name) for name in metric_cols)
        )
        # Add an all-null row so that every metric appears even if no entities were scored.
        padded = wide.unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
        metric_values = padded.unpivot("is_after", metric_cols, "metric", "value")
        return metric_values.withColumn("object_type", F.lit(entity.name))

    tables = Review.as_of_each(ledger, dates).score_tables()
    return measure_drift(union_all(unpivot_metrics(*item) for item in tables.items()))
