"""Chart data for the report: amounts, daily turnover, scores and the top merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, total
from peerwatch.functions.payments import is_approved, tx_date
from peerwatch.operators.histogram import compute_histogram
from peerwatch.operators.quantiles import column_quantile
from peerwatch.operators.relational import filter_not_null
from peerwatch.plans.entities import MERCHANT
from peerwatch.plans.queue import ScoreTables, get_queue_top_n, union_score_tables
from peerwatch.plans.review import Review
from peerwatch.sources.inputs import read_table
from peerwatch.sources.scratch import materialize

# Outliers above this quantile would push all other amounts into the first histogram bin.
TRIM_QUANTILE = 0.99
AMOUNT_BINS = 50
SCORE_BINS = 30
CHART_TOP_N_MERCHANTS = 15


def filter_approved_payments(transactions: DataFrame) -> DataFrame:
    return filter_not_null(transactions.where(is_approved()), "amount")


def trim_amounts(payments: DataFrame, quantile: float = TRIM_QUANTILE) -> DataFrame:
    """Drop payments above the exact amount quantile, and add that cutoff as `upper_bound`."""
    cutoff = column_quantile(payments, "amount", quantile).first()
    trimmed = payments.where(F.col("amount") <= F.lit(cutoff.floor_value))
    return trimmed.withColumn("upper_bound", as_double(F.lit(cutoff.quantile)))


def amount_distribution(transactions: DataFrame, bins: int = AMOUNT_BINS) -> DataFrame:
    """Compute a histogram of approved amounts up to `TRIM_QUANTILE`.

    Takes two scans: one for the quantile sketch and one for the counts per amount.
    """
    payments = filter_approved_payments(transactions)
    counts = materialize(payments.groupBy("amount").count(), "amounts")
    cutoff = (
        column_quantile(payments, "amount", TRIM_QUANTILE, counts).first().floor_value
    )
    return compute_histogram(
        counts.where(F.col("amount") <= F.lit(cutoff)), "amount", bins, weight="count"
    )


def turnover_by_date(transactions: DataFrame) -> DataFrame:
    payments = filter_not_null(transactions.where(is_approved()), "tx_timestamp")
    return payments.groupBy(tx_date()).agg(as_double(total("amount")).alias("amount"))


def score_distribution(scores: ScoreTables, bins: int = SCORE_BINS) -> DataFrame:
    counts = union_score_tables(scores).groupBy("object_type", "risk_score").count()
    return compute_histogram(
        materialize(counts, "scores"), "risk_score", bins, ["object_type"], "count"
    )


def top_merchants_with_labels(
    scores: DataFrame, length: int = CHART_TOP_N_MERCHANTS
) -> DataFrame:
    label = F.concat("merchant_id", F.lit("\n"), "category").alias("label")
    top_merchants = get_queue_top_n(scores, MERCHANT, length)
    return top_merchants.select("merchant_id", "rank", label, "risk_score")


def daily_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approved amount per date over the full history, including unknown parties."""
    return turnover_by_date(_read_transactions(spark, input_dir))


def amount_quantile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of all approved amounts."""
    quantile_df = column_quantile(
        filter_approved_payments(_read_transactions(spark, input_dir)),
        "amount",
        TRIM_QUANTILE,
    )
    return quantile_df.select("n", F.col("quantile").alias("amount_p99"))


def quantile_trim(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approved payments with amounts at or below the 99th percentile."""
    payments = trim_amounts(
        filter_approved_payments(_read_transactions(spark, input_dir))
    )
    return payments.select("tx_id", "merchant_id", "amount", "upper_bound")


def amount_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bin approved amounts up to the 99th percentile into 50 equal-width bins."""
    return amount_distribution(_read_transactions(spark, input_dir))


def score_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 30-bin score histogram per entity type, each over its observed range."""
    return score_distribution(Review.read(spark, input_dir).score_tables())


def top_merchants_labelled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 15 highest-risk merchants, with a two-line axis label of id and category."""
    return top_merchants_with_labels(
        Review.read(spark, input_dir).scores(MERCHANT, peer_ranks=False)
    )


def _read_transactions(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "card_transactions")
