"""Join risk scores to payments for case evidence and user exposure to high-risk merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio, total
from peerwatch.operators.relational import (
    join_null_safe,
    filter_not_null,
    top_n_per_group,
)
from peerwatch.operators.scorecard import HIGH, needs_review
from peerwatch.plans.entities import ENTITY_KEY, MERCHANT, USER
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import materialize

EVIDENCE_PAYMENTS = 5


def get_largest_payments(
    ledger: Ledger, scores: DataFrame, top_n: int = EVIDENCE_PAYMENTS
) -> DataFrame:
    """Return the largest payments of each entity that needs review, with counterparty scores."""
    entity_scores = materialize(
        scores.select(*ENTITY_KEY, "risk_score", "risk_level"), "scores"
    )
    party_structs = [
        F.struct(
            *entity.identity(),
            F.lit(counterparty.name).alias("counterparty_type"),
            F.col(counterparty.id_column).alias("counterparty_id"),
        )
        for entity, counterparty in [(MERCHANT, USER), (USER, MERCHANT)]
    ]
    detail_cols = ["tx_id", "tx_timestamp", "amount", "status"]
    valid_payments = filter_not_null(ledger.distinct_payments(*detail_cols), "amount")
    payments = valid_payments.select(*detail_cols, F.inline(F.array(*party_structs)))
    cases = entity_scores.where(needs_review()).select(*ENTITY_KEY)
    case_payments = join_null_safe(payments, cases, ENTITY_KEY, "left_semi")
    order = [F.desc("amount"), F.desc("tx_timestamp"), "tx_id"]
    evidence = top_n_per_group(case_payments, ENTITY_KEY, order, top_n, "evidence_no")

    counterparty_keys = ["counterparty_type", "counterparty_id"]
    counterparty_scores = entity_scores.drop("risk_level").toDF(
        *counterparty_keys, "counterparty_score"
    )
    return evidence.join(counterparty_scores, counterparty_keys).select(
        *ENTITY_KEY,
        "evidence_no",
        *detail_cols,
        "counterparty_id",
        "counterparty_score",
    )


def compute_user_exposure(review: Review) -> DataFrame:
    """Compute each user's exposure to high-risk merchants over the analysis window."""
    scores = review.score_tables()
    pairs = review.activity.pairs()
    merchants = scores[MERCHANT].select("merchant_id", "risk_score", "risk_level")
    users = scores[USER].select("user_id", F.col("risk_score").alias("user_score"))

    is_high_risk = F.col("risk_level") == HIGH
    exposed_tx = total(F.when(is_high_risk, F.col("tx_count")))
    weighted_score_sum = F.sum(
        F.col("risk_score").cast("decimal(4,1)") * F.col("tx_count")
    )
    exposure = (
        pairs.join(merchants, "merchant_id")
        .groupBy("user_id")
        .agg(
            exposed_tx.alias("exposed_tx"),
            F.count_if(is_high_risk).alias("exposed_merchants"),
            as_double(total(F.when(is_high_risk, F.col("approved_amount")))).alias(
                "exposed_amount"
            ),
            ratio(exposed_tx, F.sum("tx_count")).alias("exposed_share"),
            ratio(weighted_score_sum, F.sum("tx_count")).alias("mean_merchant_score"),
        )
    )
    return users.join(exposure, "user_id")


def case_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five largest payments of each medium- or high-risk entity as case evidence."""
    ledger = Ledger.read(spark, input_dir)
    return get_largest_payments(ledger, Review.of(ledger).scored())


def risky_merchant_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each user's payments to high-risk merchants, alongside the user's own score."""
    return compute_user_exposure(Review.read(spark, input_dir))
