"""Match refunds to their original purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.payments import is_approved
from peerwatch.operators.ordered import GroupOrder, running_sum
from peerwatch.operators.relational import join_null_safe, filter_not_null
from peerwatch.operators.trailing import join_as_of
from peerwatch.sources.inputs import read_table
from peerwatch.sources.scratch import materialize

_USER_MERCHANT_KEYS = ["user_id", "merchant_id"]
_EXACT_MATCH_BIT = -1


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Return one row per approved refund, with its matched purchase and the remaining balance.

    A candidate purchase has the same user and merchant, and is no later and no smaller than the
    refund. An exact amount match is preferred, then the latest purchase, then the smallest id.
    Duplicate rows are counted once.
    """
    valid = filter_not_null(
        transactions.where(is_approved()),
        *_USER_MERCHANT_KEYS,
        "tx_timestamp",
        "amount"
    )
    payments = valid.select(*_USER_MERCHANT_KEYS, "tx_id", "tx_timestamp", "amount")
    raw_refunds = payments.where(F.col("amount") < 0).withColumn(
        "amount", -F.col("amount")
    )
    refunds = materialize(raw_refunds.distinct(), "refunds")
    all_purchases = payments.where(F.col("amount") > 0)
    purchases = join_null_safe(
        all_purchases,
        refunds.select(*_USER_MERCHANT_KEYS).distinct(),
        _USER_MERCHANT_KEYS,
        "left_semi",
    )
    matches = materialize(
        _find_best_purchases(refunds, materialize(purchases, "purchases")), "matches"
    )

    order = GroupOrder.fit(matches, ["purchase_tx_id"], ["tx_timestamp", "tx_id"])
    balance = (F.col("purchase_amount") - F.col("refunded")).cast("decimal(28,2)")
    with_balance = order.with_columns(matches, refunded=running_sum("amount")).select(
        "tx_id",
        "purchase_tx_id",
        "purchase_amount",
        "days_after",
        balance.alias("remaining_amount"),
    )
    remaining = F.col("remaining_amount")
    outcome = (
        F.when(remaining > 0, "partial")
        .when(remaining == 0, "full")
        .when(remaining < 0, "over_refunded")
        .otherwise("unmatched")
    )
    refund_details = refunds.select(
        "tx_id", *_USER_MERCHANT_KEYS, F.col("amount").alias("refund_amount")
    )
    return refund_details.join(with_balance, "tx_id", "left").withColumn(
        "outcome", outcome
    )


def _find_best_purchases(refunds: DataFrame, purchases: DataFrame) -> DataFrame:
    """Find the best purchase for each refund without joining every refund-purchase pair.

    In cents, a larger amount shares a binary prefix with the refund, followed by a bit where it
    has a 1 and the refund has a 0. Each purchase is assigned to one bucket (the `shelf` column)
    per set bit, plus one for its exact amount. An as-of join then gives each refund the latest
    purchase from every bucket that could contain a candidate.
    """
    cents = (F.col("amount") * 100).cast("long")
    max_amounts = purchases.groupBy(*_USER_MERCHANT_KEYS).agg(
        F.max(cents).alias("highest")
    )
    refund_buckets = _explode_amount_buckets(
        join_null_safe(refunds, max_amounts, _USER_MERCHANT_KEYS),
        cents,
        F.col("highest"),
        own_bit=0,
    )
    purchase_buckets = (
        _explode_amount_buckets(purchases, cents, cents, own_bit=1)
        .groupBy("shelf", F.col("tx_timestamp").alias("since"))
        .agg(F.min(F.struct("tx_id", "amount", "tx_timestamp")).alias("purchase"))
    )
    purchase_age = F.col("tx_timestamp") - F.col("purchase.tx_timestamp")
    sort_key = F.struct(
        F.col("shelf.bit") != _EXACT_MATCH_BIT, purchase_age, "purchase"
    )
    dates = [
        F.col(time_col).cast("date")
        for time_col in ("tx_timestamp", "purchase.tx_timestamp")
    ]
    return (
        join_as_of(refund_buckets, purchase_buckets, "shelf", "tx_timestamp", "since")
        .groupBy("tx_id", "tx_timestamp", "amount")
        .agg(F.min(sort_key)["purchase"].alias("purchase"))
        .withColumns(
            {
                "purchase_tx_id": F.col("purchase.tx_id"),
                "purchase_amount": F.col("purchase.amount"),
                "days_after": F.datediff(*dates).cast("long"),
            }
        )
        .drop("purchase")
    )


def _explode_amount_buckets(
    df: DataFrame, cents: Column, max_cents: Column, own_bit: int
) -> DataFrame:
    """Explode each row into an exact-amount bucket and one bucket per bit equal to `own_bit`.

    Only bits within the bit length of `max_cents` are considered.
    """
    bit = F.col("bit")
    bit_positions = F.explode(
        F.sequence(F.lit(_EXACT_MATCH_BIT), F.length(F.bin(max_cents)) - 1)
    )
    higher_bits = F.call_function("shiftright", cents, bit + 1).alias("higher_bits")
    is_in_bucket = F.when(bit == _EXACT_MATCH_BIT, True).otherwise(
        F.bit_get(cents, bit) == own_bit
    )
    bucket_key = F.struct(*_USER_MERCHANT_KEYS, bit, higher_bits).alias("shelf")
    return (
        df.withColumn("bit", bit_positions)
        .where(is_in_bucket)
        .select(bucket_key, *df.drop(*_USER_MERCHANT_KEYS).columns)
    )


def refund_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each refund to its purchase, flagging unmatched refunds and over-refunds."""
    return match_refunds(read_table(spark, input_dir, "card_transactions"))
