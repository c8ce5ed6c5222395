"""Quarantine transactions that the metrics would drop, double-count or misinterpret."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.payments import APPROVED, DECLINED, tx_date
from peerwatch.plans.ledger import Ledger
from peerwatch.sources.outputs import save_parquet_tables
from peerwatch.sources.schemas import PAYMENT_FIELDS, validate_table_schema
from peerwatch.sources.scratch import materialize


def flag_transaction_problems(ledger: Ledger) -> DataFrame:
    """Deduplicate transactions, adding a `copies` count and `problems` (empty string if valid)."""
    transactions = validate_table_schema(
        ledger.transactions, "card_transactions", PAYMENT_FIELDS
    )
    users = validate_table_schema(
        ledger.parties.users, "card_users", ["signup_date"]
    ).select("user_id", F.struct("signup_date").alias("payer"))
    merchants = validate_table_schema(
        ledger.parties.merchants, "merchants", ["registration_date"]
    ).select("merchant_id", F.struct("registration_date").alias("payee"))
    joined = (
        transactions.groupBy(*transactions.columns)
        .agg(F.count("*").alias("copies"))
        .join(users, "user_id", "left")
        .join(merchants, "merchant_id", "left")
    )
    failure_conditions = {
        "repeated": F.col("copies") > 1,
        "missing_timestamp": F.isnull("tx_timestamp"),
        "missing_amount": F.isnull("amount"),
        "unknown_user": F.isnull("payer"),
        "unknown_merchant": F.isnull("payee"),
        "other_status": F.isnull("status") | ~F.col("status").isin(APPROVED, DECLINED),
        "before_signup": tx_date() < F.col("payer.signup_date"),
        "before_registration": tx_date() < F.col("payee.registration_date"),
    }
    problems = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in failure_conditions.items()]
    )
    return joined.select(*transactions.columns, "copies", problems.alias("problems"))


def transaction_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save deduplicated transactions as accepted or quarantined, and return the quarantined rows."""
    flagged = materialize(
        flag_transaction_problems(Ledger.read(spark, input_dir)), "checked"
    )
    is_valid = F.col("problems") == ""
    outputs = {
        "accepted_transactions": flagged.where(is_valid).drop("copies", "problems"),
        "quarantined_transactions": flagged.where(~is_valid),
    }
    saved = save_parquet_tables(spark, outputs, output_dir)
    return saved["quarantined_transactions"].select("tx_id", "copies", "problems")
