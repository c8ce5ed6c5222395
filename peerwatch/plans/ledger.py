"""Transactions, their user and merchant dimensions, and the trailing review window."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.relational import join_lookup
from peerwatch.sources.inputs import read_tables
from peerwatch.sources.schemas import validate_table_schema

# A window covers its end date and the preceding 90 days.
WINDOW_DAYS = 91

# The only columns that metrics and scores depend on.
SCORING_INPUT_COLUMNS = {
    "card_transactions": ("user_id", "merchant_id", "tx_timestamp", "amount", "status"),
    "card_users": ("user_id", "city", "segment", "risk_profile"),
    "merchants": ("merchant_id", "category", "city"),
}


def get_latest_tx_date(transactions: DataFrame) -> date | None:
    """Return the latest transaction date, regardless of status, user or merchant.

    For a table partitioned by `tx_date`, this uses partition values and reads no data columns.
    """
    if "tx_date" in transactions.columns:
        return transactions.agg(F.max("tx_date")).first()[0]
    return transactions.agg(F.max("tx_timestamp").cast("date")).first()[0]


def days_before(base_date: date | None, days: int) -> Column:
    """Return `base_date` minus `days` as a constant expression, or null if `base_date` is None."""
    return F.date_sub(F.lit(base_date).cast("date"), days)


def filter_to_window(
    transactions: DataFrame, end_date: date | None, dates: int = WINDOW_DAYS
) -> DataFrame:
    """Filter transactions to the `dates` calendar days ending on `end_date`, inclusive.

    Columns are compared directly with constants to allow predicate pushdown. Tables partitioned
    by `tx_date` also get partition pruning.
    """
    start = days_before(end_date, dates - 1)
    end_exclusive = days_before(end_date, -1)
    timestamp = F.col("tx_timestamp")
    in_window = (timestamp >= start.cast("timestamp_ntz")) & (
        timestamp < end_exclusive.cast("timestamp_ntz")
    )
    if "tx_date" in transactions.columns:
        in_window &= (F.col("tx_date") >= start) & (F.col("tx_date") < end_exclusive)
    return transactions.where(in_window)


@dataclass(frozen=True)
class Parties:
    """The user and merchant dimension tables. Either may be too large to broadcast."""

    users: DataFrame
    merchants: DataFrame

    def __post_init__(self) -> None:
        validate_table_schema(
            self.users, "card_users", SCORING_INPUT_COLUMNS["card_users"]
        )
        validate_table_schema(
            self.merchants, "merchants", SCORING_INPUT_COLUMNS["merchants"]
        )

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Parties":
        return cls(*read_tables(spark, input_dir, ["card_users", "merchants"]).values())

    def enrich(self, df: DataFrame) -> DataFrame:
        """Join user and merchant attributes, dropping rows with an unknown user or merchant."""
        with_user = join_lookup(
            df, self.users.withColumnRenamed("city", "user_city"), "user_id"
        )
        merchants = self.merchants.withColumnRenamed("city", "merchant_city")
        return join_lookup(with_user, merchants, "merchant_id")


@dataclass(frozen=True)
class Ledger:
    """A transaction table with its user and merchant dimensions."""

    transactions: DataFrame
    parties: Parties

    def __post_init__(self) -> None:
        validate_table_schema(
            self.transactions,
            "card_transactions",
            SCORING_INPUT_COLUMNS["card_transactions"],
        )

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "Ledger":
        """Build a ledger from `card_transactions`, `card_users` and `merchants` in `tables`."""
        return cls(
            tables["card_transactions"],
            Parties(tables["card_users"], tables["merchants"]),
        )

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Ledger":
        return cls.of(read_tables(spark, input_dir, list(SCORING_INPUT_COLUMNS)))

    @cached_property
    def latest_date(self) -> date | None:
        return get_latest_tx_date(self.transactions)

    def window(self, dates: int = WINDOW_DAYS) -> DataFrame:
        """Return the transactions in the window ending on the latest date."""
        return filter_to_window(self.transactions, self.latest_date, dates)

    def enriched(self) -> DataFrame:
        """Return the window's transactions inner-joined to the user and merchant dimensions."""
        return self.parties.enrich(self.window())

    def distinct_payments(self, *columns: str, dates: int = WINDOW_DAYS) -> DataFrame:
        """Like `enriched`, but select the join keys and `columns` and deduplicate before joining."""
        projected = self.window(dates).select("user_id", "merchant_id", *columns)
        return self.parties.enrich(projected.distinct())

    def is_recent(self, date_column: Column, dates: int) -> Column:
        """Check whether a date in the window falls within its last `dates` days."""
        return date_column > days_before(self.latest_date, dates)
