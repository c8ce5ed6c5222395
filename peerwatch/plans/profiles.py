"""Merchant and user activity profiles, aggregated over a window.

Profiles are built from *activity*: rows with user_id, merchant_id, tx_date and the additive
`MEASURES`. A transaction is an activity row with a count of 1, and a rollup is one with larger
counts, so batch, incremental and streaming jobs share these definitions.

Amounts stay decimal until output so that results do not depend on row order.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio, total
from peerwatch.functions.payments import (
    approved_amount,
    indicator,
    is_declined,
    is_night,
    is_out_of_home_city,
    tx_date,
)
from peerwatch.operators.relational import join_lookup
from peerwatch.plans.ledger import Parties
from peerwatch.plans.windows import AS_OF_DATE, Windows
from peerwatch.sources.scratch import materialize

MEASURES = (
    "tx_count",
    "night_count",
    "declined_count",
    "approved_count",
    "approved_amount",
)
PARTY_MEASURES = (*MEASURES, "away_count")
PAIR_KEY = ("merchant_id", "user_id")


def to_activity(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each transaction to an activity row, passing through the `keep` columns."""
    return transactions.select(
        *keep,
        "user_id",
        "merchant_id",
        tx_date(),
        F.lit(1).cast("long").alias("tx_count"),
        indicator(is_night()).alias("night_count"),
        indicator(is_declined()).alias("declined_count"),
        indicator(approved_amount().isNotNull()).alias("approved_count"),
        approved_amount().alias("approved_amount"),
    )


def aggregate_activity(
    activity: DataFrame,
    keys: Sequence[Column | str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Group by `keys` and sum the measures."""
    return activity.groupBy(*keys).agg(*[total(name).alias(name) for name in measures])


def join_known_parties(activity: DataFrame, parties: Parties) -> DataFrame:
    """Filter to known users and merchants and add `away_count` (payments outside the home city)."""
    away_count = F.when(is_out_of_home_city(), F.col("tx_count")).otherwise(0)
    return parties.enrich(activity).select(
        *activity.columns, away_count.alias("away_count")
    )


class ProfileSource(Protocol):
    """Source of the total and daily aggregates for profiles. `scope` lists extra grouping keys."""

    parties: Parties
    scope: list[str]

    def totals(self, id_column: str) -> DataFrame:
        """Return the summed measures and distinct `counterparties` count per entity."""

    def days(self, id_column: str) -> DataFrame:
        """Return `tx_count` and `approved_amount` per entity and date."""

    def share_work(self) -> None:
        """Precompute any intermediate results shared by merchant and user profiles."""


class WindowActivity(ProfileSource):
    """Profile source backed by the activity in one window, or in multiple `windows`.

    Everything except the daily peaks is derived from `pairs`: one row per known merchant-user
    pair with activity. Pre-aggregating by pair spreads hot keys across tasks, shrinks the joins
    and turns distinct counts into plain counts. With multiple windows, each pair holds only a
    bitmask of the windows it is active in, and the measures are summed per bitmask.
    """

    def __init__(
        self, activity: DataFrame, parties: Parties, windows: Windows | None = None
    ):
        self.parties = parties
        self.scope = [] if windows is None else [AS_OF_DATE]
        self._rows = activity
        self._windows = windows
        self._stored_pairs: DataFrame | None = None

    def pairs(self) -> DataFrame:
        if self._stored_pairs is not None:
            return self._stored_pairs
        if self._windows is None:
            return join_known_parties(
                aggregate_activity(self._rows, PAIR_KEY), self.parties
            )
        pair_windows = self._rows.groupBy(*PAIR_KEY).agg(
            F.bit_or(self._windows.of_date()).alias("windows")
        )
        return self.parties.enrich(pair_windows).select(*pair_windows.columns)

    def share_work(self) -> None:
        """Materialize the pairs once for reuse downstream."""
        if self._stored_pairs is None:
            self._stored_pairs = materialize(self.pairs(), "pairs")

    def totals(self, id_column: str) -> DataFrame:
        partials = self.pairs().withColumn("counterparties", F.lit(1))
        if self._windows is not None:
            counterparty_counts = aggregate_activity(
                partials, [id_column, "windows"], ["counterparties"]
            )
            matched_activity = join_known_parties(self._rows, self.parties)
            sums = aggregate_activity(
                matched_activity, [id_column, self._windows.of_date()], PARTY_MEASURES
            )
            partials = self._windows.spread(
                sums.unionByName(counterparty_counts, allowMissingColumns=True),
                id_column,
            )
        return aggregate_activity(
            partials, [*self.scope, id_column], [*PARTY_MEASURES, "counterparties"]
        )

    def days(self, id_column: str) -> DataFrame:
        """Return daily totals. Unknown entities remain until the later join with `totals`."""
        (counterparty_key,) = set(PAIR_KEY) - {id_column}
        counterparties = (
            self.parties.users
            if counterparty_key == "user_id"
            else self.parties.merchants
        )
        matched_activity = join_lookup(
            self._rows, counterparties, counterparty_key, "left_semi"
        )
        daily_totals = aggregate_activity(
            matched_activity, [id_column, "tx_date"], ["tx_count", "approved_amount"]
        )
        if self._windows is None:
            return daily_totals
        return self._windows.spread(
            daily_totals.select("*", self._windows.of_date()), id_column
        )


def merchant_profiles(activity: ProfileSource) -> DataFrame:
    """Build one unrounded profile per window and merchant with activity from known users."""
    enriched_totals = activity.totals("merchant_id").join(
        activity.parties.merchants, "merchant_id"
    )
    return enriched_totals.select(
        *activity.scope,
        "merchant_id",
        "category",
        "city",
        "tx_count",
        F.col("approved_amount").alias("turnover"),
        average_ticket(),
        F.col("counterparties").alias("unique_users"),
        *_share_columns(),
    )


def user_profiles(activity: ProfileSource) -> DataFrame:
    """Build one unrounded profile per window and user with activity at known merchants."""
    user_keys = [*activity.scope, "user_id"]
    peaks = (
        activity.days("user_id")
        .groupBy(*user_keys)
        .agg(
            F.count("*").alias("active_days"),
            F.max("tx_count").alias("max_daily_tx_count"),
            F.max("approved_amount").alias("max_daily_amount"),
        )
    )
    totals = activity.totals("user_id").join(peaks, user_keys)
    return totals.join(activity.parties.users, "user_id").select(
        *user_keys,
        "segment",
        "city",
        "risk_profile",
        "tx_count",
        F.col("counterparties").alias("distinct_merchants"),
        "active_days",
        F.col("approved_amount").alias("total_amount"),
        average_ticket(),
        *_share_columns(),
        "max_daily_tx_count",
        "max_daily_amount",
    )


def average_ticket() -> Column:
    """Return the mean approved amount of aggregated activity, or null if nothing was approved."""
    amount = F.col("approved_amount").cast("decimal(38,18)")
    return F.try_divide(amount, F.col("approved_count")).alias("avg_ticket")


def _share_columns() -> list[Column]:
    return [
        ratio("night_count", "tx_count").alias("night_tx_share"),
        ratio("away_count", "tx_count").alias("out_of_home_city_share"),
        ratio("declined_count", "tx_count").alias("declined_share"),
    ]
