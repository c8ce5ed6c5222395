"""Point-in-time daily scores for watchlist entities, using only payments posted by each date.

Scoring every entity on every date would read each payment once for each of its 91 windows.
Instead, each payment becomes a validity interval, from the date it is both made and posted until
it leaves the window. Intervals are summed into entity totals, then into peer group totals. Only
watchlist entities and peer groups are exploded to one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.peers import member_contributions
from peerwatch.operators.relational import filter_not_null, join_lookup
from peerwatch.operators.spells import (
    INTERVAL_COLUMNS,
    sum_overlapping_intervals,
    explode_interval_dates,
)
from peerwatch.plans.entities import ENTITY_TYPES, EntityType
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger
from peerwatch.plans.profiles import (
    PAIR_KEY,
    PARTY_MEASURES,
    ProfileSource,
    to_activity,
    average_ticket,
    join_known_parties,
)
from peerwatch.plans.review import Review
from peerwatch.plans.windows import AS_OF_DATE
from peerwatch.sources.schemas import validate_table_schema
from peerwatch.sources.scratch import materialize


def compute_daily_scores(ledger: Ledger, watchlist: DataFrame) -> DataFrame:
    """Score each (`object_type`, `object_id`) in `watchlist` for every date on which it is active.

    Each window ends on its `as_of_date` and includes only payments posted by then. Peer groups
    include all active entities, whether or not they are on the watchlist.
    """
    replay = _Replay(ledger, watchlist)
    return Review(replay, replay.peer_totals).scored()


class _Replay(ProfileSource):
    def __init__(self, ledger: Ledger, watchlist: DataFrame):
        self.parties = ledger.parties
        self.scope = [AS_OF_DATE]
        self._watched = watchlist
        self._payments = materialize(_build_payment_intervals(ledger), "payment-spells")
        self._groups: dict[str, DataFrame] = {}

    def totals(self, id_column: str) -> DataFrame:
        payments = self._watched_payments(id_column)
        pair_intervals = sum_overlapping_intervals(payments, PAIR_KEY, ["tx_count"])
        counterparty_counts = pair_intervals.select(
            id_column, *INTERVAL_COLUMNS, F.lit(1).alias("counterparties")
        )
        partials = payments.unionByName(counterparty_counts, allowMissingColumns=True)
        totals = sum_overlapping_intervals(
            partials, [id_column], [*PARTY_MEASURES, "counterparties"]
        )
        return explode_interval_dates(totals, AS_OF_DATE)

    def days(self, id_column: str) -> DataFrame:
        payments = self._watched_payments(id_column)
        daily_totals = sum_overlapping_intervals(
            payments, [id_column, "tx_date"], ["tx_count", "approved_amount"]
        )
        # Repartition by entity first so computing daily peaks does not shuffle the exploded rows.
        return explode_interval_dates(daily_totals.repartition(id_column), AS_OF_DATE)

    def peer_totals(self, entity_type: EntityType, keys: Sequence[str]) -> DataFrame:
        """Return totals per peer group and date. Coarser groups are rolled up from finer ones."""
        contributions = member_contributions(entity_type.comparisons)
        if entity_type.name not in self._groups:
            members = self._members(entity_type).withColumns(contributions)
            group_totals = sum_overlapping_intervals(
                members, entity_type.peer_keys, list(contributions)
            )
            self._groups[entity_type.name] = materialize(
                group_totals, f"{entity_type.name}-peer-spells"
            )
        return explode_interval_dates(
            sum_overlapping_intervals(
                self._groups[entity_type.name], keys, list(contributions)
            ),
            AS_OF_DATE,
        )

    def _members(self, entity_type: EntityType) -> DataFrame:
        """Return every entity's comparison measures per interval, with its peer group keys."""
        id_column = entity_type.id_column
        sums = sum_overlapping_intervals(
            self._payments,
            [id_column],
            ["tx_count", "approved_count", "approved_amount"],
        )
        measures = {
            entity_type.amount_column: F.col("approved_amount"),
            "avg_ticket": average_ticket(),
        }
        dimension = (
            self.parties.users if id_column == "user_id" else self.parties.merchants
        )
        return sums.withColumns(measures).join(
            dimension.select(id_column, *entity_type.peer_keys), id_column
        )

    def _watched_payments(self, id_column: str) -> DataFrame:
        (object_type,) = (
            entity_type.name
            for entity_type in ENTITY_TYPES
            if entity_type.id_column == id_column
        )
        watchlist_for_type = self._watched.where(F.col("object_type") == object_type)
        ids = watchlist_for_type.select(F.col("object_id").alias(id_column))
        return join_lookup(self._payments, ids, id_column, "left_semi")


def _build_payment_intervals(ledger: Ledger) -> DataFrame:
    """Build validity intervals for payments between known users and merchants.

    Payments posted after their last window are dropped.
    """
    transactions = validate_table_schema(
        ledger.transactions, "card_transactions", ["posted_at"]
    )
    activity = to_activity(
        filter_not_null(transactions, "tx_timestamp", "posted_at"), keep=["posted_at"]
    )
    since = F.greatest("tx_date", F.col("posted_at").cast("date"))
    until = F.date_add("tx_date", WINDOW_DAYS)
    intervals = activity.where(since < until).withColumns(
        {"since": since, "until": until}
    )
    return join_known_parties(intervals.drop("posted_at"), ledger.parties)
