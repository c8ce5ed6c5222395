"""The review pipeline for a window: profiles, peer metrics, scores and the queue."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import round_half_away
from peerwatch.operators.peers import compare_with_peers
from peerwatch.plans.entities import ENTITY_TYPES, EntityType
from peerwatch.plans.ledger import WINDOW_DAYS, Ledger, filter_to_window
from peerwatch.plans.profiles import ProfileSource, WindowActivity, to_activity
from peerwatch.plans.queue import ScoreTables, union_score_tables, rank_all_entities
from peerwatch.plans.windows import Windows
from peerwatch.session import run_concurrently
from peerwatch.sources.scratch import materialize

PeerTotals = Callable[[EntityType, Sequence[str]], DataFrame]


class Review:
    """Builds the review tables from the activity in a window.

    Activity is aggregated once per entity type into a materialized profile table. Downstream
    steps work on one row per entity. With multiple windows, each has its own peer groups and
    queue, and every table starts with the column `as_of_date`.

    If the activity covers only some entities, `peer_totals` supplies the full peer group totals.
    """

    def __init__(self, activity: ProfileSource, peer_totals: PeerTotals | None = None):
        self.activity = activity
        self._peer_totals = peer_totals
        self._scope = activity.scope
        self._profiles: dict[str, DataFrame] = {}

    @classmethod
    def of(
        cls, ledger: Ledger, as_of: date | None = None, dates: int = WINDOW_DAYS
    ) -> "Review":
        """Create a review of the window ending on `as_of` (default: the ledger's latest date)."""
        transactions = filter_to_window(
            ledger.transactions, as_of or ledger.latest_date, dates
        )
        return cls(WindowActivity(to_activity(transactions), ledger.parties))

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Review":
        """Create a review of the latest window from the tables in `input_dir`."""
        return cls.of(Ledger.read(spark, input_dir))

    @classmethod
    def as_of_each(cls, ledger: Ledger, as_of_dates: Collection[date]) -> "Review":
        """Create a review with one window per as-of date, sharing scans across windows."""
        windows = Windows(tuple(sorted(set(as_of_dates))))
        activity = to_activity(windows.select(ledger.transactions))
        return cls(WindowActivity(activity, ledger.parties, windows))

    def profiles(self, entity_type: EntityType) -> DataFrame:
        """Return one unrounded profile per active entity."""
        if entity_type.name not in self._profiles:
            profiles = entity_type.profiles(self.activity)
            self._profiles[entity_type.name] = materialize(
                profiles, f"{entity_type.name}-profiles"
            )
        return self._profiles[entity_type.name]

    def metrics(self, entity_type: EntityType, peer_ranks: bool = True) -> DataFrame:
        """Return the profiles with peer comparison metrics, rounded for output.

        Scores do not depend on peer ranks; pass `peer_ranks=False` to skip the sorts they require.
        """
        ranks = entity_type.peer_ranks if peer_ranks else None
        get_peer_totals = self._peer_totals and partial(self._peer_totals, entity_type)
        metrics = compare_with_peers(
            self.profiles(entity_type),
            entity_type.peers,
            entity_type.comparisons,
            self._scope,
            ranks,
            get_peer_totals,
        )
        output_columns = [
            _round_for_output(name, data_type)
            for name, data_type in entity_type.metric_columns.items()
            if peer_ranks or name not in entity_type.peer_ranks
        ]
        return metrics.select(*self._scope, *output_columns)

    def scores(self, entity_type: EntityType, peer_ranks: bool = True) -> DataFrame:
        """Return the rounded metrics with flags, risk score, level and reasons."""
        return entity_type.scorecard.apply(self.metrics(entity_type, peer_ranks))

    def score_tables(
        self,
        entity_types: Sequence[EntityType] = ENTITY_TYPES,
        peer_ranks: bool = False,
    ) -> ScoreTables:
        """Return a score table per entity type, computing the profiles concurrently."""
        self.activity.share_work()
        spark = self.activity.parties.users.sparkSession
        tables = run_concurrently(
            spark,
            lambda entity_type: self.scores(entity_type, peer_ranks),
            entity_types,
        )
        return dict(zip(entity_types, tables, strict=True))

    def scored(self) -> DataFrame:
        """Return merchants and users in one table, with risk score, level and reasons."""
        return union_score_tables(self.score_tables(), self._scope)

    def queue(self) -> DataFrame:
        """Return the `scored` table with each entity's `rank` within its type."""
        return rank_all_entities(self.score_tables(), self._scope)


@cache
def _round_for_output(name: str, kind: str) -> Column:
    """Round shares and ratios to four decimal places, and other double columns to two."""
    if kind != "double":
        return F.col(name)
    return round_half_away(name, 4 if name.endswith(("_share", "_ratio")) else 2).alias(
        name
    )
