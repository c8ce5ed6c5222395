"""Merchant and user entity types. Both use the same plan and differ only in this configuration."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.peers import Comparison, PeerLevel, PeerScheme
from peerwatch.operators.scorecard import Scorecard
from peerwatch.plans.profiles import ProfileSource, merchant_profiles, user_profiles
from peerwatch.plans.rules import MERCHANT_SCORECARD, USER_SCORECARD
from peerwatch.sources.schemas import Columns


@dataclass(frozen=True, eq=False)
class EntityType:
    """Profiling, peer comparison, scoring and output configuration for one entity type.

    The first comparison must be the amount comparison: it determines the peer ranks and breaks
    ties in the queue. Use `dataclasses.replace` to try another scorecard or peer scheme.
    """

    name: str
    id_column: str
    profiles: Callable[[ProfileSource], DataFrame]
    peers: PeerScheme
    comparisons: tuple[Comparison, ...]
    peer_ranks: Mapping[str, tuple[str, ...]]
    scorecard: Scorecard
    metric_columns: Columns
    metrics_output: str
    scores_output: str
    queue_output: str

    @property
    def amount_column(self) -> str:
        return self.comparisons[0].measure

    @property
    def ratio_column(self) -> str:
        return self.comparisons[0].peer_ratio

    @property
    def peer_keys(self) -> tuple[str, ...]:
        """The grouping keys of the most granular peer level."""
        return self.peers.levels[0].keys

    @property
    def score_columns(self) -> Columns:
        flag_columns = {rule.flag: "bigint" for rule in self.scorecard.rules}
        risk_columns = {
            "risk_score": "double",
            "risk_level": "string",
            "risk_reasons": "string",
        }
        return {**self.metric_columns, **flag_columns, **risk_columns}

    def identity(self) -> list[Column]:
        """Return the `object_type` and `object_id` key columns for tables that mix entity types."""
        return [
            F.lit(self.name).alias("object_type"),
            F.col(self.id_column).alias("object_id"),
        ]


_COUNT_AND_TICKET_COMPARISONS = (
    Comparison("tx_count", "peer_avg_tx_count", "tx_count_peer_ratio"),
    Comparison("avg_ticket", "peer_avg_ticket", "avg_ticket_peer_ratio"),
)

MERCHANT = EntityType(
    name="merchant",
    id_column="merchant_id",
    profiles=merchant_profiles,
    peers=PeerScheme(
        levels=(
            PeerLevel("category_city_excluding_self", ("category", "city")),
            PeerLevel("category_excluding_self", ("category",)),
        ),
        min_members=4,
        exclude_self=True,
    ),
    comparisons=(
        Comparison("turnover", "peer_avg_turnover", "turnover_peer_ratio"),
        *_COUNT_AND_TICKET_COMPARISONS,
    ),
    peer_ranks={
        "turnover_rank_in_category": ("category",),
        "turnover_rank_in_category_city": ("category", "city"),
    },
    scorecard=MERCHANT_SCORECARD,
    metric_columns={
        "merchant_id": "string",
        "category": "string",
        "city": "string",
        "peer_group_level": "string",
        "peer_group_size": "bigint",
        "tx_count": "bigint",
        "turnover": "double",
        "avg_ticket": "double",
        "unique_users": "bigint",
        "night_tx_share": "double",
        "out_of_home_city_share": "double",
        "declined_share": "double",
        "peer_avg_turnover": "double",
        "peer_avg_tx_count": "double",
        "peer_avg_ticket": "double",
        "turnover_peer_ratio": "double",
        "tx_count_peer_ratio": "double",
        "avg_ticket_peer_ratio": "double",
        "turnover_rank_in_category_city": "bigint",
        "turnover_rank_in_category": "bigint",
    },
    metrics_output="merchant_risk_metrics",
    scores_output="merchant_risk_scores",
    queue_output="top_risky_merchants",
)

USER = EntityType(
    name="user",
    id_column="user_id",
    profiles=user_profiles,
    peers=PeerScheme(levels=(PeerLevel("segment_city", ("segment", "city")),)),
    comparisons=(
        Comparison("total_amount", "peer_avg_total_amount", "total_amount_peer_ratio"),
        *_COUNT_AND_TICKET_COMPARISONS,
    ),
    peer_ranks={"amount_rank_in_peer_group": ("segment", "city")},
    scorecard=USER_SCORECARD,
    metric_columns={
        "user_id": "string",
        "segment": "string",
        "city": "string",
        "risk_profile": "string",
        "tx_count": "bigint",
        "distinct_merchants": "bigint",
        "active_days": "bigint",
        "total_amount": "double",
        "avg_ticket": "double",
        "night_tx_share": "double",
        "out_of_home_city_share": "double",
        "declined_share": "double",
        "max_daily_tx_count": "bigint",
        "max_daily_amount": "double",
        "peer_avg_total_amount": "double",
        "peer_avg_tx_count": "double",
        "peer_avg_ticket": "double",
        "total_amount_peer_ratio": "double",
        "tx_count_peer_ratio": "double",
        "avg_ticket_peer_ratio": "double",
        "amount_rank_in_peer_group": "bigint",
    },
    metrics_output="user_behavior_metrics",
    scores_output="user_risk_scores",
    queue_output="top_risky_users",
)

ENTITY_TYPES = (MERCHANT, USER)
ENTITY_KEY = ["object_type", "object_id"]
