"""Detect communities of users and merchants that mostly transact with each other.

The search maximises bipartite modularity (Barber, "Modularity and community detection in bipartite
networks", 2007) at a fixed resolution. Each user has one unit of edge weight (the `custom` column),
split across merchants by payment count. A community contributes its internal weight minus its
expected weight: its user count times its merchants' total weight, divided by a resolution scale of
a few dozen users. An isolated group below that size stays intact, while a city splits into loosely
connected parts regardless of the graph's size. A hub merchant cannot merge all of its users into
one community.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import exact_sum, ratio, total
from peerwatch.network.trade import build_scored_edges
from peerwatch.operators.grouping import held_by, estimate_num_partitions
from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.relational import (
    join_null_safe,
    filter_not_null,
    with_group_aggregates,
)
from peerwatch.plans.entities import ENTITY_KEY, MERCHANT, USER, EntityType
from peerwatch.plans.ledger import Ledger
from peerwatch.sources.scratch import IterationCheckpoint, materialize

HORIZON_USERS = 60
# A community is dense if more than this share of its members' payments is internal.
DENSE_COMMUNITY_MIN_SHARE = 0.5

# Edge weights are fixed-point integers, so sums do not depend on row order.
_FIXED_POINT_SCALE = 1 << 16


class CommunitySearch:
    """Reassigns users and merchants and merges communities until modularity stops improving.

    With the merchant assignments fixed, each user's best assignment is independent, and vice versa.
    Merges apply to disjoint pairs. No step decreases the objective, so the search terminates.
    """

    def __init__(self, links: DataFrame, resolution_scale: int = HORIZON_USERS):
        with_totals = with_group_aggregates(
            links, ["user_id"], all_payments=F.sum("payments")
        )
        weight = F.ceil(F.col("payments") * _FIXED_POINT_SCALE / F.col("all_payments"))
        weighted = with_totals.withColumns(
            {"custom": weight, "user_volume": F.lit(_FIXED_POINT_SCALE).cast("long")}
        )
        with_volumes = with_group_aggregates(
            weighted, ["merchant_id"], merchant_volume=F.sum("custom")
        )
        self._links = materialize(with_volumes, "links")
        self._tasks = estimate_num_partitions(self._links, self._links.count())
        self._horizon = min(
            resolution_scale * _FIXED_POINT_SCALE,
            self._links.agg(total("custom")).first()[0] or 1,
        )
        self.objectives: list[int] = []

    def members(self) -> DataFrame:
        """Return each member's `community_id`, total `payments` and internal payments (`inside`)."""
        users, merchants = self._search()
        endpoints = [
            F.struct(
                *entity.identity(),
                F.col(f"{entity.name}_score").alias("risk_score"),
                F.col(f"{entity.name}_home").alias("community_id"),
            )
            for entity in (MERCHANT, USER)
        ]
        internal_payments = F.when(
            F.col("user_home") == F.col("merchant_home"), F.col("payments")
        )
        exploded = self._housed(users, merchants).select(
            F.inline(F.array(*endpoints)), "payments", internal_payments.alias("inside")
        )
        return (
            filter_not_null(exploded, "community_id")
            .groupBy(*ENTITY_KEY, "risk_score", "community_id")
            .agg(F.sum("payments").alias("payments"), total("inside").alias("inside"))
        )

    def _search(self) -> tuple[DataFrame, DataFrame]:
        """Return the user and merchant community assignments. Edges are partitioned once per side.

        A hub merchant whose volume exceeds the resolution scale lowers the modularity of any
        community. It is never assigned and never attracts a user, so its edges are safe to exclude.
        """
        edges = self._links.where(F.col("merchant_volume") <= self._horizon)
        initial_cols = {
            "volume": F.col("merchant_volume"),
            "community_id": F.col("merchant_id"),
        }
        singletons = (
            edges.withColumns(initial_cols)
            .select("merchant_id", *initial_cols)
            .distinct()
        )
        to_users, to_merchants = (
            edges.select(
                "user_id", "merchant_id", "custom", F.col(volume_col).alias("volume")
            )
            for volume_col in ("user_volume", "merchant_volume")
        )
        with (
            held_by(to_users, self._tasks, "merchant_id") as to_users,
            held_by(to_merchants, self._tasks, "user_id") as to_merchants,
        ):
            merchants = IterationCheckpoint(singletons, "merchants")
            users = IterationCheckpoint(
                self._user_homes(to_users, merchants.rows), "users"
            )
            candidates = IterationCheckpoint(
                self._options(to_merchants, MERCHANT, USER, users.rows), "options"
            )
            merchants.advance(self._best_homes(MERCHANT, candidates.rows))
            community_edges = IterationCheckpoint(
                self._ties(users.rows, merchants.rows, candidates.rows), "ties"
            )
            while self._has_risen(community_edges.rows):
                users.advance(
                    self._user_homes(
                        to_users,
                        _merge_communities(merchants.rows, community_edges.rows),
                    )
                )
                candidates.advance(
                    self._options(to_merchants, MERCHANT, USER, users.rows)
                )
                merchants.advance(self._best_homes(MERCHANT, candidates.rows))
                community_edges.advance(
                    self._ties(users.rows, merchants.rows, candidates.rows)
                )
        return users.rows, merchants.rows

    def _has_risen(self, community_edges: DataFrame) -> bool:
        internal_edges = community_edges.where(F.col("one") == F.col("other"))
        self.objectives.append(internal_edges.agg(total("surplus")).first()[0])
        return len(self.objectives) < 2 or self.objectives[-1] > self.objectives[-2]

    def _expected(self, volume_col: str, other_volume_col: str) -> Column:
        return F.round(
            F.col(volume_col) / self._horizon * F.col(other_volume_col)
        ).cast("long")

    def _options(
        self,
        links: DataFrame,
        entity: EntityType,
        neighbour_entity: EntityType,
        neighbours: DataFrame,
    ) -> DataFrame:
        """Sum the edge weight (`custom`) from each `entity` vertex to each neighbouring community.

        `home` is the community with the largest modularity gain, or null if no gain is positive.
        """
        with_volumes = with_group_aggregates(
            neighbours, ["community_id"], opposite=F.sum("volume")
        ).drop("volume")
        candidates = (
            links.join(with_volumes, neighbour_entity.id_column)
            .repartition(self._tasks, entity.id_column)
            .groupBy(entity.id_column, "volume", "community_id", "opposite")
            .agg(F.sum("custom").alias("custom"))
        )
        gain = F.col("custom") - self._expected("volume", "opposite")
        gain_window = Window.partitionBy(entity.id_column).orderBy(
            F.desc("surplus"), F.desc("community_id")
        )
        eligible_community = F.when(F.col("surplus") > 0, F.col("community_id"))
        best_community = F.first(eligible_community).over(
            gain_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return candidates.withColumn("surplus", gain).select(
            entity.id_column,
            "volume",
            "community_id",
            "custom",
            best_community.alias("home"),
        )

    def _best_homes(self, entity: EntityType, candidates: DataFrame) -> DataFrame:
        assignments = candidates.where(F.col("community_id") == F.col("home"))
        return assignments.select(entity.id_column, "volume", "community_id")

    def _user_homes(self, links: DataFrame, merchants: DataFrame) -> DataFrame:
        return self._best_homes(USER, self._options(links, USER, MERCHANT, merchants))

    def _housed(self, users: DataFrame, merchants: DataFrame) -> DataFrame:
        """Join the community assignments onto the edges as `user_home` and `merchant_home`."""
        edges = self._links
        for entity, vertices in ((USER, users), (MERCHANT, merchants)):
            assignments = vertices.drop("volume").withColumnRenamed(
                "community_id", f"{entity.name}_home"
            )
            edges = join_null_safe(edges, assignments, [entity.id_column], "left")
        return edges

    def _ties(
        self, users: DataFrame, merchants: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Build the community-level edges between `one` and `other`.

        `surplus` is the community's modularity contribution on self-loops, and the gain from
        merging otherwise. Only merges with a positive gain are returned. The merchant `candidates`
        already contain the edge weights between communities.
        """
        member_volumes = users.select(
            "community_id", F.col("volume").alias("users")
        ).unionByName(
            merchants.select("community_id", F.col("volume").alias("merchants")), True
        )
        volumes = member_volumes.groupBy("community_id").agg(
            total("users"), total("merchants")
        )
        endpoint_cols = ["community_id", "home"]
        edges = (
            filter_not_null(candidates, "home")
            .select(
                F.least(*endpoint_cols).alias("one"),
                F.greatest(*endpoint_cols).alias("other"),
                "custom",
            )
            .repartition(self._tasks, "one")
            .groupBy("one", "other")
            .agg(F.sum("custom").alias("custom"))
        )
        for endpoint in ("one", "other"):
            edges = edges.join(
                volumes.toDF(endpoint, f"{endpoint}_users", f"{endpoint}_merchants"),
                endpoint,
            )
        is_pair = F.col("one") != F.col("other")
        reverse_expected = F.when(
            is_pair, self._expected("other_users", "one_merchants")
        )
        expected = self._expected("one_users", "other_merchants") + F.zeroifnull(
            reverse_expected
        )
        edges = edges.select(
            "one", "other", (F.col("custom") - expected).alias("surplus")
        )
        return edges.where(~is_pair | (F.col("surplus") > 0))


def _merge_communities(merchants: DataFrame, community_edges: DataFrame) -> DataFrame:
    """Merge pairs of communities that are each other's best match by modularity gain."""
    candidates = community_edges.where(
        (F.col("one") != F.col("other")) & (F.col("surplus") > 0)
    )
    exploded = candidates.select(F.explode(F.array("one", "other")).alias("end"), "*")
    best_matches = exploded.groupBy("end").agg(
        F.max(F.struct("surplus", "one", "other")).alias("tie")
    )
    mutual_matches = (
        best_matches.groupBy("tie.other", "tie.one").count().where(F.col("count") == 2)
    )
    id_mapping = mutual_matches.drop("count").toDF("community_id", "into")
    joined = join_null_safe(merchants, id_mapping, ["community_id"], "left")
    return joined.withColumn("community_id", F.coalesce("into", "community_id")).drop(
        "into"
    )


def rank_dense_communities(
    members: DataFrame, min_share: float = DENSE_COMMUNITY_MIN_SHARE
) -> DataFrame:
    """Return members of dense communities with at least two users, ranked by mean risk score."""
    members = materialize(members, "members")
    is_merchant = F.col("object_type") == MERCHANT.name
    communities = members.groupBy("community_id").agg(
        F.count_if(~is_merchant).alias("community_users"),
        F.count_if(is_merchant).alias("community_merchants"),
        F.sum(F.when(is_merchant, F.col("inside"))).alias("internal_tx_count"),
        ratio(F.sum("inside"), F.sum("payments")).alias("internal_share"),
        ratio(exact_sum("risk_score"), F.count("*")).alias("mean_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    is_dense = (F.col("internal_share") > min_share) & (F.col("community_users") > 1)
    dense_communities = communities.where(is_dense)
    order = GroupOrder.fit(
        dense_communities, [], [-F.col("mean_risk_score"), "community_id"]
    )
    ranked = order.with_columns(dense_communities, community_rank=rank())
    member_scores = members.select(*ENTITY_KEY, "risk_score", "community_id")
    return join_null_safe(member_scores, ranked, ["community_id"])


def user_merchant_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect dense user-merchant communities and return their members, ranked by community risk."""
    edges = build_scored_edges(Ledger.read(spark, input_dir))
    return rank_dense_communities(CommunitySearch(edges).members())
