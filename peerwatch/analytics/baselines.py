"""Alternative merchant baselines: a multi-level peer hierarchy and outlier-trimmed peer groups."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_double, ratio, ratio_or_zero
from peerwatch.operators.peers import PeerLevel
from peerwatch.operators.quantiles import order_statistics
from peerwatch.operators.relational import (
    join_null_safe,
    latest_per_key,
    union_all,
    with_group_aggregates,
)
from peerwatch.plans.entities import MERCHANT
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import materialize

HIERARCHY = (
    PeerLevel("category_city_size", ("category", "city", "merchant_size")),
    PeerLevel("category_city", ("category", "city")),
    PeerLevel("category", ("category",)),
    PeerLevel("all", ()),
)
MIN_MEMBERS = MERCHANT.peers.min_members
# A merchant is an outlier if its turnover is at least this multiple of the leave-one-out mean.
OUTLIER_MULTIPLE = 3


def compute_hierarchy_ratios(
    merchants: DataFrame, levels: Sequence[PeerLevel] = HIERARCHY
) -> DataFrame:
    """Compare each merchant's turnover with its peer group's leave-one-out mean and median.

    Uses the most granular group that meets the minimum size. Excluding one member shifts each
    middle value by at most one position, so four order statistics per group are enough to derive
    every member's leave-one-out median.
    """
    level_structs = [
        F.struct(
            F.lit(-index).alias("fineness"),
            F.lit(level.name).alias("level"),
            F.array(*level.keys).cast("array<string>").alias("values"),
        )
        for index, level in enumerate(levels)
    ]
    group_keys = ["fineness", "level", "values"]
    members = merchants.select(
        "merchant_id", "turnover", F.inline(F.array(*level_structs))
    )
    median_positions = {
        "lower": lambda size: F.floor(size / 2),
        "after_lower": lambda size: F.floor(size / 2) + 1,
        "upper": lambda size: F.ceil(size / 2),
        "after_upper": lambda size: F.ceil(size / 2) + 1,
    }
    group_totals = members.groupBy(*group_keys).agg(
        F.sum("turnover").alias("group_turnover")
    )
    group_stats = order_statistics(
        members, group_keys, "turnover", median_positions
    ).join(group_totals, group_keys)
    eligible_groups = group_stats.where(
        (F.col("n") >= MIN_MEMBERS) | (F.col("level") == levels[-1].name)
    )
    assignments = latest_per_key(
        join_null_safe(members, eligible_groups, group_keys),
        ["merchant_id"],
        ["fineness"],
    )

    turnover = F.col("turnover")
    peer_count = F.col("n") - 1

    def leave_one_out(stat_col: str) -> Column:
        return F.when(turnover > F.col(stat_col), F.col(stat_col)).otherwise(
            F.col(f"after_{stat_col}")
        )

    mean = ratio(F.col("group_turnover") - turnover, peer_count)
    median = F.when(
        peer_count > 0, as_double(leave_one_out("lower") + leave_one_out("upper")) / 2
    )
    return assignments.select(
        "merchant_id",
        as_double(turnover).alias("turnover"),
        F.col("level").alias("peer_group_level"),
        peer_count.alias("peer_group_size"),
        mean.alias("peer_avg_turnover"),
        median.alias("peer_median_turnover"),
        ratio_or_zero(turnover, mean).alias("mean_ratio"),
        ratio_or_zero(turnover, median).alias("median_ratio"),
    )


def trim_outliers(
    merchants: DataFrame, keys: Sequence[str] = MERCHANT.peer_keys
) -> DataFrame:
    """Iteratively remove each group's outliers, then compare every merchant with the inliers.

    A group with no outliers has converged, so each iteration reads only the groups that changed.
    """
    members = merchants.select("merchant_id", *keys, "turnover")
    turnover = F.col("turnover")
    size = F.col("size")
    group_sum = F.col("group_sum")
    is_outlier = (
        (size >= MIN_MEMBERS)
        & (group_sum > turnover)
        & (turnover * (size - 1) >= OUTLIER_MULTIPLE * (group_sum - turnover))
    )
    remaining, removals = members, []
    for iteration in itertools.count(1):
        with_totals = with_group_aggregates(
            remaining, keys, size=F.count("*"), group_sum=F.sum(turnover)
        )
        flagged = materialize(
            with_totals.select(*members.columns, is_outlier.alias("out")), "trimming"
        )
        outliers = flagged.where(F.col("out"))
        removal_round = F.lit(iteration).cast("long").alias("removed_in_round")
        removals.append(outliers.select("merchant_id", removal_round))
        if outliers.isEmpty():
            break
        changed_groups = outliers.select(*keys).distinct()
        remaining = join_null_safe(
            flagged.where(~F.col("out")).drop("out"), changed_groups, keys, "left_semi"
        )

    is_inlier = F.isnull("removed_in_round")
    inlier_turnover = F.when(is_inlier, turnover).otherwise(0)
    with_removal_round = members.join(union_all(removals), "merchant_id", "left")
    with_totals = with_group_aggregates(
        with_removal_round,
        keys,
        size=F.count_if(is_inlier),
        group_sum=F.sum(inlier_turnover),
    )
    baseline = ratio(group_sum - inlier_turnover, size - is_inlier.cast("int"))
    return with_totals.select(
        "merchant_id",
        as_double(turnover).alias("turnover"),
        "removed_in_round",
        baseline.alias("baseline_turnover"),
        ratio_or_zero(turnover, baseline).alias("baseline_ratio"),
    )


def multi_level_peer_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each merchant with the mean and median of its most granular eligible peer group."""
    ledger = Ledger.read(spark, input_dir)
    sizes = ledger.parties.merchants.select("merchant_id", "merchant_size")
    return compute_hierarchy_ratios(
        Review.of(ledger).profiles(MERCHANT).join(sizes, "merchant_id")
    )


def trimmed_peer_baselines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trimmed peer baselines, so that an extreme outlier does not mask smaller ones."""
    return trim_outliers(Review.read(spark, input_dir).profiles(MERCHANT))
