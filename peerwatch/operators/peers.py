"""Compare entities against their peer groups."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.numbers import ratio, ratio_or_zero
from peerwatch.functions.payments import indicator
from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.relational import join_null_safe


@dataclass(frozen=True)
class PeerLevel:
    """A grouping level at which entities with equal `keys` (null-safe) are peers."""

    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class PeerScheme:
    """A hierarchy of peer levels, ordered from narrowest to broadest.

    Each entity uses the first level whose group has at least `min_members`, including itself, and
    falls back to the last level. `exclude_self` prevents an outlier from inflating its benchmark.
    """

    levels: tuple[PeerLevel, ...]
    min_members: int = 1
    exclude_self: bool = False


@dataclass(frozen=True)
class Comparison:
    """A measure and the output column names for its peer mean and its ratio to that mean."""

    measure: str
    peer_mean: str
    peer_ratio: str


def compare_with_peers(
    entities_df: DataFrame,
    scheme: PeerScheme,
    comparisons: Sequence[Comparison],
    scope: Sequence[str] = (),
    ranks: Mapping[str, Sequence[str]] | None = None,
    get_group_totals: Callable[[Sequence[str]], DataFrame] | None = None,
) -> DataFrame:
    """Add `peer_group_level`, `peer_group_size` and each comparison's unrounded mean and ratio.

    Each group is aggregated once, and self-exclusion subtracts the entity's own value, so the cost
    is linear in group size. Entities are peers only if they match on the `scope` columns.

    `ranks` maps output column names to the grouping keys within which the first measure is ranked
    in descending order. Ties share a rank.

    If `entities_df` holds only a subset of each group, `get_group_totals` must return the sums of
    `member_contributions` over all members, grouped by `scope` and the given level's keys.
    """
    contributions = member_contributions(comparisons)
    sum_exprs = [F.sum(expr).alias(name) for name, expr in contributions.items()]
    result_df, candidate_groups = entities_df, []
    for name, keys in (ranks or {}).items():
        order = GroupOrder.fit(
            entities_df, [*scope, *keys], [-F.col(comparisons[0].measure)]
        )
        result_df = order.with_columns(result_df, entities_df, **{name: rank()})
    for index, level in enumerate(scheme.levels):
        keys, name = [*scope, *level.keys], f"_level{index}"
        if get_group_totals:
            totals_df = get_group_totals(level.keys).select(
                *keys, _peer_group_struct(level, contributions).alias(name)
            )
        else:
            totals_df = entities_df.groupBy(*keys).agg(
                _peer_group_struct(level, sum_exprs).alias(name)
            )
        result_df = join_null_safe(result_df, totals_df, keys)
        candidate_groups.append(F.col(name))

    eligible_groups = [
        F.when(group.members >= scheme.min_members, group)
        for group in candidate_groups[:-1]
    ]
    result_df = result_df.withColumn(
        "_peers", F.coalesce(*eligible_groups, candidate_groups[-1])
    )
    peer_group = F.col("_peers")
    peer_count = peer_group.members - int(scheme.exclude_self)
    output_cols = {"peer_group_level": peer_group.level, "peer_group_size": peer_count}
    for comparison in comparisons:
        entity_value = F.col(comparison.measure)
        group_sum = peer_group[f"sum_{comparison.measure}"]
        if scheme.exclude_self:
            mean = ratio(group_sum - entity_value, peer_count)
        else:
            mean = ratio(group_sum, peer_group[f"count_{comparison.measure}"])
        output_cols[comparison.peer_mean] = mean
        output_cols[comparison.peer_ratio] = ratio_or_zero(entity_value, mean)
    return result_df.withColumns(output_cols).drop("_peers", *candidate_groups)


def member_contributions(comparisons: Sequence[Comparison]) -> dict[str, Column]:
    """Return expressions for one entity's contribution to each group total."""
    measures = [comparison.measure for comparison in comparisons]
    return {
        "members": F.lit(1),
        **{f"sum_{measure}": F.col(measure) for measure in measures},
        **{f"count_{measure}": indicator(F.isnotnull(measure)) for measure in measures},
    }


def _peer_group_struct(level: PeerLevel, totals: Iterable[Column | str]) -> Column:
    return F.struct(F.lit(level.name).alias("level"), *totals)
