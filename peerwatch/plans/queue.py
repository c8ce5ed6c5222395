"""The review queue: scored entities ranked by priority for analysts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.relational import top_n, union_all
from peerwatch.plans.entities import EntityType
from peerwatch.sources.scratch import materialize

ScoreTables = Mapping[EntityType, DataFrame]
"""Score tables by entity type, either computed or read from saved files."""

DEFAULT_QUEUE_LENGTH = 20


def queue_order(
    ratio_column: str = "peer_ratio", id_column: str = "object_id"
) -> list[Column]:
    """Return the sort keys: score and amount peer ratio descending, then id as the tiebreaker."""
    return [-F.col("risk_score"), -F.col(ratio_column), F.col(id_column)]


def get_queue_top_n(
    scores: DataFrame, entity_type: EntityType, length: int = DEFAULT_QUEUE_LENGTH
) -> DataFrame:
    """Return the top `length` rows of a score table with their `rank`, avoiding a full sort."""
    return top_n(
        scores,
        queue_order(entity_type.ratio_column, entity_type.id_column),
        length,
        "rank",
    )


def union_score_tables(scores: ScoreTables, scope: Sequence[str] = ()) -> DataFrame:
    """Union the common columns of the score tables, keyed by object_type and object_id."""
    return union_all(
        score_table.select(
            *scope,
            *entity_type.identity(),
            "tx_count",
            F.col(entity_type.ratio_column).alias("peer_ratio"),
            "risk_score",
            "risk_level",
            "risk_reasons",
        )
        for entity_type, score_table in scores.items()
    )


def rank_all_entities(scores: ScoreTables, scope: Sequence[str] = ()) -> DataFrame:
    """Union the score tables and add each entity's 1-based `rank` within its type and `scope`."""
    entities = materialize(union_score_tables(scores, scope), "scores")
    order = GroupOrder.fit(entities, [*scope, "object_type"], queue_order())
    return order.with_columns(entities, rank=rank())
