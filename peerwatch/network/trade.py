"""Risk propagation and user similarity on the window's user-merchant payment graph."""

import itertools
import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.operators.grouping import held_by, rows_per_task, estimate_num_partitions
from peerwatch.operators.relational import join_null_safe, union_all
from peerwatch.operators.similarity import find_similar_sets
from peerwatch.plans.entities import MERCHANT, USER, EntityType
from peerwatch.plans.ledger import Ledger
from peerwatch.plans.review import Review
from peerwatch.sources.scratch import IterationCheckpoint, materialize

# Fraction of a network score that comes from the vertex's neighbours.
NEIGHBOUR_WEIGHT = 0.5
SCORE_TOLERANCE = 1e-8
ACCELERATED_ITERATIONS = 9
# A high-degree vertex's edges are salted into buckets, sized so that this many fill a task.
SALT_BUCKETS_PER_TASK = 20

SIMILARITY_MIN_MERCHANTS = 5
SIMILARITY_THRESHOLD = Fraction(3, 5)


def build_scored_edges(ledger: Ledger) -> DataFrame:
    """Build one edge per transacting pair, with `payments`, `user_score` and `merchant_score`."""
    review = Review.of(ledger)
    score_tables = review.score_tables()
    pairs = review.activity.pairs()
    edges = pairs.select("user_id", "merchant_id", F.col("tx_count").alias("payments"))
    for entity, scores in score_tables.items():
        entity_scores = scores.select(
            entity.id_column, F.col("risk_score").alias(f"{entity.name}_score")
        )
        edges = edges.join(entity_scores, entity.id_column)
    return materialize(edges, "links")


def propagate_scores(edges: DataFrame, tolerance: float = SCORE_TOLERANCE) -> DataFrame:
    """Solve for `network_score`: half a vertex's risk score, half its neighbours' weighted mean.

    Each iteration updates users from merchants, then merchants from users, leaving at most 1/4 of
    the error. Chebyshev acceleration reduces that to about 1/14. Unaccelerated iterations then run
    until no score changes by more than `tolerance`, which also bounds the remaining error.

    Edges are partitioned once per side, so an iteration shuffles only scores and partial sums.
    """
    contraction = NEIGHBOUR_WEIGHT**2
    angles = [
        math.pi * (index + 0.5) / ACCELERATED_ITERATIONS
        for index in range(ACCELERATED_ITERATIONS)
    ]
    chebyshev_steps = [
        1 / (1 - contraction * (1 + math.cos(angle)) / 2) for angle in angles
    ]

    num_partitions = estimate_num_partitions(edges, edges.count())
    users = materialize(_init_vertices(edges, USER), "users")
    merchants = IterationCheckpoint(_init_vertices(edges, MERCHANT), "network-scores")
    user_edges = _salt_edges(edges, USER, users)
    merchant_edges = _salt_edges(edges, MERCHANT, merchants.rows)
    with (
        held_by(user_edges, num_partitions, "user_id", "part") as user_edges,
        held_by(
            merchant_edges, num_partitions, "merchant_id", "part"
        ) as merchant_edges,
    ):
        for step in itertools.chain(chebyshev_steps, itertools.repeat(1.0)):
            user_scores = _update_network_scores(
                users, USER, merchant_edges, merchants.rows, MERCHANT
            )
            merchant_scores = _update_network_scores(
                merchants.rows, MERCHANT, user_edges, user_scores, USER
            )
            delta = F.col("network_score") - F.col("before")
            updates = {
                "network_score": F.col("before") + step * delta,
                "move": F.abs(delta),
            }
            merchants.advance(merchant_scores.withColumns(updates).drop("before"))
            if (
                step == 1.0
                and merchants.rows.where(F.col("move") > tolerance).isEmpty()
            ):
                break
        users = materialize(
            _update_network_scores(
                users, USER, merchant_edges, merchants.rows, MERCHANT
            ),
            "users",
        )
    return union_all(
        vertices.select(*entity.identity(), "risk_score", "network_score")
        for entity, vertices in {MERCHANT: merchants.rows, USER: users}.items()
    )


def _init_vertices(edges: DataFrame, entity: EntityType) -> DataFrame:
    """Build vertices with initial scores, total edge `weight` and salt bucket count (`parts`)."""
    risk_score = F.max(f"{entity.name}_score")
    return edges.groupBy(entity.id_column).agg(
        risk_score.alias("risk_score"),
        risk_score.alias("network_score"),
        F.sum("payments").alias("weight"),
        F.ceil(F.count("*") * SALT_BUCKETS_PER_TASK / rows_per_task(edges)).alias(
            "parts"
        ),
    )


def _salt_edges(edges: DataFrame, entity: EntityType, vertices: DataFrame) -> DataFrame:
    """Add a salt column (`part`) that splits the edges of high-degree vertices into buckets."""
    hubs = vertices.where(F.col("parts") > 1).select(entity.id_column, "parts")
    salt = F.zeroifnull(F.pmod(F.xxhash64("user_id", "merchant_id"), "parts")).alias(
        "part"
    )
    joined = join_null_safe(
        edges, materialize(hubs, "hubs"), [entity.id_column], "left"
    )
    return joined.select("user_id", "merchant_id", "payments", salt)


def _update_network_scores(
    vertices: DataFrame,
    entity: EntityType,
    edges: DataFrame,
    neighbours: DataFrame,
    neighbour_entity: EntityType,
) -> DataFrame:
    """Update each vertex's network score from its neighbours, keeping the old score as `before`."""
    salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    messages = neighbours.select(neighbour_entity.id_column, "network_score", salts)
    weighted_sums = (
        edges.join(messages, [neighbour_entity.id_column, "part"])
        .groupBy(entity.id_column)
        .agg(F.sum(F.col("payments") * F.col("network_score")).alias("received"))
    )
    risk_score = F.col("risk_score")
    neighbour_mean = F.col("received") / F.col("weight")
    joined = vertices.withColumnRenamed("network_score", "before").join(
        weighted_sums, entity.id_column
    )
    return joined.withColumn(
        "network_score", risk_score + NEIGHBOUR_WEIGHT * (neighbour_mean - risk_score)
    ).drop("received")


def risk_propagation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propagate user and merchant scores to convergence, raising those with riskier neighbours."""
    return propagate_scores(build_scored_edges(Ledger.read(spark, input_dir)))


def approx_similar_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of users with similar merchant sets, a sign of coordinated accounts."""
    user_merchants = (
        Ledger.read(spark, input_dir)
        .distinct_payments()
        .select("user_id", "merchant_id")
    )
    pairs = find_similar_sets(
        user_merchants.toDF("owner", "item"),
        SIMILARITY_MIN_MERCHANTS,
        SIMILARITY_THRESHOLD,
    )
    return pairs.toDF("user_a", "user_b", "shared_merchants", "similarity")
