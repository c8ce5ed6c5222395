"""Set similarity join that finds owners of similar sets without an all-pairs comparison.

Identical sets are deduplicated first. MinHash LSH then generates candidate pairs among the distinct
sets, and a join verifies each candidate exactly. Sets are never collected into a single row, so
neither very large sets nor very frequent items need to be excluded.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.ordered import GroupOrder, rank
from peerwatch.operators.relational import (
    join_null_safe,
    cluster_by_key,
    with_group_aggregates,
)
from peerwatch.sources.scratch import materialize

# A pair with Jaccard similarity s is a candidate with probability 1 - (1 - s^4)^40: 99.6% at 0.6.
NUM_BANDS = 40
HASHES_PER_BAND = 4
# Buckets with more sets than this are split by prefix filtering on each set's rarest items.
HOT_BUCKET_THRESHOLD = 64
# Approximate maximum number of group members on each side of the pairs that one task generates.
TILE_SIZE = 256


def find_similar_sets(
    owner_items_df: DataFrame,
    min_size: int,
    threshold: Fraction,
    crowded: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with exact `shared` item counts and Jaccard `similarity`.

    `owner_items_df` has the columns `owner` and `item`. Only sets with at least `min_size` items
    are compared, and only pairs with similarity at or above `threshold` are returned. Identical
    sets are always matched. LSH buckets with more than `crowded` sets are prefix-filtered.
    """
    items_df = materialize(cluster_by_key(owner_items_df.distinct(), "owner"), "items")
    signatures_df = (
        items_df.withColumn("hash", F.xxhash64("item"))
        .groupBy("owner")
        .agg(*_signature_aggregates())
    )
    owners_df = materialize(
        signatures_df.where(F.col("size") >= min_size), "signatures"
    )
    distinct_sets_df = materialize(
        owners_df.groupBy("content", "size", "bands").agg(
            F.min("owner").alias("owner")
        ),
        "sets",
    )

    candidates_df = _generate_candidate_pairs(
        distinct_sets_df, items_df, threshold, crowded
    )
    near_matches_df = _expand_to_owner_pairs(
        _verify_candidates(candidates_df, items_df, threshold), owners_df
    )
    identical_pairs_df = _generate_tiled_pairs(owners_df, "content")
    exact_matches_df = identical_pairs_df.select(
        "a.owner", "b.owner", "a.size", F.lit(1.0)
    )
    return exact_matches_df.union(near_matches_df).toDF(
        "owner_a", "owner_b", "shared", "similarity"
    )


def _signature_aggregates() -> list[Column]:
    """Build aggregates for a set's size, 128-bit content digest and LSH bucket in each band."""
    band_exprs = [
        ", ".join(
            f"min(xxhash64(hash, {band}, {row}))" for row in range(HASHES_PER_BAND)
        )
        for band in range(NUM_BANDS)
    ]
    digest = F.array(F.bit_xor("hash"), F.bit_xor(F.xxhash64(F.lit(1), "item")))
    return [
        F.count("*").alias("size"),
        digest.alias("content"),
        F.array(*[F.expr(f"xxhash64({minhashes})") for minhashes in band_exprs]).alias(
            "bands"
        ),
    ]


def _generate_candidate_pairs(
    sets: DataFrame, items_df: DataFrame, threshold: Fraction, crowded: int
) -> DataFrame:
    """Return distinct set pairs (`a`, `b`) that share an LSH bucket and pass the size filter."""
    banded_df = sets.withColumn("bucket", F.explode("bands")).drop("bands")
    counted_df = with_group_aggregates(banded_df, ["bucket"], sets=F.count("*"))
    collisions_df = materialize(counted_df.where(F.col("sets") > 1), "buckets")
    buckets_df = collisions_df.where(F.col("sets") <= crowded)
    hot_buckets_df = collisions_df.where(F.col("sets") > crowded)
    if not hot_buckets_df.isEmpty():
        prefix_items_df = _select_prefix_items(
            items_df, hot_buckets_df.select("owner", "size").distinct(), threshold
        )
        split_buckets_df = hot_buckets_df.join(prefix_items_df, "owner").withColumn(
            "bucket", F.xxhash64("bucket", "item")
        )
        buckets_df = buckets_df.unionByName(split_buckets_df.drop("item"))
    smaller_size = F.least("a.size", "b.size")
    larger_size = F.greatest("a.size", "b.size")
    pairs_df = _generate_tiled_pairs(buckets_df, "bucket")
    return pairs_df.where(
        _meets_threshold(smaller_size, larger_size, threshold)
    ).distinct()


def _select_prefix_items(
    items_df: DataFrame, owners_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Select enough of each owner's rarest items that any two similar sets share at least one.

    This is the prefix filter of Chaudhuri et al. (2006). It splits buckets without false negatives.
    """
    item_counts_df = items_df.groupBy("item").agg(F.count("*").alias("holders"))
    owner_items_df = materialize(
        join_null_safe(items_df.join(owners_df, "owner"), item_counts_df, ["item"]),
        "held",
    )
    ranked_df = GroupOrder.fit(
        owner_items_df, ["owner"], ["holders", "item"]
    ).with_columns(owner_items_df, rarity=rank())
    suffix_size = F.col("size") - F.col("rarity") + 1
    return ranked_df.where(
        _meets_threshold(suffix_size, F.col("size"), threshold)
    ).select("owner", "item")


def _verify_candidates(
    candidates_df: DataFrame, items_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter pairs by exact Jaccard similarity, looking up the smaller set's items in the larger."""
    a_is_smaller = F.col("a.size") <= F.col("b.size")
    join_keys = {
        "owner": F.when(a_is_smaller, F.col("a.owner")).otherwise(F.col("b.owner")),
        "larger": F.when(a_is_smaller, F.col("b.owner")).otherwise(F.col("a.owner")),
    }
    overlap_df = (
        candidates_df.withColumns(join_keys)
        .join(items_df, "owner")
        .join(
            items_df.withColumnRenamed("owner", "larger"),
            ["larger", "item"],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    intersection_size = F.col("shared")
    union_size = F.col("a.size") + F.col("b.size") - F.col("shared")
    similar_df = overlap_df.where(
        _meets_threshold(intersection_size, union_size, threshold)
    )
    return similar_df.withColumn("similarity", intersection_size / union_size)


def _expand_to_owner_pairs(similar_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Expand each pair of sets into all pairs of their owners, splitting the work into tiles."""
    counted_df = with_group_aggregates(
        owners_df.select("content", "owner"), ["content"], members=F.count("*")
    )
    tile_id = F.pmod(F.xxhash64("owner"), F.ceil(F.col("members") / TILE_SIZE))
    tiles_df = counted_df.groupBy("content", tile_id).agg(F.collect_list("owner"))
    # Set the partition count explicitly, or AQE would coalesce small partitions before the explode.
    num_partitions = int(
        owners_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_cols = ["a", "b"]
    for side in ("a", "b"):
        side_tiles_df = tiles_df.toDF("content", f"tile_{side}", f"owners_{side}")
        partition_cols.append(f"tile_{side}")
        similar_df = similar_df.join(
            side_tiles_df, F.col(f"{side}.content") == F.col("content")
        )
        similar_df = similar_df.drop("content").repartition(
            num_partitions, *partition_cols
        )
    pairs_df = similar_df.withColumns(
        {"one": F.explode("owners_a"), "other": F.explode("owners_b")}
    )
    return pairs_df.select(
        F.least("one", "other"), F.greatest("one", "other"), "shared", "similarity"
    )


def _meets_threshold(part: Column, whole: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= whole * threshold.numerator


def _generate_tiled_pairs(df: DataFrame, group_col: str) -> DataFrame:
    """Self-join each group into pairs `a` < `b`, tiling large groups to spread them across tasks."""
    counted_df = with_group_aggregates(df, [group_col], members=F.count("*")).where(
        F.col("members") > 1
    )
    num_tiles = F.ceil(F.col("members") / TILE_SIZE)
    tile_id = F.pmod(F.xxhash64("owner"), num_tiles)
    all_tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    member = F.struct("owner", "size", "content")
    left_df = counted_df.select(
        group_col, tile_id.alias("row"), all_tile_ids.alias("column"), member.alias("a")
    )
    right_df = counted_df.select(
        group_col, all_tile_ids.alias("row"), tile_id.alias("column"), member.alias("b")
    )
    pairs_df = left_df.join(right_df, [group_col, "row", "column"])
    return pairs_df.where(F.col("a.owner") < F.col("b.owner")).select("a", "b")
