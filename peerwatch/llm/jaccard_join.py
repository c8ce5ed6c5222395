"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. `shingle_sets` sorts all shingles by ascending frequency and merges them into weighted atoms.
2. Documents with the same size and atoms form an equivalence class (`twins`): exact duplicates, or
   templated pages that differ only in unique words. They have the same similarity to every other
   document, so only one representative is searched.
3. Each set is indexed in one prefix tree, chosen by its blocking key (`home`), the most common atom
   in its prefix. Hot keys are salted across several trees of bounded size.
4. A set probes its own tree and any tree with which it shares a prefix atom. Between two trees,
   probes go in only one direction, so each pair is compared once.
5. Searches return a spanning forest and link counts instead of all matching pairs. Connected
   components are then computed in Spark.

A very large group of near-duplicates would still require comparing all of its trees pairwise. To
avoid this, a first pass searches each of its sets in two random trees, which already connects them.
Trees in the same resulting *cluster* are never compared, which leaves the components unchanged.
Only link counting needs every comparison, and these run in tiles of bounded size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.frames import (
    Batches,
    records_to_batches,
    broadcast_if_small,
    repartition_and_sort,
    map_batches,
    records,
    unique_column_name,
)
from peerwatch.llm.prefix_tree import PrefixTree
from peerwatch.llm.shingle_sets import shingle_sets
from peerwatch.operators.graph import connected_components
from peerwatch.operators.relational import (
    join_null_safe,
    filter_not_null,
    union_all,
    with_group_aggregates,
)
from peerwatch.sources.scratch import materialize

# Target size of a tree: its atom bytes plus a fixed per-set overhead for trie nodes.
TREE_BYTES = 4 << 20
BYTES_PER_SET = 2048

_NO_CLUSTER = -1
_TILE_COLUMNS = ("tree", "lane", "node", "is_probe")
_MATCHES_SCHEMA = pa.schema(
    {"node": pa.int64(), "partner": pa.int64(), "links": pa.int64()}
)


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, count_links: bool = False
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity of at least `percent`.

    Letters A-Z are lowercased. A text shorter than `width` words is a single shingle; a null text
    or one without words has no shingles and matches nothing. Shingles are compared by 64-bit hash.
    Returns one row per input row, with only these columns:

    - `doc_id`, `text_hash`: the id and Spark's `xxhash64` of the text, which distinguishes rows
      with the same id.
    - `n_shingles`: the size of the shingle set.
    - `component_id`: the minimum id in the row's connected component, including its own.
    - `n_links`, if `count_links` is set: the number of other rows it matches directly. The cost
      is quadratic in the size of a group of distinct near-duplicates.

    Duplicate rows are linked like any other exact match. Rows with a null id are linked as usual,
    but `component_id` is null only if the component has no other id. Empty input gives an empty
    result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    sets = materialize(shingle_sets(docs, width, percent), "shingle-sets")
    candidates = filter_not_null(sets, "twin_key")
    twins = materialize(_build_equivalence_classes(candidates), "twins")
    components = _assign_class_components(
        twins, _search(twins, percent, count_links), percent
    )
    joined = join_null_safe(candidates, components, ["twin_key"], "left")
    return joined.unionByName(
        sets.where(F.isnull("twin_key")), allowMissingColumns=True
    ).select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return the input rows with the minimum id in their component, unchanged. Ties are kept."""
    groups = find_near_duplicate_groups(docs, width, percent)
    duplicates = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    hash_col = unique_column_name(docs, "text_hash")
    drop_keys = materialize(
        duplicates.select("doc_id", F.col("text_hash").alias(hash_col)), "near-copies"
    )
    hashed = docs.withColumn(hash_col, F.xxhash64("text"))
    lookup = broadcast_if_small(drop_keys)
    join_condition = [
        hashed[name].eqNullSafe(lookup[name]) for name in ("doc_id", hash_col)
    ]
    return hashed.join(lookup, join_condition, "left_anti").drop(hash_col)


def _build_equivalence_classes(candidates: DataFrame) -> DataFrame:
    first_aggs = [
        F.first(name).alias(name) for name in ("size", "shared", "atoms", "prefix")
    ]
    min_aggs = [F.min(name).alias(name) for name in ("node", "doc_id")]
    return candidates.groupBy("twin_key").agg(
        F.count("*").alias("copies"), *min_aggs, *first_aggs
    )


def _search(twins: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Return match rows: a `node`, a `partner` in its component, and a partial `links` count."""
    blocking_keys = materialize(_assign_blocking_keys(twins), "homes")
    skewed = filter_not_null(blocking_keys, "second_home")
    matches = []
    if count_links or skewed.isEmpty():
        assignments = _assign_trees(
            blocking_keys.withColumn("cluster", F.lit(_NO_CLUSTER))
        )
    else:
        matches.append(_search_tiles(_assign_random_tiles(skewed), twins, percent))
        assignments = materialize(
            _assign_trees(_with_clusters(blocking_keys, matches[0])), "trees"
        )
    return union_all(
        [*matches, _search_tiles(_assign_tiles(assignments), twins, percent)]
    )


def _assign_blocking_keys(twins: DataFrame) -> DataFrame:
    """Assign a blocking key to each class that shares a prefix atom with another class.

    `atoms` lists the shared prefix atoms, and `home` is the most common one. If any of them have
    more sets than fit in one tree, one of those is chosen by hash as `second_home`.
    """
    load = (F.octet_length("atoms") + BYTES_PER_SET).alias("load")
    entries = twins.select("node", load, F.explode("prefix").alias("atom"))
    with_load = with_group_aggregates(entries, ["atom"], atom_load=F.sum("load"))
    hot_atom_hash = F.when(F.col("atom_load") > TREE_BYTES, F.xxhash64("atom"))
    blocking_keys = (
        with_load.where(F.col("atom_load") > F.col("load"))
        .groupBy("node", "load")
        .agg(
            F.max(F.struct("atom_load", "atom"))["atom"].alias("home"),
            F.min_by("atom", hot_atom_hash).alias("second_home"),
            F.collect_list("atom").alias("atoms"),
        )
    )
    return with_group_aggregates(blocking_keys, ["home"], home_load=F.sum("load"))


def _tree(*salt_cols: str) -> Column:
    """Build a salted tree key. Keys sort by load first, so small trees probe large ones."""
    salt = F.pmod(
        F.xxhash64(*salt_cols), F.ceil(F.col("home_load") / TREE_BYTES)
    ).alias("part")
    return F.struct("home_load", "home", "cluster", salt).alias("tree")


def _assign_trees(blocking_keys: DataFrame) -> DataFrame:
    return blocking_keys.select("node", "atoms", _tree("node"))


def _assign_random_tiles(crowded: DataFrame) -> DataFrame:
    """Hash-partition the sets under both blocking keys, so the two partitionings overlap."""
    both_keys = F.posexplode(F.array("home", "second_home")).alias("deal", "home")
    exploded = crowded.select(
        "node", "load", F.lit(_NO_CLUSTER).alias("cluster"), both_keys
    )
    with_load = with_group_aggregates(
        exploded, ["deal", "home"], home_load=F.sum("load")
    )
    tree = _tree("node", "deal").withField("deal", F.col("deal"))
    return with_load.select(tree, tree["part"], "node", F.lit(False)).toDF(
        *_TILE_COLUMNS
    )


def _with_clusters(blocking_keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign a `cluster` id and separate blocks to each known component larger than one tree."""
    components = blocking_keys.join(
        connected_components(matches.select("node", "partner")), "node"
    )
    with_load = with_group_aggregates(
        components, ["component"], component_load=F.sum("load")
    )
    oversized = with_load.where(F.col("component_load") > TREE_BYTES).select(
        "node", "component"
    )
    clustered = blocking_keys.drop("home_load").join(
        oversized.toDF("node", "cluster"), "node", "left"
    )
    clustered = clustered.fillna(_NO_CLUSTER, "cluster")
    return with_group_aggregates(
        clustered, ["home", "cluster"], home_load=F.sum("load")
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Assign classes to tiles, keyed by `tree` and `lane`, as either indexed sets or probes.

    A lane is a partition of a tree's probes. Source trees that share a blocking key each use a
    separate lane.
    """
    entries = assignments.select("tree", "node", F.explode("atoms").alias("atom"))
    postings = entries.groupBy("atom", "tree").agg(
        F.collect_list("node").alias("nodes")
    )
    # Join on clusters before trees to avoid generating tree pairs within the same cluster.
    targets = postings.select("atom", "tree.cluster", F.col("tree").alias("target"))
    should_compare = (F.col("cluster") != F.col("tree.cluster")) | (
        F.col("cluster") == _NO_CLUSTER
    )
    candidates = join_null_safe(
        postings, targets.drop("target").distinct(), ["atom"]
    ).where(should_compare)
    tree_pairs = join_null_safe(candidates, targets, ["atom", "cluster"]).where(
        F.col("tree") < F.col("target")
    )
    probe_nodes = F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes")
    routes = tree_pairs.groupBy("tree", "target").agg(probe_nodes)
    routes = routes.select("target", "tree.part", "nodes").toDF("tree", "lane", "nodes")

    probes = routes.select("tree", "lane", F.explode("nodes").alias("node"))
    is_unclustered = F.col("tree.cluster") == _NO_CLUSTER
    primary = assignments.where(is_unclustered).select(
        "tree", F.col("tree.part").alias("lane"), "node"
    )
    replica_routes = routes.where(
        ~is_unclustered | (F.col("lane") != F.col("tree.part"))
    )
    replicas = assignments.select("tree", "node").join(
        replica_routes.select("tree", "lane").distinct(), "tree"
    )
    indexed = primary.unionByName(replicas).withColumn("is_probe", F.lit(False))
    return indexed.unionByName(probes.withColumn("is_probe", F.lit(True)))


def _search_tiles(tiles: DataFrame, twins: DataFrame, percent: int) -> DataFrame:
    """Search all tiles and materialize the matches. A tree is self-joined only in its own lane."""
    tile_sets = tiles.join(twins.select("node", "size", "copies", "atoms"), "node")
    grouped = repartition_and_sort(tile_sets, ["tree", "lane"], "is_probe", "node")

    def iter_matches(batches: Batches) -> Iterator[dict]:
        for (tree, lane), sets in groupby(records(batches), itemgetter("tree", "lane")):
            self_join = lane == tree["part"] and tree["cluster"] == _NO_CLUSTER
            yield from _search_tile(sets, self_join, percent)

    def search_partition(batches: Batches) -> Batches:
        return records_to_batches(iter_matches(batches), _MATCHES_SCHEMA)

    return materialize(map_batches(grouped, search_partition, _MATCHES_SCHEMA), "links")


def _search_tile(sets: Iterator[dict], self_join: bool, percent: int) -> Iterator[dict]:
    """Build a tree from the indexed sets, which must come first, and stream probes through it."""
    by_role = groupby(sets, itemgetter("is_probe"))
    members = list(next(by_role)[1])
    search = _TreeSearch(members, percent)
    if self_join:
        yield from search.probe(iter(members), are_members=True)
    for _, probes in by_role:
        yield from search.probe(probes, are_members=False)
    yield from search.member_results()


class _TreeSearch:
    """A prefix tree search that accumulates link counts and components for the tree's members."""

    def __init__(self, members: Sequence[dict], percent: int):
        self._nodes, sizes, self._copies = _extract_set_metadata(members)
        self._tree = PrefixTree([member["atoms"] for member in members], sizes)
        self._percent = percent
        self._links = np.zeros(len(members), np.int64)
        self._groups = np.arange(len(members))

    def probe(self, sets: Iterator[dict], are_members: bool) -> Iterator[dict]:
        """Yield a record for each probe that has a match.

        In a self-join every member is also a probe, so links are counted only on the probe side.
        """
        while probes := list(islice(sets, self._tree.probes_at_once)):
            nodes, sizes, copies = _extract_set_metadata(probes)
            links = np.zeros(len(probes), np.int64)
            last_match = np.full(len(probes), -1)
            atoms = [probe["atoms"] for probe in probes]
            for member, matches in self._tree.similar(atoms, sizes, self._percent):
                matches = matches[nodes[matches] != self._nodes[member]]
                links[matches] += self._copies[member]
                if not are_members:
                    self._links[member] += copies[matches].sum()
                self._unite(np.append(last_match[matches], member))
                last_match[matches] = member
            has_match = last_match >= 0
            partners = self._nodes[self._groups[last_match[has_match]]]
            yield from _to_match_records(nodes[has_match], partners, links[has_match])

    def member_results(self) -> Iterator[dict]:
        return _to_match_records(self._nodes, self._nodes[self._groups], self._links)

    def _unite(self, members: np.ndarray) -> None:
        """Merge the groups of members that match the same probe, ignoring -1 (no member)."""
        groups = self._groups[members[members >= 0]]
        if groups.min() < groups.max():
            self._groups[np.isin(self._groups, groups)] = groups.min()


def _extract_set_metadata(sets: Sequence[dict]) -> np.ndarray:
    return np.array(
        [[row[name] for row in sets] for name in ("node", "size", "copies")]
    )


def _to_match_records(*columns: np.ndarray) -> Iterator[dict]:
    return map(
        dict,
        map(partial(zip, _MATCHES_SCHEMA.names), np.stack(columns, axis=1).tolist()),
    )


def _assign_class_components(
    twins: DataFrame, matches: DataFrame, percent: int
) -> DataFrame:
    """Compute `component_id` and `n_links` for each equivalence class with at least one link.

    Documents in a class overlap only in their shared atoms, so their similarity to each other may
    be below the threshold. A link to any other class still puts them all in one component.
    """
    links = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("node", "partner"))
    meets_threshold = 100 * F.col("shared") >= percent * (
        2 * F.col("size") - F.col("shared")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.when(
        meets_threshold, F.col("copies") - 1
    ).otherwise(0)
    classes = twins.join(links, "node", "left").join(components, "node", "left")
    linked = classes.where(F.isnotnull("component") | (n_links > 0)).select(
        "twin_key",
        "doc_id",
        n_links.alias("n_links"),
        F.coalesce("component", "node").alias("root"),
    )
    labeled = with_group_aggregates(
        materialize(linked, "linked"), ["root"], component_id=F.min("doc_id")
    )
    return labeled.select("twin_key", "component_id", "n_links")
