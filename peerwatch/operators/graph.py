"""Graph algorithms implemented as joins and aggregations, with no limit on vertex degree.

Each iteration is checkpointed to a table, which truncates lineage and limits recomputation after an
executor failure to the current iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.operators.relational import join_null_safe
from peerwatch.sources.scratch import IterationCheckpoint, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These halve long chains without adding edges, so the number of
    iterations is logarithmic in a component's diameter. Self-loops are ignored.
    """
    canonical_edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = IterationCheckpoint(
        canonical_edges.where(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_star_forest(edges.rows):
        edges.advance(_small_star(_large_star(edges.rows)))
    leaves = edges.rows.toDF("node", "component")
    roots = leaves.select(F.col("component").alias("node"), "component").distinct()
    return leaves.unionByName(roots)


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour as `parent`, for nodes with a smaller neighbour."""
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with its parent, if it has one."""
    with_parents = join_null_safe(
        edges, _find_parents(edges).withColumnRenamed("high", "low"), ["low"], "left"
    )
    return with_parents.select(
        "high", F.coalesce("parent", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the node's parent."""
    parent_edges = join_null_safe(edges, _find_parents(edges), ["high"]).select(
        F.explode(F.array("high", "low")).alias("high"), F.col("parent").alias("low")
    )
    return parent_edges.where(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("hangs")
    )
    return degrees.where(F.col("hangs") & (F.col("edges") > 1)).isEmpty()


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its `hops` to the nearest `source` (smallest ID on ties).

    `memberships` has the columns `node` and `hub`; nodes that share a hub are one hop apart. The
    search traverses the hubs, so a hub with n members needs n rows rather than n squared.

    Nodes and hubs form a bipartite graph. Its *junctions* are the sources and all vertices whose
    degree is not two. Chains between junctions are contracted into weighted edges, so the iteration
    count is only logarithmic in chain length. Distances are propagated between junctions, and each
    vertex inside a chain then takes the best label reachable through the chain's two endpoints.
    """
    null_node, null_hub = (
        F.lit(None).cast(memberships.schema[name].dataType) for name in ("node", "hub")
    )
    node = _vertex(F.col("node"), null_hub)
    hub = _vertex(null_node, F.col("hub"))
    directed_edges = memberships.select(
        node.alias("tail"), hub.alias("head")
    ).distinct()
    source_nodes = sources.toDF("node").distinct()
    labels = source_nodes.select(
        node.alias("vertex"), _distance_label(F.lit(0).cast("long"), F.col("node"))
    )
    paths = _compress_paths(
        directed_edges.union(directed_edges["head", "tail"]), labels.select("vertex")
    )

    junction_labels = _propagate_labels(labels, paths.where("from_junction"))
    chain_labels = _best_candidate_labels(
        junction_labels, paths.where(~F.col("from_junction"))
    )
    node_labels = junction_labels.union(chain_labels).where(F.isnull("vertex.hub"))
    return node_labels.select(
        "vertex.node", F.shiftright("label.steps", 1).alias("hops"), "label.source"
    )


def _vertex(node: Column, hub: Column) -> Column:
    return F.struct(node.alias("node"), hub.alias("hub"))


def _distance_label(distance: Column, source: Column) -> Column:
    """Build a label struct that sorts by distance, then source, so the minimum is the nearest."""
    return F.struct(distance.alias("steps"), source.alias("source")).alias("label")


def _compress_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Follow each `tail`-to-`head` edge to the first junction (`end`) and record the path `length`.

    Uses pointer jumping: each unfinished path is extended by the path that continues from its end,
    doubling its length. Once an iteration finishes no new paths, the remaining ones lie on cycles
    without a junction and are dropped.
    """
    degrees = edges.groupBy("tail").count().where(F.col("count") != 2)
    junctions = materialize(
        sources.union(degrees.select("tail")).distinct(), "junctions"
    )
    junction_flags = junctions.select("vertex", F.lit(True))
    for endpoint, flag_col in (("tail", "from_junction"), ("head", "finished")):
        edges = join_null_safe(
            edges, junction_flags.toDF(endpoint, flag_col), [endpoint], "left"
        )
    unit_length = F.lit(1).cast("long")
    initial_cols = {
        "before_end": F.col("tail"),
        "end": F.col("head"),
        "length": unit_length,
    }
    paths = IterationCheckpoint(edges.fillna(False).withColumns(initial_cols), "walks")

    prev_active_count = None
    while (active_count := paths.rows.where(~F.col("finished")).count()) not in (
        0,
        prev_active_count,
    ):
        active_paths = paths.rows.where(~F.col("finished")).alias("walk")
        next_paths = paths.rows.where(~F.col("from_junction")).alias("onward")
        join_condition = F.expr(
            "walk.end = onward.tail AND walk.before_end != onward.head"
        )
        extended_paths = active_paths.join(next_paths, join_condition).select(
            *(f"walk.{name}" for name in ("tail", "head", "from_junction")),
            *(f"onward.{name}" for name in ("finished", "before_end", "end")),
            (F.col("walk.length") + F.col("onward.length")).alias("length"),
        )
        paths.advance(paths.rows.where("finished").unionByName(extended_paths))
        prev_active_count = active_count
    return paths.rows.where("finished")


def _best_candidate_labels(labels: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each vertex's minimum distance label over its paths to labelled junctions."""
    labelled_paths = join_null_safe(paths, labels.toDF("end", "label"), ["end"])
    candidate = _distance_label(
        F.col("label.steps") + F.col("length"), F.col("label.source")
    )
    return labelled_paths.groupBy(F.col("tail").alias("vertex")).agg(
        F.min(candidate).alias("label")
    )


def _propagate_labels(labels: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate distance labels to convergence, sending only newly improved ones each iteration."""
    best = IterationCheckpoint(labels.withColumn("is_new", F.lit(True)), "labels")
    while not (frontier := best.rows.where("is_new").drop("is_new")).isEmpty():
        candidates = _best_candidate_labels(frontier, paths).withColumn(
            "is_new", F.lit(True)
        )
        all_labels = best.rows.withColumn("is_new", F.lit(False)).union(candidates)
        min_labels = all_labels.groupBy("vertex").agg(
            F.min(F.struct("label", "is_new")).alias("winner")
        )
        best.advance(min_labels.select("vertex", "winner.*"))
    return best.rows.drop("is_new")
