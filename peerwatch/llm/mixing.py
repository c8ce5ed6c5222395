"""Mix data sources to target weights under a token budget, using only DataFrame operations.

The budget is allocated top-down through a hierarchy such as domain, language and source. Each node
splits its budget among its children by weight. A child's shortfall is redistributed to its
siblings, also by weight, and goes to other branches only once all siblings are exhausted. Each leaf
then orders its documents by a seeded shuffle in every epoch and takes the prefix of that stream
that fills its budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerwatch.functions.numbers import as_column
from peerwatch.llm.frames import (
    broadcast_if_small,
    uniform,
    unique_column_name,
    word_count,
)
from peerwatch.operators.ordered import GroupOrder, running_sum
from peerwatch.operators.relational import join_null_safe, with_group_aggregates
from peerwatch.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that maps documents to nodes, and the node weights.

    Weights are relative among siblings. They are looked up by full path, such as `web/en`, then by
    node name. All other nodes, including a null node, get `default`. A weight of 0 excludes the
    subtree.
    """

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(weight >= 0 for weight in (self.default, *self.weights.values())):
            raise ValueError("weights must not be negative")

    def weight(self, path: Column) -> Column:
        if not self.weights:
            return F.lit(float(self.default))
        pairs = ((name, float(weight)) for name, weight in self.weights.items())
        weight_map = F.create_map(*map(F.lit, chain(*pairs)))
        keys = (F.array_join(path, "/", ""), F.element_at(path, -1))
        return F.coalesce(
            *(F.try_element_at(weight_map, key) for key in keys), F.lit(self.default)
        )


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a training data mixture.

    The budget is `budget_tokens` if set, otherwise `corpus_share` of the total input tokens. No
    document is used more than `max_epochs` times, so any budget beyond that supply is left
    unfilled. `tokens` gives a document's length and defaults to its word count.

    Documents without tokens, such as null and empty texts, are never sampled. Rows in the same leaf
    with the same id, including null, count as one document: their tokens are summed and they are
    sampled together. Ties in the seeded order are broken by id. Empty input gives an empty result.
    The result is deterministic for a given seed, regardless of partitioning.
    """

    levels: Sequence[MixtureLevel]
    budget_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    tokens: Column | str | None = None

    def draws(self, docs: DataFrame) -> DataFrame:
        """Return one row for each time a document is sampled, with only these columns:

        - `doc_id`, `path`: the document id and its node names from root to leaf.
        - `epoch`, `stream_offset`: the zero-based epoch and the token offset in the leaf's stream.
        - `n_tokens`, `tokens_taken`: the document length and how much of it fits in the budget.
          They differ only for a leaf's last document.
        - `leaf_budget`: the tokens allocated to the leaf, equal to the sum of its `tokens_taken`.
        """
        token_count = (
            word_count() if self.tokens is None else as_column(self.tokens).cast("long")
        )
        row_sizes = docs.select(
            "doc_id", self._path().alias("path"), token_count.alias("n_tokens")
        )
        totals = row_sizes.groupBy("doc_id", "path").agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        doc_sizes = materialize(totals.where(F.col("n_tokens") > 0), "document-sizes")
        leaves = materialize(self._leaf_budgets(doc_sizes), "leaf-budgets")
        path_bytes = F.octet_length(F.array_join("path", "")) + 16 * F.size("path")
        return self._prefixes(
            join_null_safe(doc_sizes, broadcast_if_small(leaves, path_bytes), ["path"])
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the input rows unchanged, once per draw. A leaf's last document is not truncated."""
        draw_col = unique_column_name(docs, "draw")
        draws = self.draws(docs).select(F.struct("doc_id", "path").alias(draw_col))
        same_id = F.col("doc_id").eqNullSafe(F.col(draw_col)["doc_id"])
        return docs.join(
            draws, same_id & (self._path() == F.col(draw_col)["path"])
        ).drop(draw_col)

    def _path(self) -> Column:
        return F.array(*(as_column(level.node).cast("string") for level in self.levels))

    def _leaf_budgets(self, doc_sizes: DataFrame) -> DataFrame:
        """Aggregate the token supply bottom-up, then allocate the budget top-down."""
        aggs = [
            F.sum("n_tokens").alias("epoch_tokens"),
            F.count("*").alias("documents"),
        ]
        leaves = materialize(doc_sizes.groupBy("path").agg(*aggs), "leaves")
        nodes = leaves.select(
            "path", (F.col("epoch_tokens") * self.max_epochs).alias("supply")
        )
        nodes_by_level = []
        for depth, level in reversed(list(enumerate(self.levels))):
            level_cols = {
                "weight": level.weight(F.col("path")),
                "parent": F.slice("path", 1, depth),
            }
            nodes_by_level.insert(
                0, nodes.withColumns(level_cols).where(F.col("weight") > 0)
            )
            nodes = (
                nodes_by_level[0]
                .groupBy("parent")
                .agg(F.sum("supply"))
                .toDF("path", "supply")
            )

        budget = self.budget_tokens
        if budget is None:
            budget = self.corpus_share * (
                leaves.agg(F.sum("epoch_tokens")).first()[0] or 0
            )
        nodes = nodes.withColumn("budget", F.lit(float(budget)))
        for children in nodes_by_level:
            nodes = materialize(_allocate_budget(nodes, children), "budgets")
        allocations = nodes.select(
            "path", F.round("budget").cast("long").alias("leaf_budget")
        )
        return leaves.join(allocations.where(F.col("leaf_budget") > 0), "path")

    def _prefixes(self, budgeted_docs: DataFrame) -> DataFrame:
        """Take each leaf's stream up to its budget, without sorting a whole leaf in one task.

        The random sort keys are uniform, so equal-width ranges split an epoch of n documents into
        about sqrt(n) slices of sqrt(n) documents. Running sums across slices and then within each
        slice give the exact offsets.
        """
        budget = F.col("leaf_budget")
        epoch_tokens = F.col("epoch_tokens")
        last_epoch = F.floor((budget - 1) / epoch_tokens)
        doc_epochs = budgeted_docs.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
        )
        sort_key = uniform(F.lit(self.seed), "epoch", "doc_id")
        slice_id = F.floor(sort_key * F.ceil(F.sqrt("documents")))
        sliced = doc_epochs.withColumns({"lot": sort_key, "slice": slice_id})

        keys = ["path", "epoch", "slice"]
        slices = sliced.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens"))
        slices = slices.select(
            *keys, _tokens_before(keys[:2], ["slice"]).alias("slice_offset")
        )
        with_offsets = sliced.withColumn(
            "in_slice", _tokens_before(keys, ["lot", "doc_id"])
        )
        offset = (
            F.col("epoch") * epoch_tokens + F.col("slice_offset") + F.col("in_slice")
        )
        within_budget = with_offsets.join(slices, keys).where(offset < budget)
        return within_budget.select(
            "doc_id",
            "path",
            "epoch",
            offset.alias("stream_offset"),
            "n_tokens",
            F.least("n_tokens", budget - offset).alias("tokens_taken"),
            "leaf_budget",
        )


def _tokens_before(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(window) - F.col("n_tokens")


def _allocate_budget(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Allocate `min(supply, rate * weight)` to each child, at the rate that uses the parent's budget.

    Children are sorted by supply per unit of weight, descending. Each prefix gives a candidate
    rate: the budget left after exhausting all later children, divided by the prefix's total weight.
    No candidate exceeds the correct rate and one equals it, so the maximum is used.
    """
    joined = join_null_safe(
        children, parents.toDF("parent", "parent_supply", "parent_budget"), ["parent"]
    )
    order = GroupOrder.fit(children, ["parent"], [-F.col("supply") / F.col("weight")])
    ranked = order.with_columns(
        joined, open_supply=running_sum("supply"), open_weight=running_sum("weight")
    )
    remaining = F.col("parent_budget") - (F.col("parent_supply") - F.col("open_supply"))
    with_rate = with_group_aggregates(
        ranked, ["parent"], rate=F.max(remaining / F.col("open_weight"))
    )
    budget = F.least(F.col("supply"), F.col("rate") * F.col("weight"))
    return with_rate.select("path", "supply", budget.alias("budget"))
