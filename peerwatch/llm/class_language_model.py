"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Tokens are the ASCII-lowercased words of a text, followed by an end token. They are identified by
64-bit hashes. The vocabulary and word counts are stored in a Spark table that grows with the corpus.

Rare words have too few observations to cluster reliably, so exchange clustering operates on *units*:
each frequent word is its own unit, and the other words are grouped by suffix. Unit bigrams are
counted over all texts in a table of bounded size. Every word has a class and its own count.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import (
    distinct,
    lookup_sorted,
    lengths_to_offsets,
    segment_sums,
)
from peerwatch.llm.frames import Batches, map_batches, with_text_results
from peerwatch.llm.spans import Spans, text_blocks
from peerwatch.llm.word_classes import count_class_bigrams, exchange_clusters
from peerwatch.operators.relational import join_null_safe
from peerwatch.sources.scratch import materialize

SUFFIX_BYTES = 3
# Maximum number of frequent-word counts held in task memory; the rest are looked up with a join.
MAX_WORDS_IN_TASKS = 1 << 19

# Sentinel for the end token's hash and suffix; real words never have a negative suffix.
_END_TOKEN = -1
_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.int64(), "ending": pa.int64(), "count": pa.int64()}
)
_PAIR_COUNTS_SCHEMA = pa.schema({"pair": pa.int64(), "count": pa.int64()})
_PARTIAL_SCORES_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "n_common": pa.int64(),
        "common_logs": pa.float64(),
        "class_logs": pa.float64(),
        "rare_words": pa.list_(pa.int64()),
    }
)


class _Tokens(NamedTuple):
    """A dictionary-encoded text block: `ranks` index the distinct `words` and their `endings`."""

    words: np.ndarray
    endings: np.ndarray
    ranks: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Spans.of_texts(pc.ascii_lower(texts)).words()
        widths = np.minimum(words.lengths, SUFFIX_BYTES)
        hashes, suffixes = (
            np.insert(values, words.offsets[1:], _END_TOKEN)
            for values in (
                words.hashes(),
                words.leading_bytes(words.ends - widths, widths),
            )
        )
        unique_indices, ranks = distinct(hashes)
        return cls(
            hashes[unique_indices],
            suffixes[unique_indices],
            ranks,
            lengths_to_offsets(words.counts + 1),
        )


def _previous_token_values(values: np.ndarray) -> np.ndarray:
    """Lag values by one token, wrapping around so that every text is preceded by an end token."""
    return np.roll(values, 1)


@dataclass(frozen=True)
class _Units:
    """Clustering units: one per entry in the sorted `endings` and `words`, plus fallback unit 0."""

    words: np.ndarray
    endings: np.ndarray

    @classmethod
    def fit(cls, vocabulary: DataFrame, n_words: int, n_endings: int) -> "_Units":
        def get_most_frequent(df: DataFrame, key: str, limit: int) -> list[int]:
            return [
                row[key]
                for row in df.orderBy(F.desc("count"), key).limit(limit).collect()
            ]

        words = sorted({_END_TOKEN, *get_most_frequent(vocabulary, "word", n_words)})
        other_words = vocabulary.where(f"word NOT IN ({', '.join(map(str, words))})")
        suffix_counts = other_words.groupBy("ending").agg(F.sum("count").alias("count"))
        suffixes = sorted(get_most_frequent(suffix_counts, "ending", n_endings))
        return cls(np.array(words, np.int64), np.array(suffixes, np.int64))

    def __len__(self) -> int:
        return 1 + len(self.endings) + len(self.words)

    def of(self, words: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        word_indices = lookup_sorted(self.words, words)
        return 1 + np.where(
            word_indices >= 0,
            len(self.endings) + word_indices,
            lookup_sorted(self.endings, suffixes),
        )


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model. `steps[a, b]` is log10(P(class b | class a) / emission total of b)."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    units: _Units
    classes: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 32,
        n_words: int = 1280,
        n_endings: int = 768,
    ) -> "ClassLanguageModel":
        """Count all tokens in the corpus, and cluster `n_words` words and `n_endings` suffix groups.

        A word's emission probability is (its count + 1) / (its class's tokens + distinct words + 1),
        where the final 1 accounts for the class's out-of-vocabulary words. Class transitions are
        smoothed towards the class priors. With one class, this is the add-one unigram model.

        Null text is treated as empty, and duplicate rows are all counted. Empty input produces a
        model with an empty vocabulary.
        """
        texts = docs.select("text")
        grouped_counts = map_batches(texts, _count_words, _WORD_COUNTS_SCHEMA).groupBy(
            "word"
        )
        word_counts = grouped_counts.agg(
            F.max("ending").alias("ending"), F.sum("count").alias("count")
        )
        vocabulary = materialize(word_counts, "vocabulary")
        units = _Units.fit(vocabulary, n_words, n_endings)
        bigrams = _count_unit_bigrams(texts, units)
        classes = exchange_clusters(bigrams, n_classes)

        transitions = count_class_bigrams(bigrams, classes, n_classes)
        tokens_per_class = transitions.sum(axis=1)
        words_per_class = np.bincount(
            classes, _count_words_per_unit(vocabulary, units), n_classes
        )
        denominators = tokens_per_class + words_per_class + 1
        smoothed = transitions + n_classes * denominators / denominators.sum()
        steps = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True) / denominators)
        return cls(
            vocabulary,
            int(tokens_per_class.sum()),
            int(words_per_class.sum()),
            units,
            classes,
            steps,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, regardless of its id, and return only these columns:

        - `doc_id`, `n_tokens`, and `n_known`, the number of tokens seen in training.
        - `score`: the log10 probability of the whole text, and `perplexity` per token.
        - `base_score`: the log10 probability under the add-one unigram model, as a baseline.

        Null or empty text is scored as a single end token. Empty input produces empty output.
        """
        lookup_tables = (self.units, self.classes, self.steps, *self._common_words())
        score_block = partial(_score_block, *lookup_tables)
        scored = with_text_results(
            docs.select("doc_id", "text"), score_block, _PARTIAL_SCORES_SCHEMA
        )
        with_row_ids = scored.drop("text").withColumn(
            "row", F.monotonically_increasing_id()
        )
        partial_scores = materialize(with_row_ids, "partial-scores")

        rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
        matches_by_row = join_null_safe(rare_words, self.vocabulary, ["word"]).groupBy(
            "row"
        )
        rare_scores = matches_by_row.agg(
            F.count("*").alias("n_rare"), _sum_of_logs().alias("rare_logs")
        )
        word_logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
        unigram_log = float(np.log10(self.train_tokens + self.distinct_tokens + 1))
        score = word_logs + F.col("class_logs")
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (word_logs - F.col("n_tokens") * unigram_log).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _common_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the most frequent words, sorted by hash, and their counts.

        Uses the lowest count threshold that leaves at most `MAX_WORDS_IN_TASKS` words. N tokens
        have fewer than sqrt(2N) distinct counts, and only the highest are collected.
        """
        histogram = self.vocabulary.groupBy("count").agg(F.count("*").alias("words"))
        top_counts = (
            histogram.orderBy(F.desc("count")).limit(MAX_WORDS_IN_TASKS + 1).toArrow()
        )
        exceeds_limit = np.cumsum(top_counts["words"].to_numpy()) > MAX_WORDS_IN_TASKS
        threshold = int(top_counts["count"].to_numpy()[exceeds_limit].max(initial=0))
        common = (
            self.vocabulary.where(F.col("count") > threshold)
            .select("word", "count")
            .toArrow()
        )
        words, counts = common.sort_by("word").columns
        return words.to_numpy(), counts.to_numpy()


def _sum_of_logs() -> Column:
    """Sum log10(count + 1) in fixed point so that the result is independent of row order."""
    scale = float(2**32)
    return F.sum(F.rint(F.log10(F.col("count") + 1) * scale).cast("long")) / scale


def _count_words(batches: Batches) -> Batches:
    for block in text_blocks(batches):
        tokens = _Tokens.of(block["text"])
        columns = [tokens.words, tokens.endings, np.bincount(tokens.ranks)]
        yield pa.record_batch(columns, schema=_WORD_COUNTS_SCHEMA)


def _count_unit_bigrams(texts: DataFrame, units: _Units) -> np.ndarray:
    """Return the matrix of unit bigram counts across all texts."""
    n_units = len(units)

    def count_pairs(batches: Batches) -> Batches:
        counts = np.zeros(n_units * n_units, np.int64)
        for block in text_blocks(batches):
            tokens = _Tokens.of(block["text"])
            unit_ids = units.of(tokens.words, tokens.endings)[tokens.ranks]
            np.add.at(counts, _previous_token_values(unit_ids) * n_units + unit_ids, 1)
        pairs = np.flatnonzero(counts)
        yield pa.record_batch([pairs, counts[pairs]], schema=_PAIR_COUNTS_SCHEMA)

    pair_counts = (
        map_batches(texts, count_pairs, _PAIR_COUNTS_SCHEMA)
        .groupBy("pair")
        .agg(F.sum("count"))
    )
    pairs, counts = (column.to_numpy() for column in pair_counts.toArrow().columns)
    return (
        np.bincount(pairs, counts, n_units * n_units)
        .reshape(n_units, n_units)
        .astype(float, copy=False)
    )


def _count_words_per_unit(vocabulary: DataFrame, units: _Units) -> np.ndarray:
    @F.arrow_udf("long")
    def lookup_unit(words: pa.Array, suffixes: pa.Array) -> pa.Array:
        return pa.array(units.of(words.to_numpy(), suffixes.to_numpy()))

    sizes = np.zeros(len(units))
    for unit, size in (
        vocabulary.groupBy(lookup_unit("word", "ending")).count().collect()
    ):
        sizes[unit] = size
    return sizes


def _score_block(
    units: _Units,
    classes: np.ndarray,
    steps: np.ndarray,
    common_words: np.ndarray,
    common_counts: np.ndarray,
    texts: pa.Array,
) -> dict:
    """Compute each text's partial score and list its rare words, whose counts are joined later."""
    tokens = _Tokens.of(texts)
    class_ids = classes[units.of(tokens.words, tokens.endings)][tokens.ranks]
    indices = lookup_sorted(common_words, tokens.words)
    log_counts = np.zeros(len(indices))
    log_counts[indices >= 0] = np.log10(common_counts[indices[indices >= 0]] + 1)
    is_rare = (indices < 0)[tokens.ranks]
    rare_words = tokens.words[tokens.ranks[is_rare]]
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_common": segment_sums(~is_rare, tokens.offsets),
        "common_logs": segment_sums(log_counts[tokens.ranks], tokens.offsets),
        "class_logs": segment_sums(
            steps[_previous_token_values(class_ids), class_ids], tokens.offsets
        ),
        "rare_words": pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[tokens.offsets], rare_words
        ),
    }
