"""Jobs that run the text operators with production settings on a folder of Parquet tables.

`documents` has `doc_id`, `text`, `lang` and `source`; `labels` assigns some documents a `quality`
of 0 or 1. Jobs that train a model hold out a fixed subset of ids for evaluation. Jobs that produce
text or tokens report digests so that runs are easy to compare.
"""

import hashlib
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerwatch.llm.chat_format import ChatFormatter
from peerwatch.llm.class_language_model import ClassLanguageModel
from peerwatch.llm.exact_dedup import mark_exact_duplicates
from peerwatch.llm.frames import (
    Batches,
    records_to_batches,
    map_batches,
    records,
    text_or_empty,
)
from peerwatch.llm.jaccard_join import find_near_duplicate_groups
from peerwatch.llm.language_id import LanguageIdentifier
from peerwatch.llm.mixing import MixtureLevel, Mixture
from peerwatch.llm.packing import pack_by_powers_of_two
from peerwatch.llm.quality_classifier import QualityClassifier
from peerwatch.llm.quality_rules import MAX_REPEATED_PERCENT, MIN_WORDS, Cascade
from peerwatch.llm.spans import SPACE_CLASS
from peerwatch.llm.substring_dedup import remove_repeated_passages

QUALITY_THRESHOLD = 0.3
END_OF_DOCUMENT_ID = 1

# The standard mixture: the sources of each non-web domain, and the target weights.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02

_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `n_folds` is `fold`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, folder: str
) -> QualityClassifier:
    """Train on four fifths of the documents, using label 1 as positive and ignoring label 0."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").where(
        F.col("quality") == 1
    )
    return QualityClassifier.fit(docs.where(~is_held_out(5, 0)), trusted)


def standard_mixture(corpus_share: float, max_epochs: int) -> Mixture:
    """Build a mixture weighted by domain, then by language, then equally by source."""
    domain = F.lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return Mixture(levels, corpus_share=corpus_share, max_epochs=max_epochs)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build checksummed sequences of up to 2,048 tokens, each filled by one chunk at offset 0."""
    return pack_by_powers_of_two(docs, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "token_ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, and predict 1 for scores of at least 0.3."""
    docs = read_documents(spark, folder)
    scored = fit_quality_classifier(spark, docs, folder).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(5, 0).alias("held_out"), "score", predicted
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicate_groups(read_documents(spark, folder)).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), rf"[{SPACE_CLASS}]{{2,}}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class bigram model trained on six sevenths of the corpus."""
    docs = read_documents(spark, folder)
    held_out = is_held_out(7, 2)
    model = ClassLanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the prose rules to every document; `base_failed` flags short or repetitive texts."""
    docs = read_documents(spark, folder)
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = Cascade(reported=reported).ordered_for(docs).apply(docs)
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    base_failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
    return results.select("doc_id", *reported, base_failed.alias("base_failed"), "kept")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents with identical text, marking the largest id in each group as kept."""
    flagged = mark_exact_duplicates(
        read_documents(spark, folder).select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return flagged.select("doc_id", "keep_id", "group_size", "kept", digest)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """List the power-of-two chunks of every document, with checksums instead of token ids."""
    return build_training_sequences(read_documents(spark, folder)).drop("token_ids")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, training on the labels of three quarters of them."""
    docs = read_documents(spark, folder)
    held_out = is_held_out(4, 2)
    predicted = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample as many words as the corpus has, using the standard weights and at most 3 epochs."""
    samples = standard_mixture(corpus_share=1.0, max_epochs=3).draws(
        read_documents(spark, folder)
    )
    level_cols = {
        name: F.col("path")[depth]
        for depth, name in enumerate(("domain", "lang", "source"))
    }
    return samples.withColumns(level_cols).drop("path")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Format and tokenize all `conversations`, applying the loss only to assistant messages."""
    return ChatFormatter.load().format(
        spark.read.parquet(f"{folder}/conversations.parquet")
    )


def compute_conversation_digests(
    turns: DataFrame, formatter: ChatFormatter | None = None
) -> DataFrame:
    """Tokenize and decode conversations, then hash the turns and the text included in the loss.

    Hashing is order-dependent, so the decoded records of an oversized conversation are streamed
    through a single task. All other conversations are hashed in the task that decoded them.
    """
    formatter = formatter or ChatFormatter.load()
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )

    def hash_if_unsplit(text: Column) -> Column:
        return F.when(F.isnull("section"), F.sha2(text, 256)).otherwise(text)

    decoded = formatter.read_back(formatter.format(turns)).select(
        "conv_id",
        "section",
        "part",
        F.size("turns").alias("n_turns"),
        hash_if_unsplit(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss_text").alias("loss_chars"),
        hash_if_unsplit(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars",
    )

    def merge_conversations(batches: Batches) -> Batches:
        conversations = groupby(records(batches), itemgetter("conv_id"))
        return records_to_batches(
            (
                _merge_conversation_parts(*conversation)
                for conversation in conversations
            ),
            _DIGESTS_SCHEMA,
        )

    sorted_parts = decoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_batches(sorted_parts, merge_conversations, _DIGESTS_SCHEMA)


def _merge_conversation_parts(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Merge a conversation into one row. If it was split, its digest fields still hold raw text."""
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    hashers = {name: hashlib.sha256() for name in ("turns_sha256", "loss_sha256")}
    for part in parts:
        if part["section"] is None:
            return part
        for name in totals:
            totals[name] += part[name]
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return (
        {"conv_id": conv_id}
        | totals
        | {name: hasher.hexdigest() for name, hasher in hashers.items()}
    )
