"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last return a subset of their input rows with every column unchanged. Empty input
produces empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from peerwatch.llm import queries
from peerwatch.llm.exact_dedup import drop_exact_duplicates
from peerwatch.llm.jaccard_join import drop_near_duplicates
from peerwatch.sources.scratch import materialize

# Fraction of the remaining words to include in the mix. The corpus has just been deduplicated, so
# the target weights are approximated by downsampling, never by upsampling.
MIX_CORPUS_FRACTION = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text.

    If `labels` marks no training document as positive, nothing is learned and all rows are kept.
    """
    classifier = queries.fit_quality_classifier(spark, docs, sf_dir)
    return classifier.keep_good(docs, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty text are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weights.

    A null language or source forms its own group. Texts with no words are dropped.
    """
    return queries.standard_mixture(MIX_CORPUS_FRACTION, max_epochs=1).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into power-of-two sequences. Null text yields only the EOS id."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
