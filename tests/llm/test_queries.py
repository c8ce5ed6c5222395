"""Integration tests that run the jobs and the pipeline on the sample tables."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from peerwatch.llm import queries, statements
from peerwatch.llm.__main__ import main
from peerwatch.llm.tokenizing import read_tokenizer
from peerwatch.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.near_copy_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["exact copies", "repeated passages", "near copies"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    result = job(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def _fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_quality_filters_match_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = (
        queries.quality_scores(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    assert _fraction_matching(held_out, "predicted = quality") >= 0.97
    rule_results = queries.rule_verdicts(spark, sample_dir).join(labels, "doc_id")
    assert (
        _fraction_matching(rule_results, "kept = (quality = 1 AND NOT base_failed)")
        >= 0.99
    )


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    held_out = queries.predicted_languages(spark, sample_dir).where("held_out")
    labelled = held_out.join(queries.read_documents(spark, sample_dir), "doc_id")
    assert _fraction_matching(labelled, "lang_pred = lang") >= 0.98


def test_class_model_outperforms_unigram_model_on_held_out_texts(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).where("held_out")
    assert _fraction_matching(held_out, "score > base_score") >= 0.95


def test_source_mix_matches_domain_weights(spark, sample_dir):
    samples = queries.source_mix(spark, sample_dir)
    totals = dict(samples.groupBy("domain").sum("tokens_taken").collect())
    shares = {
        domain: tokens / sum(totals.values()) for domain, tokens in totals.items()
    }
    weights = {"web": 0.45, "books": 0.2, "news": 0.15, "science": 0.2}
    assert shares == pytest.approx(weights, abs=1e-3)


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["chat_examples", sample_dir, f"{tmp_path}/examples"])
    conversations = spark.read.parquet(f"{sample_dir}/conversations.parquet").select(
        "conv_id"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/examples").count()
        == conversations.distinct().count()
    )


def test_packed_sequence_checksums_match_tokenizer_output(spark, sample_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    texts = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts
    }
    sequences = queries.packed_pieces(spark, sample_dir).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, ids.values()))
    for seq in sequences:
        assert seq.ids_crc32 == zlib.crc32(ids[seq.doc_id][seq.start :][: seq.length])


def test_pipeline_stages_filter_and_pack_documents(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        before = set(docs.collect())
        docs = materialize(stage(spark, docs, sample_dir), name)
        after = docs.collect()
        assert set(after) < before and len(after) == len(set(after)) > 0.7 * len(
            before
        ), name
    packed = (
        pack(spark, docs, sample_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(row.doc_id for row in packed) == sorted(row.doc_id for row in after)
    assert all(packed_tokens == doc_tokens for _, doc_tokens, packed_tokens in packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    base_docs = queries.read_documents(spark, sample_dir).where("doc_id < 60")
    edge_case_rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS]
    edge_case_docs = spark.createDataFrame(edge_case_rows, base_docs.schema)
    docs = with_conflicting_columns(
        base_docs.union(base_docs).union(edge_case_docs),
        "score",
        "kept",
        "domain",
        "length",
    )
    result = materialize(stage(spark, docs, sample_dir), name)
    assert result.count() > 0
    assert name == "packing" or result.dtypes == docs.dtypes


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{sample_dir}/{table}").limit(0).write.parquet(
            str(tmp_path / table)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
