import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from peerwatch.llm.frames import uniform
from peerwatch.llm.mixing import MixtureLevel, Mixture
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 0.5, "books": 0.5}),
    MixtureLevel("lang", {"en": 3, "books/en": 1}),
    MixtureLevel("source", {"banned": 0}),
]


def _make_corpus(spark, word_counts):
    """Build ten-word documents that add up to the given word count for each leaf."""
    paths = [
        path.split("/")
        for path, n_words in word_counts.items()
        for _ in range(n_words // 10)
    ]
    return spark.createDataFrame(
        [(i, "w " * 10, *path) for i, path in enumerate(paths)], SCHEMA
    )


def _get_sampled_totals(samples):
    tokens_by_path = Counter()
    for sample in samples.collect():
        tokens_by_path["/".join(sample.path)] += sample.tokens_taken
    return tokens_by_path


def test_shortfall_is_reallocated_to_siblings_before_other_branches(spark, tiny_slices):
    word_counts = {
        "web/en/a": 50,
        "web/en/b": 900,
        "web/de/c": 900,
        "web/de/banned": 900,
    }
    word_counts |= {"books/en/d": 40, "books/en/e": 60, "books/de/f": 500}
    docs = _make_corpus(spark, word_counts)
    # Shortfalls are reallocated locally: within web/en for source a, within books for books/en.
    assert _get_sampled_totals(Mixture(LEVELS, 1000, max_epochs=1).draws(docs)) == {
        "web/en/a": 50,
        "web/en/b": 325,
        "web/de/c": 125,
        "books/en/d": 40,
        "books/en/e": 60,
        "books/de/f": 400,
    }
    # Two epochs of books fill only 1,200 of their 1,400-token quota, so web gets 1,600.
    assert _get_sampled_totals(Mixture(LEVELS, 2800, max_epochs=2).draws(docs)) == {
        "web/en/a": 100,
        "web/en/b": 1100,
        "web/de/c": 400,
        "books/en/d": 80,
        "books/en/e": 120,
        "books/de/f": 1000,
    }


def test_each_leaf_fills_quota_in_seeded_epoch_order(spark, either_scale):
    rng = random.Random(5)
    doc_specs = {
        doc_id: (rng.choice("aaaaaab"), rng.randint(1, 50)) for doc_id in range(400)
    }
    rows = [
        (doc_id, "w " * n_words, None, None, source)
        for doc_id, (source, n_words) in doc_specs.items()
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    epoch_col = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3)))
    epochs = docs.select("doc_id", epoch_col.alias("epoch"))

    expected, tokens_used = [], defaultdict(int)
    for doc_id, epoch in epochs.orderBy(
        "epoch", uniform(F.lit(7), "epoch", "doc_id")
    ).collect():
        source, n_words = doc_specs[doc_id]
        if tokens_used[source] < 3500:
            n_taken = min(n_words, 3500 - tokens_used[source])
            expected.append(
                (doc_id, [source], epoch, tokens_used[source], n_words, n_taken, 3500)
            )
            tokens_used[source] += n_words
    assert {sample[2] for sample in expected} == {0, 1, 2, 3}
    samples = Mixture([MixtureLevel("source")], 7000, seed=7).draws(docs)
    assert sorted(samples.collect()) == sorted(expected)


def test_handles_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    rows = [
        (1, "a b", None, None, None),
        (1, "a b", None, None, None),
        (None, "long " * 50_000, "web", "en", "a"),
        (2, None, "web", "en", "a"),
        (3, " ", "books", "en", "b"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "path", "epoch", "n_tokens"
    )
    mixed = Mixture(LEVELS, corpus_share=10, max_epochs=2).documents(docs)
    assert mixed.dtypes == docs.dtypes
    assert Counter((row.doc_id, row.epoch) for row in mixed.collect()) == {
        (1, "mine"): 4,
        (None, "mine"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert Mixture(LEVELS).draws(_make_corpus(spark, {})).collect() == []
