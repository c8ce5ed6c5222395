import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from peerwatch.llm.class_language_model import ClassLanguageModel
from peerwatch.llm.word_classes import exchange_clusters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fish"],
    ["sees", "likes", "eats"],
]


def _log_likelihood(bigrams, classes):
    table = np.zeros((classes.max() + 1,) * 2)
    np.add.at(table, (classes[:, None], classes), bigrams)
    cells = table[table > 0]
    totals = table.sum(axis=1)[table.any(axis=1)]
    return cells @ np.log(cells) - 2 * totals @ np.log(totals)


@pytest.mark.parametrize("seed", range(3))
def test_exchange_clustering_reaches_local_optimum(seed):
    tokens = np.random.default_rng(seed).zipf(1.3, 2000) % 20
    bigrams = np.zeros((21, 21))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = exchange_clusters(bigrams, 4, tolerance=0)
    neighbors = (
        np.where(np.arange(21) == i, k, classes) for i in range(21) for k in range(4)
    )
    best = max(_log_likelihood(bigrams, neighbor) for neighbor in neighbors)
    assert best == pytest.approx(_log_likelihood(bigrams, classes), abs=1e-5)


def _tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def test_learns_word_classes_and_scores_match_reference_formula(spark):
    rng = random.Random(13)
    texts = [
        " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 3)))
        for _ in range(200)
    ]
    model = ClassLanguageModel.fit(
        documents(spark, assign_random_ids(texts)), n_classes=4
    )

    word_to_class = {
        word: i for i, words in enumerate([*PARTS_OF_SPEECH, [None]]) for word in words
    }
    tokens = [token for text in texts for token in _tokenize(text)]
    word_counts = Counter(tokens)
    class_counts = Counter(map(word_to_class.get, tokens))
    bigrams = Counter(pairwise(map(word_to_class.get, [None, *tokens])))
    smoothed = [
        class_counts[i] + list(word_to_class.values()).count(i) + 1 for i in range(4)
    ]

    def bigram_probability(prev_word, word):
        src = word_to_class[prev_word]
        dst = word_to_class[word]
        transition = (bigrams[src, dst] + 4 * smoothed[dst] / sum(smoothed)) / (
            class_counts[src] + 4
        )
        return transition * (word_counts[word] + 1) / smoothed[dst]

    test_texts = ["The cat sees a dog eats", "sees cat the eats dog a", ""]
    scored = sorted(model.score(documents(spark, enumerate(test_texts))).collect())
    for row, text in zip(scored, test_texts):
        expected = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise([None, *_tokenize(text)])
        )
        assert row.score == pytest.approx(expected)
        assert row.perplexity == pytest.approx(10 ** (-expected / row.n_tokens))
    assert scored[0].score > scored[0].base_score > scored[1].score


def test_single_class_model_matches_brute_force_unigram_model(spark, either_scale):
    rng = random.Random(14)
    train = [
        generate_prose(rng, rng.randint(1, 80)) for _ in range(80)
    ] + EDGE_CASE_TEXTS[::2]
    rows = assign_random_ids(
        [
            *train[:20],
            generate_prose(rng, 20_000),
            generate_prose(rng, 50, "bb"),
            *EDGE_CASE_TEXTS,
        ]
    )
    rows.append((None, "la"))
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:3]), "score", "word", "n_tokens"
    )
    model = ClassLanguageModel.fit(
        documents(spark, assign_random_ids(train)), 1, n_words=20, n_endings=10
    )

    counts = Counter(token for text in train for token in _tokenize(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) + 3
    for row in scored:
        frequencies = np.array(
            [counts[token] for token in _tokenize(dict(rows)[row.doc_id])]
        )
        expected = np.log10(
            (frequencies + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (expected, expected), rel=1e-9
        )


def test_model_fit_on_empty_input_has_no_known_words(spark):
    model = ClassLanguageModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    row = model.score(documents(spark, [(1, "a b")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score <= 0
