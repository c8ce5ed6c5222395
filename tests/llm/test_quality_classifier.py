import random

import numpy as np
import pytest

from peerwatch.llm.quality_classifier import QualityClassifier, non_negative_risk
from tests.llm.corpus import (
    JUNK_KINDS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_junk,
    assign_random_ids,
    generate_prose,
    with_conflicting_columns,
)


def _generate_texts(seed, n_clean, n_junk):
    rng = random.Random(seed)
    clean = [
        generate_prose(rng, rng.randint(60, 400), rng.choice(list(SYLLABLES)))
        for _ in range(n_clean)
    ]
    return clean + [generate_junk(rng, rng.choice(JUNK_KINDS)) for _ in range(n_junk)]


@pytest.mark.parametrize("good", [400, 850])
def test_estimates_prior_and_classifies_unseen_texts_without_negative_labels(
    spark, good
):
    docs = documents(spark, enumerate(_generate_texts(7, good, 1000 - good)))
    classifier = QualityClassifier.fit(
        docs, docs.where("doc_id < 200"), max_examples=800
    )
    assert classifier.prior == pytest.approx(good / 1000, abs=0.02)
    scored = classifier.score(
        documents(spark, enumerate(_generate_texts(8, 200, 200)))
    ).collect()
    assert np.mean([(row.score >= 0.3) == (row.doc_id < 200) for row in scored]) >= 0.99


def test_keeps_heavily_duplicated_unlabelled_clean_text(spark):
    texts = _generate_texts(7, 400, 100)
    docs = documents(spark, enumerate(texts + [texts[399]] * 500))
    classifier = QualityClassifier.fit(docs, docs.where("doc_id < 200"))
    assert classifier.prior == pytest.approx(0.8, abs=0.02)
    assert classifier.keep_good(docs, 0.3).count() == 900


def test_risk_is_non_negative_and_gradient_matches_finite_differences():
    positives = np.array([[1.0, 2.0], [1.0, 3.0]])
    unlabelled = np.array([[1.0, 2.0], [1.0, -9.0]])
    # Half of the unlabelled rows are predicted positive, fewer than a prior of 0.9 implies.
    clipped_risk, _ = non_negative_risk(
        np.array([0.0, 50.0]), positives, unlabelled, 0.9
    )
    assert clipped_risk == pytest.approx(0)
    weights = np.array([0.1, 0.3])
    for prior in (0.2, 0.9):
        risk, gradient = non_negative_risk(weights, positives, unlabelled, prior)
        perturbed = weights + np.eye(2) * 1e-7
        perturbed_risks = [
            non_negative_risk(w, positives, unlabelled, prior)[0] for w in perturbed
        ]
        assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
            gradient, rel=1e-4
        )


def test_scores_all_edge_case_rows(spark):
    texts = _generate_texts(9, 60, 10)
    rows = [
        *assign_random_ids(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (None, texts[0]),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "features", "trusted"
    )
    positive_docs = documents(spark, [row for row in rows if row[1] in texts[:40]] * 2)
    classifier = QualityClassifier.fit(docs, positive_docs)
    scored = classifier.score(docs).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in scored)
    assert scores[None] == scores[""] < 0.3 < scores[texts[0]]
    assert {row.score for row in classifier.keep_good(docs, 0.3).collect()} == {"mine"}


def test_score_defaults_to_half_without_positive_examples(spark):
    empty_docs = documents(spark, [])
    classifier = QualityClassifier.fit(empty_docs, empty_docs)
    assert classifier.score(empty_docs).collect() == []
    assert classifier.score(documents(spark, [(1, "a")])).first().score == 0.5
