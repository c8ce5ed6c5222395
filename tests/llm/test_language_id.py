import random
import re

import numpy as np
import pytest

from peerwatch.llm.language_id import Landmarks, LanguageIdentifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


def _extract_char_ngrams(text):
    normalized = " " + re.sub(r"[\W\d_]", " ", text.lower())
    return {
        (normalized + "    ")[i : i + n]
        for i in range(len(normalized) + 1)
        for n in range(1, 5)
    }


def test_kernel_and_ngram_weights_match_ngram_cosine_similarity():
    landmark_texts = ["Abab, cd", "über 12 日本"]
    texts = ["abab cd", "ÜBER", "zzz", "", "日本 ab"]
    landmarks = Landmarks.of(landmark_texts)
    expected = [
        [
            len(left & right) / (len(left) * len(right)) ** 0.5
            for right in map(_extract_char_ngrams, landmark_texts)
        ]
        for left in map(_extract_char_ngrams, texts)
    ]
    assert landmarks.kernel(texts) == pytest.approx(np.array(expected), abs=1e-6)
    coefficients = np.array([[1.0, -2.0], [0.5, 3.0]])
    (presence,) = landmarks.presence(texts)
    scores = presence @ landmarks.gram_weights(coefficients)
    assert scores == pytest.approx(expected @ coefficients, abs=1e-5)


def _rows(seed, languages):
    rng = random.Random(seed)
    return [
        (i, generate_prose(rng, rng.randint(8, 200), lang), lang)
        for i, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = _rows(10, ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 15)
    rows += [
        *rows[:5],
        (None, rows[0][1], "aa"),
        (900, "unlabelled", None),
        (901, "123", "digits"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([*rows, (902, None, "aa")], SCHEMA), "place"
    )
    return LanguageIdentifier.fit(docs, examples_per_language=100, n_landmarks=30)


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, identifier):
    assert identifier.languages == ["aa", "bb", "cc"]
    rows = _rows(11, list(SYLLABLES) * 60)
    rng = random.Random(12)
    rows.append(
        (
            -1,
            f"{generate_prose(rng, 12, 'aa')} " * 3000
            + generate_prose(rng, 2000, "cc"),
            "cc",
        )
    )
    predictions = identifier.predict(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [row.doc_id for row in predictions if row.lang_pred != row.lang] == []


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(None, text, None) for text in [*EDGE_CASE_TEXTS, "😀", "\U00010400"]]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "lang_pred"
    )
    predictions = identifier.predict(docs).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert 0 <= row.score <= 1
        assert row.lang_pred in (
            SYLLABLES if any(map(str.isalpha, row.text or "")) else ["und"]
        )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_docs = spark.createDataFrame([], SCHEMA)
    identifier = LanguageIdentifier.fit(empty_docs)
    assert identifier.predict(empty_docs).collect() == []
    unseen_docs = spark.createDataFrame([(1, "a", None)], SCHEMA)
    assert identifier.predict(unseen_docs).first()[3:] == ("und", 0)
