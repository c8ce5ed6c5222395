"""Language identification with a string kernel.

Similarity is the normalized blended-spectrum presence kernel: the number of distinct character
n-grams (lengths 1 to 4) that two texts share, divided by the geometric mean of their distinct
n-gram counts. A few hundred training texts serve as Nyström landmarks, and a one-vs-rest kernel
ridge regression is fitted for each language on the similarities to those landmarks.

Each task computes partial sums of the normal equations, whose size depends on the landmarks and not
on the number of rows. Because the kernel is a dot product, the fitted coefficients reduce to one
weight per n-gram and language, so a batch of texts is scored with a single matrix multiplication.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.arrays import lookup_sorted, find_runs
from peerwatch.llm.frames import Batches, map_batches, uniform, with_text_results
from peerwatch.llm.spans import text_blocks
from peerwatch.operators.relational import filter_not_null, top_n_per_group
from peerwatch.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Texts up to this length are preferred as landmarks, which keeps the model small.
LANDMARK_CHARS = 2000

_LETTER = r"\p{L}"
_LONGEST_GRAM = 4
_MAX_MATRIX_CELLS = 1 << 22
_FITTING_TASKS = 12
_SUMS_SCHEMA = pa.schema({"sums": pa.binary()})
_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


def _build_case_folding_table() -> np.ndarray:
    """Map UTF-16 code units to lowercase for letters, marks and surrogates, or else to a space."""
    characters = map(chr, range(1 << 16))
    folded = (
        (
            char.lower()[0]
            if unicodedata.category(char).startswith(("L", "M", "Cs"))
            else " "
        )
        for char in characters
    )
    return np.fromiter(map(ord, folded), np.uint16)


def _ngram_spectrum(text: str, folding: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct n-grams of the full text, each packed into an integer.

    Shorter n-grams are prefixes of the longest ones, so a single sort covers all lengths.
    """
    padded = f" {text}{' ' * _LONGEST_GRAM}".encode("utf-16-le")
    code_units = folding[np.frombuffer(padded, "<u2")].astype(">u2")
    windows = np.ndarray(
        len(code_units) - _LONGEST_GRAM + 1, ">u8", code_units, strides=(2,)
    )
    ngrams = np.sort(windows.astype(np.uint64))
    by_length = []
    for _ in range(_LONGEST_GRAM):
        ngrams = ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]
        by_length.insert(0, ngrams)
        ngrams = ngrams >> 16
    return np.concatenate(by_length)


@dataclass(frozen=True)
class Landmarks:
    """The sorted n-gram vocabulary of the landmark texts, with each landmark's indices into it."""

    folding: np.ndarray
    grams: np.ndarray
    members: Sequence[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Landmarks":
        folding = _build_case_folding_table()
        spectra = [_ngram_spectrum(text, folding) for text in texts]
        vocab = np.sort(np.concatenate(spectra))
        vocab = vocab[find_runs(vocab)[0]]
        return cls(
            folding,
            vocab,
            [lookup_sorted(vocab, ngrams).astype(np.int32) for ngrams in spectra],
        )

    def presence(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield n-gram presence matrices of bounded size.

        Each row is a text's L2-normalized presence vector, restricted to the landmark vocabulary.
        """
        batch_size = _MAX_MATRIX_CELLS // len(self.grams) + 1
        for start in range(0, len(texts), batch_size):
            batch = texts[start : start + batch_size]
            matrix = np.zeros((len(batch), len(self.grams)), np.float32)
            for row, text in zip(matrix, batch):
                indices = lookup_sorted(self.grams, _ngram_spectrum(text, self.folding))
                row[indices[indices >= 0]] = len(indices) ** -0.5
            yield matrix

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the similarity of each text to each landmark."""
        transposed = (np.ascontiguousarray(matrix.T) for matrix in self.presence(texts))
        blocks = [
            [
                rows[indices].sum(axis=0, dtype=np.float64) * len(indices) ** -0.5
                for indices in self.members
            ]
            for rows in transposed
        ]
        return np.hstack(blocks).T

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute n-gram weights such that `presence @ weights` equals `kernel @ coefficients`."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]))
        for indices, row in zip(self.members, coefficients):
            weights[indices] += row * len(indices) ** -0.5
        return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one column of n-gram weights per language, in alphabetical order."""

    languages: Sequence[str]
    landmarks: Landmarks
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples_per_language: int = 2500,
        n_landmarks: int = 256,
        ridge: float = 0.01,
    ) -> "LanguageIdentifier":
        """Fit on the `text` and `lang` of about `examples_per_language` rows per language.

        Rows are sampled by a hash of `doc_id` and text, then deduplicated. Rows with a null
        language or no letters are ignored; if none remain, the model always predicts `und`.
        """
        languages, sample = _sample_training_docs(docs, examples_per_language)
        order_by = [F.greatest(F.length("text"), F.lit(LANDMARK_CHARS)), "lot"]
        landmarks_per_lang = -(-n_landmarks // max(len(languages), 1))
        selected = top_n_per_group(
            sample, ["lang"], order_by, landmarks_per_lang, "place"
        ).select("text")
        texts = sorted(row.text for row in selected.collect())
        landmarks = Landmarks.of(texts or [""])
        if not texts:
            return cls(
                [UNDETERMINED], landmarks, landmarks.gram_weights(np.zeros((1, 1)))
            )

        accumulate = partial(_accumulate_normal_equations, landmarks, languages)
        partial_sums = map_batches(
            sample.repartition(_FITTING_TASKS), accumulate, _SUMS_SCHEMA
        ).collect()
        sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
            len(texts), -1
        )
        gram_matrix, rhs = np.hsplit(sums, [len(texts)])
        # Use least squares because duplicate landmarks make the system singular.
        lhs = gram_matrix + ridge * landmarks.kernel(texts)
        coefficients, *_ = np.linalg.lstsq(lhs, rhs, rcond=1e-12)
        return cls(languages, landmarks, landmarks.gram_weights(coefficients))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` to every row, replacing existing columns with those names.

        The score is the highest regression output, clipped to [0, 1]; ties go to the first
        language. A null text or one without letters gets `und` and a score of 0. Predictions use
        the full text and no other column, so null ids and duplicate rows pass through.
        """
        return with_text_results(docs, self._predict_block, _PREDICTIONS_SCHEMA)

    def _predict_block(self, texts: pa.Array) -> dict:
        texts = texts.fill_null("")
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        matrices = self.landmarks.presence(texts.to_pylist())
        scores = np.vstack([matrix @ self.weights for matrix in matrices]).astype(
            np.float64
        )
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": np.where(has_letter, scores.max(axis=1).clip(0, 1), 0),
        }


def _sample_training_docs(
    docs: DataFrame, per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the languages with valid examples and a materialized sample stratified by language.

    Rare languages are not downsampled.
    """
    labeled = filter_not_null(docs, "lang").select(
        "lang", "text", uniform("doc_id", "text").alias("lot")
    )
    lang_counts = materialize(labeled.groupBy("lang").count(), "languages")
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    is_sampled = F.col("lot") * F.col("count") < per_language
    sampled = labeled.join(F.broadcast(lang_counts), "lang").where(is_sampled)
    valid = (
        sampled.where(F.col("text").rlike(_LETTER))
        .select("lang", "text", "lot")
        .distinct()
    )
    sample = materialize(valid, "language-sample")
    return (
        sorted(row.lang for row in sample.select("lang").distinct().collect()),
        sample,
    )


def _accumulate_normal_equations(
    landmarks: Landmarks, languages: Sequence[str], batches: Batches
) -> Batches:
    """Sum [K'K | K'Y] over one partition, for kernel matrix K and one-hot language labels Y."""
    n_landmarks = len(landmarks.members)
    sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
    for block in text_blocks(batches):
        kernel = landmarks.kernel(block["text"].to_pylist())
        targets = np.eye(len(languages))[
            pc.index_in(block["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch([[sums.tobytes()]], schema=_SUMS_SCHEMA)
