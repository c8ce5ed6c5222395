"""A text quality classifier trained with positive-unlabelled (PU) learning.

1. Extract language-agnostic surface features from every text.
2. Fit a ranker that separates trusted from unlabelled texts. Nearly all high-scoring unlabelled
   texts are positive, so the ratio of the two tail fractions estimates the class prior. This is the
   best-bin estimator of Garg et al., "Mixture Proportion Estimation and PU Learning" (2021),
   computed over all documents.
3. Train the classifier on a bounded sample of each set by minimising the non-negative risk of Kiryo
   et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerwatch.llm.frames import uniform, unique_column_name, with_text_results
from peerwatch.llm.text_measures import TextMeasures
from peerwatch.operators.relational import join_null_safe, filter_not_null
from peerwatch.sources.scratch import materialize

# L2 regularisation strength, relative to the loss of one trusted example.
RIDGE_PENALTY = 0.3
TRAINING_STEPS = 400
LEARNING_RATE = 0.05
PRIOR_BINS = 200
# Probability that either tail fraction used for the prior falls outside its confidence bound.
PRIOR_CONFIDENCE_DELTA = 0.1


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, with length, character, word and line statistics."""
    measures = TextMeasures(texts)
    chars, words, lines = (
        np.maximum(n, 1)
        for n in (measures.word_chars, measures.n_words, measures.n_lines)
    )
    punctuation = [measures.count_of(marks) for marks in (b".", b",;:", b"!?")]
    char_counts = [
        measures.n_letters,
        measures.n_capitals,
        measures.n_digits,
        measures.n_symbols,
        *punctuation,
    ]
    word_counts = [
        measures.n_lettered_words,
        measures.n_short_words,
        measures.n_repeat_words,
        measures.n_top_word,
    ]
    features = [
        np.log(words),
        words**-0.5,
        np.log(chars / words),
        np.log(words / lines),
        np.log1p(measures.n_distinct_words) / np.log1p(words),
        *(count / chars for count in char_counts),
        *(count / words for count in word_counts),
        *(count / lines for count in (measures.n_dup_lines, measures.n_finished_lines)),
    ]
    return np.stack(features, axis=1).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over each feature's deviation from its typical range in trusted texts.

    `prior` is the estimated fraction of positive (high-quality) texts in the unlabelled set.
    """

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_ids: DataFrame, max_examples: int = 20_000
    ) -> "QualityClassifier":
        """Fit on `docs`, using documents with a `doc_id` in `trusted_ids` as positive examples.

        All of `docs` form the unlabelled set. Weights are fitted on at most `max_examples` texts
        from each set, sampled by hash. Rows and texts are deduplicated so that duplicates cannot
        bias the prior. A null id is never trusted. If there are no trusted texts, as with an empty
        table, the model scores every text 0.5.
        """
        features_df = _build_feature_table(docs, trusted_ids)
        positives = _sample_features(features_df.where("trusted"), max_examples)
        n_features = positives.shape[1]
        if not len(positives):
            return cls(
                np.zeros(n_features),
                np.ones(n_features),
                np.zeros(2 * n_features + 1),
                0.5,
            )
        unlabelled = _sample_features(features_df, max_examples)
        spreads = positives.std(axis=0) + 0.1 * unlabelled.std(axis=0) + 1e-3
        model = cls(
            np.median(positives, axis=0), spreads, np.zeros(2 * n_features + 1), 0.5
        )
        x_positive = model._deviations(positives)
        x_unlabelled = model._deviations(unlabelled)

        # The ranker overestimates its training examples, so estimate the prior on a holdout set.
        x_train = x_positive[::2]
        holdout = positives[1::2] if len(positives) > 1 else positives
        ranker = replace(model, weights=_fit_ridge_ranker(x_train, x_unlabelled))
        prior, threshold = ranker._best_bin(features_df, ranker._margins(holdout))
        initial_weights = ranker.weights - threshold * np.eye(len(ranker.weights))[0]
        return replace(
            model,
            weights=_minimise_risk(x_positive, x_unlabelled, prior, initial_weights),
            prior=prior,
        )

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a quality score from 0 to 1 as `output_col`, replacing any column of that name.

        The score depends only on the full text, so identical texts get identical scores. A null
        text is scored as empty.
        """

        def score_texts(texts: pa.Array) -> dict:
            return {output_col: _sigmoid(self._margins(extract_text_features(texts)))}

        return with_text_results(
            docs, score_texts, pa.schema({output_col: pa.float64()})
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, with their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) >= threshold)
            .drop(score_col)
        )

    def _deviations(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept, then log-scaled z-score excess over +1 and -1."""
        z_scores = (features - self.centres) / self.spreads
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.hstack([np.ones((len(features), 1)), np.log1p(excess)])

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return (self._deviations(features) * self.weights).sum(axis=1)

    def _best_bin(
        self, features_df: DataFrame, trusted_margins: np.ndarray
    ) -> tuple[float, float]:
        """Return the class prior and the margin threshold that minimises its upper bound."""
        edges = np.quantile(
            trusted_margins, np.arange(PRIOR_BINS) / PRIOR_BINS, method="lower"
        )

        @F.arrow_udf("long")
        def assign_bin(features: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(
                    edges, self._margins(_to_feature_matrix(features)), "right"
                )
            )

        counts = np.zeros(PRIOR_BINS + 1)
        for bin_index, count in (
            features_df.groupBy(assign_bin("features")).count().collect()
        ):
            counts[bin_index] = count
        sample_sizes = np.array([counts.sum(), len(trusted_margins) + 1])
        unlabelled_tail = 1 - counts.cumsum()[:-1] / sample_sizes[0]
        trusted_tail = (trusted_margins >= edges[:, None]).sum(axis=1) / sample_sizes[1]
        error_bound = np.sqrt(
            np.log(4 / PRIOR_CONFIDENCE_DELTA) / (2 * sample_sizes)
        ).sum()
        best_bin = np.argmin((unlabelled_tail + error_bound) / trusted_tail)
        return (
            min(1.0, float(unlabelled_tail[best_bin] / trusted_tail[best_bin])),
            edges[best_bin],
        )


def _build_feature_table(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Materialize the distinct `features`, flagged `trusted` if any matching document is."""

    def featurize(texts: pa.Array) -> dict:
        return {"features": list(extract_text_features(texts))}

    schema = pa.schema({"features": pa.list_(pa.float32())})
    features_df = with_text_results(
        docs.select("doc_id", "text"), featurize, schema
    ).drop("text")
    trusted_df = (
        filter_not_null(trusted_ids, "doc_id")
        .select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
    )
    grouped = join_null_safe(features_df, trusted_df, ["doc_id"], "left").groupBy(
        "features"
    )
    return materialize(
        grouped.agg((F.count("trusted") > 0).alias("trusted")), "text-features"
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    n_features = extract_text_features(pa.array([""])).shape[1]
    return features.flatten().to_numpy().reshape(len(features), n_features)


def _sample_features(features_df: DataFrame, limit: int) -> np.ndarray:
    """Sample the rows with the smallest hashes. A prefilter keeps task output close to `limit`."""
    sample_key = uniform("features")
    candidates = features_df.where(
        sample_key < (2 * limit + 100) / max(features_df.count(), 1)
    )
    sample = candidates.orderBy(sample_key).limit(limit).select("features").toArrow()
    return _to_feature_matrix(sample["features"].combine_chunks())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_ridge_ranker(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit ranking weights by ridge regression, with target 1 for positives, -1 for unlabelled."""
    moments = sum(rows.T @ rows / len(rows) for rows in (positives, unlabelled))
    shrinkage = len(positives) ** -0.5 * np.eye(len(moments))
    return np.linalg.solve(
        moments + shrinkage, positives.mean(axis=0) - unlabelled.mean(axis=0)
    )


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient.

    The negative-class loss is the loss on the unlabelled set minus the contribution of its
    positives. The true value cannot be negative, so the sample estimate is clamped at 0.
    """

    def mean_score_and_grad(rows: np.ndarray) -> tuple[float, np.ndarray]:
        scores = _sigmoid(rows @ weights)
        return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)

    (pos_mean, pos_grad), (unl_mean, unl_grad) = mean_score_and_grad(
        positives
    ), mean_score_and_grad(unlabelled)
    risk = prior * (1 - pos_mean)
    grad = -prior * pos_grad
    if unl_mean > prior * pos_mean:
        return risk + unl_mean - prior * pos_mean, grad + unl_grad - prior * pos_grad
    return risk, grad


def _minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to 0, and return the best weights."""
    best_weights = weights
    best_risk = np.inf
    l2_penalty = RIDGE_PENALTY / len(positives)
    moment1, moment2 = np.zeros((2, len(weights)))
    for step in range(1, TRAINING_STEPS + 1):
        risk, grad = non_negative_risk(weights, positives, unlabelled, prior)
        risk = risk + l2_penalty * weights @ weights / 2
        grad = grad + l2_penalty * weights
        if risk < best_risk:
            best_weights, best_risk = weights, risk
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights = weights - LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction
    return best_weights
