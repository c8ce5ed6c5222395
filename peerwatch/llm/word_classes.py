"""Exchange clustering: find word classes that maximise the likelihood of a class bigram model.

Based on Martin, Liermann and Ney, "Algorithms for Bigram and Trigram Word Clustering" (1998).
"""

import numpy as np


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate a square matrix of word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def exchange_clusters(
    bigrams: np.ndarray, n_classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Return each word's class, given a bigram count matrix with matching row and column sums.

    Classes are initialised round-robin in descending order of word frequency. Each word is then
    moved in turn to the class that most improves the likelihood, until a full pass gains no more
    than `tolerance` nats per token.
    """
    frequencies = bigrams.sum(axis=1)
    frequency_order = np.argsort(-frequencies, kind="stable")
    classes = np.argsort(frequency_order) % n_classes
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    pass_gain = np.inf
    while pass_gain > tolerance * frequencies.sum() + 1e-6:
        pass_gain = 0.0
        for word in frequency_order[: np.count_nonzero(frequencies)]:
            pass_gain += _reassign_to_best_class(word, bigrams, classes, class_bigrams)
    return classes


def _reassign_to_best_class(
    word: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Update `classes` and `class_bigrams` in place, and return the gain in log-likelihood."""
    old_class = classes[word]
    self_loops = bigrams[word, word]
    outgoing = np.bincount(classes, bigrams[word], len(class_bigrams))
    incoming = np.bincount(classes, bigrams[:, word], len(class_bigrams))
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * outgoing
        class_bigrams[:, class_id] += sign * incoming
        class_bigrams[class_id, class_id] += sign * self_loops

    update_counts(old_class, -1)
    base_terms = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    totals = class_bigrams.sum(axis=1)
    out_deltas = _n_log_n(class_bigrams + outgoing) - base_terms
    in_deltas = _n_log_n(class_bigrams.T + incoming) - base_terms.T
    bigram_deltas = out_deltas + in_deltas
    np.fill_diagonal(
        bigram_deltas,
        _n_log_n(diagonal + outgoing + incoming + self_loops) - base_terms.diagonal(),
    )
    unigram_deltas = _n_log_n(
        totals + incoming + outgoing.sum() + self_loops
    ) - _n_log_n(totals + incoming)
    gains = bigram_deltas.sum(axis=1) - 2 * unigram_deltas
    classes[word] = new_class = (
        gains.argmax() if gains.max() > gains[old_class] else old_class
    )
    update_counts(new_class, 1)
    return gains[new_class] - gains[old_class]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
