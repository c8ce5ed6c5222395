"""Rule-based quality filtering as a short-circuit cascade.

A text is rejected by the first rule it fails, and later rules are skipped. Rules are ordered by
rejections per unit of cost, both measured on a sample. The order affects the run time and which
rule is reported, but never whether a text is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerwatch.llm.frames import Batches, map_batches, with_text_results
from peerwatch.llm.spans import text_blocks
from peerwatch.llm.text_measures import TextMeasures

_TIMING_TASKS = 8
_TRIALS_SCHEMA = pa.schema(
    {"seconds": pa.list_(pa.float64()), "verdicts": pa.list_(pa.list_(pa.bool_()))}
)


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a boolean rejection mask for a block of texts."""

    name: str
    rejects: Callable[[TextMeasures], np.ndarray]


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Thresholds adapted from Rae et al., "Scaling Language Models" (2021), loose enough for prose in
# any space-delimited language.
PROSE_RULES = (
    Rule("too_short", lambda text: text.n_words < MIN_WORDS),
    Rule(
        "repetitive",
        lambda text: 100 * text.n_repeat_words > MAX_REPEATED_PERCENT * text.n_words,
    ),
    Rule("short_words", lambda text: text.word_chars < 2 * text.n_words),
    Rule("long_words", lambda text: text.word_chars > 15 * text.n_words),
    Rule("symbols", lambda text: text.n_symbols > 0.25 * text.n_words),
    Rule("shouting", lambda text: text.n_capitals > 0.5 * text.n_letters),
    Rule("digits", lambda text: text.n_digits > 0.4 * text.word_chars),
    Rule("few_lettered_words", lambda text: text.n_lettered_words < 0.7 * text.n_words),
    Rule("one_word_dominates", lambda text: text.n_top_word > 0.3 * text.n_words),
    Rule("repeated_lines", lambda text: text.n_dup_lines > 0.7 * text.n_lines),
    Rule(
        "bullet_list",
        lambda text: text.n_bullet_lines > np.maximum(0.9 * text.n_lines, 5),
    ),
)


@dataclass(frozen=True)
class Cascade:
    """A sequence of quality rules, evaluated in order.

    `reported` lists the `TextMeasures` properties to return for every text. They are always
    computed, so rules can reuse them at no extra cost.
    """

    rules: Sequence[Rule] = PROSE_RULES
    reported: Sequence[str] = ("n_words",)

    def ordered_for(self, docs: DataFrame, sample_rows: int = 4000) -> "Cascade":
        """Profile the rules on about `sample_rows` texts and order them by rejections per cost.

        The order is unchanged if the input is empty.
        """
        fraction = min(1.0, sample_rows / max(docs.count(), 1))
        sample = docs.select("text").sample(fraction, seed=0).repartition(_TIMING_TASKS)
        trials = map_batches(sample, self._try_all_rules, _TRIALS_SCHEMA).collect()
        if not trials:
            return self
        seconds = np.sum([trial.seconds for trial in trials], axis=0)
        pattern_counts = Counter(
            tuple(pattern) for trial in trials for pattern in trial.verdicts
        )
        return replace(
            self,
            rules=[self.rules[i] for i in optimize_rule_order(seconds, pattern_counts)],
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add the reported measures, `kept` and `rejected_by` (the rule name) to every row.

        Existing columns with these names are replaced. A null text is treated as empty. Only the
        text is read, so null ids and duplicate rows pass through. Empty input gives empty output.
        """
        columns = dict.fromkeys(self.reported, pa.int64())
        schema = pa.schema({**columns, "kept": pa.bool_(), "rejected_by": pa.string()})
        return with_text_results(docs, self.judge, schema)

    def judge(self, texts: pa.Array) -> dict:
        """Evaluate the rules on one block of texts and return the columns that `apply` adds."""
        measures = TextMeasures(texts)
        report = self._report(measures)
        remaining = np.arange(len(texts))
        rejected_by = np.full(len(texts), None)
        for rule in self.rules:
            if not len(remaining):
                break
            rejected = rule.rejects(measures)
            if rejected.any():
                rejected_by[remaining[rejected]] = rule.name
                remaining = remaining[~rejected]
                measures = measures.narrowed(~rejected)
        kept = np.isin(np.arange(len(texts)), remaining)
        return {**report, "kept": kept, "rejected_by": rejected_by}

    def _report(self, measures: TextMeasures) -> dict[str, np.ndarray]:
        return {name: getattr(measures, name) for name in self.reported}

    def _try_all_rules(self, batches: Batches) -> Batches:
        for block in text_blocks(batches):
            precomputed = TextMeasures(block["text"])
            self._report(precomputed)
            seconds, masks = [], []
            for rule in self.rules:
                start_time = time.thread_time()
                masks.append(
                    rule.rejects(
                        TextMeasures(precomputed.texts, dict(precomputed.known))
                    )
                )
                seconds.append(time.thread_time() - start_time)
            yield pa.record_batch(
                [[seconds], [np.transpose(masks).tolist()]], schema=_TRIALS_SCHEMA
            )


def optimize_rule_order(
    costs: Sequence[float], pattern_counts: Mapping[tuple[bool, ...], int]
) -> list[int]:
    """Return rule indices by descending rejections per cost, breaking ties by lower cost.

    `pattern_counts` maps each pattern of per-rule rejections to its number of texts. Rules overlap,
    so they are chosen greedily, counting only the texts that pass all earlier rules.
    """
    patterns = np.array(list(pattern_counts))
    remaining_counts = np.array(list(pattern_counts.values()))
    candidates = np.argsort(costs, kind="stable").tolist()
    order = []
    while candidates:
        efficiency = (
            remaining_counts
            @ patterns[:, candidates]
            / np.maximum(np.take(costs, candidates), 1e-9)
        )
        order.append(candidates.pop(int(np.argmax(efficiency))))
        remaining_counts = remaining_counts * ~patterns[:, order[-1]]
    return order
