"""Heuristic quality rules, run as a short-circuit cascade ordered to minimize cost.

Each rule is evaluated only on texts that passed all earlier rules. The order affects runtime and
the reported rejection reason, but never whether a text is kept.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from songwire.llm import corpus
from songwire.llm.text_measures import (
    Batch,
    Measure,
    n_capitals,
    n_dup_lines,
    n_letter_words,
    n_lines,
    n_repeat_words,
    n_stutters,
    n_symbols,
    n_words,
    word_chars,
)
from songwire.llm.texts import as_struct, iter_chunks, apply_text_udf, sanitize_text

_TEXTS_PER_TRIAL = 500


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Batch], np.ndarray]

    @classmethod
    def above(
        cls, name: str, numerator: Measure, percent: int, denominator: Measure
    ) -> "Rule":
        return cls(
            name, lambda batch: 100 * batch[numerator] > percent * batch[denominator]
        )

    @classmethod
    def below(
        cls, name: str, numerator: Measure, percent: int, denominator: Measure
    ) -> "Rule":
        return cls(
            name, lambda batch: 100 * batch[numerator] < percent * batch[denominator]
        )


RULES = (
    Rule("too_short", lambda batch: batch[n_words] < 10),
    Rule.above("repeated_passages", n_repeat_words, 20, n_words),
    Rule.above("repeated_lines", n_dup_lines, 50, n_lines),
    Rule.above("stuttering", n_stutters, 30, n_words),
    Rule.above("symbols", n_symbols, 10, n_words),
    Rule.above("shouting", n_capitals, 50, word_chars),
    Rule.below("few_letters", n_letter_words, 70, n_words),
    Rule.below("short_words", word_chars, 200, n_words),
    Rule.above("long_words", word_chars, 2000, n_words),
)


@dataclass(frozen=True)
class Cascade:
    """``rules`` in evaluation order, and the measures to ``report`` for every text."""

    rules: Sequence[Rule] = RULES
    report: Sequence[Measure] = ()

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the reported measures and ``rejected_by`` (null for kept texts)."""
        fields = [f"{measure.__name__} BIGINT" for measure in self.report]
        return apply_text_udf(
            self._judge, text, ", ".join([*fields, "rejected_by STRING"])
        )

    def trial(self, texts: pa.Array) -> pa.RecordBatch:
        """Profile each rule's CPU time and rejections. Reported measures always run, so are untimed."""
        batch = Batch(texts)
        self._reported(batch)
        seconds, rejected = [], []
        for rule in self.rules:
            batch_copy = batch.take(np.arange(len(batch)))
            start_time = time.thread_time()
            rejected.append(rule.rejects(batch_copy).tolist())
            seconds.append(time.thread_time() - start_time)
        return pa.record_batch({"seconds": [seconds], "rejected": [rejected]})

    def _reported(self, batch: Batch) -> dict[str, np.ndarray]:
        return {measure.__name__: batch[measure] for measure in self.report}

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        batch = Batch(texts)
        remaining_indices = np.arange(len(texts))
        reported = self._reported(batch)
        rejected_by = np.full(len(texts), None)
        for rule in self.rules:
            rejected = rule.rejects(batch)
            rejected_by[remaining_indices[rejected]] = rule.name
            if rejected.all():
                break
            if rejected.any():
                batch = batch.take(np.flatnonzero(~rejected))
                remaining_indices = remaining_indices[~rejected]
        return as_struct(**reported, rejected_by=pa.array(rejected_by, pa.string()))


def tune_cascade(cascade: Cascade, docs: DataFrame, sample_size: int) -> Cascade:
    """Reorder the cascade by profiling each rule on about ``sample_size`` rows of ``docs``."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield cascade.trial(chunk["text"])

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    profiles = (
        docs.sample(fraction, seed=0)
        .select(sanitize_text(corpus.text()).alias("text"))
        .repartition(max(1, sample_size // _TEXTS_PER_TRIAL))
        .mapInArrow(
            profile_partition, "seconds ARRAY<DOUBLE>, rejected ARRAY<ARRAY<BOOLEAN>>"
        )
        .collect()
    )
    if not profiles:
        return cascade
    seconds = np.sum([profile.seconds for profile in profiles], axis=0)
    rejected = np.hstack([profile.rejected for profile in profiles])
    return Cascade(
        [cascade.rules[i] for i in order_rules_by_efficiency(seconds, rejected)],
        cascade.report,
    )


def order_rules_by_efficiency(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Order rules by rejections per unit cost, given a ``rejected`` mask of shape (rules, texts).

    Rules overlap, so each is scored only on the texts that passed the preceding rules
    (Babu et al., "Adaptive ordering of pipelined stream filters", 2004). Lower cost breaks ties.
    """
    costs = np.maximum(seconds, 1e-9)
    pending_rules = np.argsort(costs, kind="stable").tolist()
    order = []
    remaining_mask = np.ones(rejected.shape[1], bool)
    while pending_rules:
        efficiency = rejected[:, remaining_mask].sum(axis=1) / costs
        order.append(pending_rules.pop(int(np.argmax(efficiency[pending_rules]))))
        remaining_mask &= ~rejected[order[-1]]
    return order


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Return ``doc_id``, the ``report`` measures, ``rejected_by`` and ``kept`` for each input row.

    Every text is evaluated in full without a shuffle; the sample only determines the rule order.
    That order depends on timings, so ``rejected_by`` may vary between runs for a text that fails
    several rules. Null text is treated as empty. Null and duplicate ids are passed through, and
    empty input returns an empty result.
    """
    cascade = tune_cascade(Cascade(rules, report), docs, sample_size)
    evaluated = corpus.documents(docs).select(
        "doc_id", cascade.verdict("text").alias("verdict")
    )
    return evaluated.selectExpr(
        "doc_id", "verdict.*", "verdict.rejected_by IS NULL AS kept"
    )
