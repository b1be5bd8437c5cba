"""Readable quality rules, learned from labelled documents by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown on two thirds of the
examples by information gain and pruned on the rest (Cohen, "Fast Effective Rule Induction", 1995).
The examples that it covers are then set aside and the next rule is learned. The list becomes one
``CASE`` expression, so applying it is a scan without a shuffle and without Python.
"""

import operator
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.corpus import clean_text, sample_labelled_documents
from wearline.llm.text_statistics import STATISTICS, statistic, text_counts

# A gap of this many standard deviations of the good examples is as safe as any wider one.
_SUFFICIENT_MARGIN = 10
# An example this far from every good one is not just a good one with a wrong label.
_OUTLIER_MARGIN = 3


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Two fixed checks, then ``rules`` in order. The first that applies rejects the document."""

    rules: tuple[Rule, ...] = ()
    min_words: int = 20
    max_repeat_percent: int = 30

    def base_failure(self, counts: Column) -> Column:
        """The fixed check that a text fails, or null."""
        repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        too_short = counts["n_words"] < self.min_words
        return F.when(too_short, "too few words").when(repetitive, "repeats itself")

    def rejection(self, counts: Column) -> Column:
        """The wording of the first check or rule that rejects a text, or null."""
        reason = self.base_failure(counts)
        for rule in self.rules:
            tests = (
                condition.holds(statistic(counts, condition.statistic))
                for condition in rule
            )
            reason = reason.when(
                reduce(operator.and_, tests), " and ".join(map(str, rule))
            )
        return reason


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    start: DecisionList = DecisionList(),
    sample_size: int = 20_000,
    min_support: int = 3,
) -> DecisionList:
    """Extend ``start`` with rules for the documents of ``label`` 0 that it lets pass.

    At most ``sample_size`` labelled documents are used, and only their statistics are collected.
    A rule must cover ``min_support`` bad examples, unless those it covers lie far from every good
    one. Without examples of both kinds, no rule is added.
    """
    counts = F.col("counts")
    examples = (
        _with_counts(sample_labelled_documents(docs, labels, sample_size), "counts")
        .filter(start.rejection(counts).isNull())
        .select(
            "label",
            F.xxhash64("doc_id"),
            *(statistic(counts, name) for name in STATISTICS),
        )
    )
    table = np.array(sorted(examples.collect()), float).reshape(-1, 2 + len(STATISTICS))
    learned = learn_covering_rules(table[:, 2:], table[:, 0] == 0, min_support)
    return DecisionList(
        (*start.rules, *learned), start.min_words, start.max_repeat_percent
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Per row: ``doc_id``, its text's counts, ``base_failed``, ``kept`` and ``rejected_by``.

    A null or empty text has no words and fails. Repeated rows and rows without an id are judged
    like any other, other columns are ignored, and an empty corpus gives no rows.
    """
    counts = F.col("counts")
    return _with_counts(docs.select("doc_id", "text"), "counts").select(
        "doc_id",
        "counts.*",
        rules.base_failure(counts).isNotNull().alias("base_failed"),
        rules.rejection(counts).isNull().alias("kept"),
        rules.rejection(counts).alias("rejected_by"),
    )


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that :func:`apply_rules` keeps, with all their columns."""
    counts = f"counts_{uuid.uuid4().hex}"
    return (
        _with_counts(docs, counts)
        .filter(rules.rejection(F.col(counts)).isNull())
        .drop(counts)
    )


def _with_counts(docs: DataFrame, name: str) -> DataFrame:
    """As a generator's output, the counts are not copied into every filter that uses them."""
    return docs.withColumn(name, F.explode(F.array(text_counts(clean_text()))))


def learn_covering_rules(
    values: np.ndarray, bad: np.ndarray, min_support: int
) -> list[Rule]:
    """Rules that cover the ``bad`` rows of ``values``, which has a column per statistic."""
    rules = []
    while bad.any():
        held_back = np.arange(len(bad)) % 3 == 2
        grown = _grow_rule(values[~held_back], bad[~held_back])
        rule = _prune_rule(grown, values[held_back], bad[held_back])
        covered = _coverage_mask(rule, values)
        caught = (covered & bad).sum()
        if not rule or 2 * caught <= covered.sum():
            break
        if caught < min_support and not _covers_only_outliers(
            rule, values[covered], values[~bad]
        ):
            break
        rules.append(rule)
        values, bad = values[~covered], bad[~covered]
    return rules


def _covers_only_outliers(rule: Rule, covered: np.ndarray, good: np.ndarray) -> bool:
    column = STATISTICS.index(rule[0].statistic)
    sign = 1 if rule[0].above else -1
    gap = (sign * covered[:, column]).min() - (sign * good[:, column]).max()
    return gap > _OUTLIER_MARGIN * good[:, column].std()


def _coverage_mask(rule: Sequence[Condition], values: np.ndarray) -> np.ndarray:
    tests = (test.holds(values[:, STATISTICS.index(test.statistic)]) for test in rule)
    return reduce(operator.and_, tests, np.ones(len(values), bool))


def _grow_rule(values: np.ndarray, bad: np.ndarray) -> Rule:
    """Add the best condition until no good example is covered or none gains anything."""
    rule = []
    while (
        bad.any() and not bad.all() and (condition := _find_best_condition(values, bad))
    ):
        rule.append(condition)
        covered = _coverage_mask([condition], values)
        values, bad = values[covered], bad[covered]
    return tuple(rule)


def _find_best_condition(values: np.ndarray, bad: np.ndarray) -> Condition | None:
    """The threshold of greatest gain, weighted by how wide a gap between examples it lies in.

    A threshold that only just clears the good examples would reject unseen good documents.
    """
    best, best_merit = None, 1e-9
    for name, column in zip(STATISTICS, values.T):
        levels, level_of = np.unique(column, return_inverse=True)
        if len(levels) < 2:
            continue
        all_below = np.cumsum(np.bincount(level_of))[:-1]
        bad_below = np.cumsum(np.bincount(level_of, bad))[:-1]
        gaps = np.diff(levels)
        clearance = gaps / np.maximum(column[~bad].std(), gaps / _SUFFICIENT_MARGIN)
        sides = (False, bad_below, all_below), (
            True,
            bad.sum() - bad_below,
            len(bad) - all_below,
        )
        for above, caught, covered in sides:
            gains = caught * np.log2(np.maximum(caught, 1) / covered / bad.mean())
            merits = gains * (1 + clearance)
            if merits[cut := merits.argmax()] > best_merit:
                best = Condition(name, above, float(levels[cut : cut + 2].mean()))
                best_merit = merits[cut]
    return best


def _prune_rule(rule: Rule, values: np.ndarray, bad: np.ndarray) -> Rule:
    """Drop final conditions while that does no harm on examples that the rule has not seen."""

    def worth(conditions: Rule) -> float:
        covered = _coverage_mask(conditions, values)
        return ((covered & bad).sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[: length + 1] for length in range(len(rule))), key=worth, default=()
    )
