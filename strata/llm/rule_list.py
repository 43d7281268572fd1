"""Quality rules learned as a decision list.

Sequential covering finds one rule at a time: a conjunction of thresholds on a
text's statistics that holds for poor texts and hardly any good ones.  A rule
is grown on two thirds of the labelled texts and pruned on the rest; what it
covers is then set aside.  The list becomes one ordered Spark expression.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.statistics import text_statistics
from strata.llm.texts import labelled_texts

#: Labelled texts that a list is learned from at most.
LEARN_ROWS = 20_000
MAX_CONDITIONS = 4
#: Share of poor texts among those that a rule covers, at least.
PRECISION = 0.97
#: Poor texts that a rule covers, at least.
SUPPORT = 5


class Condition(NamedTuple):
    """``feature <= limit`` if ``below``, else ``feature > limit``."""

    feature: str
    below: bool
    limit: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value <= self.limit if self.below else value > self.limit

    def __str__(self) -> str:
        return f"{self.feature} {'<=' if self.below else '>'} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def shares(counts: Column) -> dict[str, Column]:
    """What conditions are about: a text's size and shares in it, 0 where it has no such part."""
    share = lambda part, whole: F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))
    return {
        "words": counts["n_words"].cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "distinct_share": share("n_distinct_words", "n_words"),
        "stutter_share": share("n_stutters", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
    }


def holds(rule: Rule, points: np.ndarray, names: list[str]) -> np.ndarray:
    """Which points meet all conditions."""
    met = np.ones(len(points), bool)
    for c in rule:
        value = points[:, names.index(c.feature)]
        met &= value <= c.limit if c.below else value > c.limit
    return met


def _best_condition(points: np.ndarray, poor: np.ndarray, names: list[str]) -> tuple[float, Condition | None]:
    """The threshold with the highest gain: poor texts kept, times the bits that their share gains."""
    total, n = poor.sum(), len(poor)
    best, found = 1e-9, None
    for k, name in enumerate(names):
        order = np.argsort(points[:, k], kind="stable")
        value, hit = points[order, k], np.cumsum(poor[order])
        cuts = np.flatnonzero(value[1:] > value[:-1])
        for below in (True, False):
            good_hits = hit[cuts] if below else total - hit[cuts]
            size = cuts + 1 if below else n - cuts - 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(good_hits > 0, good_hits * (np.log2(good_hits / size) - np.log2(total / n)), 0)
            if len(gain) and gain.max() > best:
                at = cuts[gain.argmax()]
                best, found = gain.max(), Condition(name, below, float((value[at] + value[at + 1]) / 2))
    return best, found


def _grow(points: np.ndarray, poor: np.ndarray, names: list[str]) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and poor.any() and not poor.all():
        _, condition = _best_condition(points, poor, names)
        if condition is None:
            break
        rule += (condition,)
        inside = holds((condition,), points, names)
        points, poor = points[inside], poor[inside]
    return rule


def _prune(rule: Rule, points: np.ndarray, poor: np.ndarray, names: list[str]) -> Rule:
    """The shortest beginning of the rule with the highest value on rows it wasn't grown on."""

    def value(part: Rule) -> float:
        covered = poor[holds(part, points, names)]
        return (2 * covered.sum() - len(covered)) / (len(covered) + 1)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=value, default=rule)


def learn(points: np.ndarray, poor: np.ndarray, names: list[str]) -> list[Rule]:
    """Rules for poor texts in the order found; rows are split into thirds by position.

    Where a rule is wrong too often, pruned or not, one grown on all rows takes its place.
    """
    rules: list[Rule] = []
    held = np.arange(len(points)) % 3 == 0
    while poor.sum() >= SUPPORT:
        grown = _grow(points[~held], poor[~held], names)
        best = None
        for rule in (_prune(grown, points[held], poor[held], names), grown, _grow(points, poor, names)):
            covered = holds(rule, points, names)
            if rule and poor[covered].sum() >= SUPPORT and poor[covered].mean() >= PRECISION:
                best = rule, covered
                break
        if best is None:
            break
        rules.append(best[0])
        points, poor, held = points[~best[1]], poor[~best[1]], held[~best[1]]
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> list[Rule]:
    """Learn from up to ``rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (1 good, else poor; null isn't learned
    from).  Without labelled texts of both kinds the list is empty.
    """
    texts = labelled_texts(docs, labels.select("doc_id", (F.col("quality") != 1).alias("poor")), "poor", rows)
    placed = texts.select("doc_id", "poor", text_statistics(F.col("text")).alias("counts"))
    names = list(shares(F.col("counts")))
    found = (
        placed.select("doc_id", "poor", *[v.alias(k) for k, v in shares(F.col("counts")).items()])
        .orderBy(F.xxhash64("doc_id"), *names)
        .limit(rows)
        .collect()
    )
    if not found:
        return []
    points = np.array([[row[name] for name in names] for row in found])
    return learn(points, np.array([row["poor"] for row in found]), names)


def rule_number(rules: list[Rule]) -> Column:
    """The place (from 1) of the first rule that the columns of :func:`shares` meet, else null."""
    if not rules:
        return F.lit(None).cast("int")
    met = [reduce(lambda a, b: a & b, [c.column() for c in rule]) for rule in rules]
    chain = F.when(met[0], 1)
    for k, condition in enumerate(met[1:], 2):
        chain = chain.when(condition, k)
    return chain


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Apply fixed limits and then the learned ``rules`` to every text of ``docs`` (doc_id, text).

    Returns for each row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30% of the words in
    repeated 8-word windows), kept, rule (the place of the learned rule that
    rejects it, else null), and ``row``, the whole row of ``docs``.  A null
    text counts as empty and so fails.
    """
    counted = docs.select(F.struct("*").alias("row"), text_statistics(F.col("text")).alias("counts"))
    placed = counted.select("row", "counts", *[v.alias(k) for k, v in shares(F.col("counts")).items()])
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return placed.select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        *[F.col(f"counts.{name}") for name in base],
        failed.alias("base_failed"),
        rule_number(rules).alias("rule"),
        "row",
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
