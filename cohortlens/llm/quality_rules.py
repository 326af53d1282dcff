"""Learn readable quality rules from labelled documents and apply them.

The rules form a decision list.  Sequential covering learns it: a rule grows
by adding the threshold on one statistic that best separates poor documents
from good ones, is pruned on rows held back from growing, and is kept if it is
precise there; the rows it covers are then set aside and the next rule is
learned.  The result is an ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.labelled import FEATURES, PASSING, drop_features, with_features
from cohortlens.llm.statistics import COUNTS


@dataclass(frozen=True)
class Condition:
    """One threshold: a feature at or below it, or above it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        value = rows[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        covered &= condition.holds(rows)
    return covered


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, max_conditions: int, steps: int) -> Rule:
    """Add the condition of greatest information gain until only poor rows are covered."""
    rule: Rule = ()
    covered = np.ones(len(poor), bool)
    while len(rule) < max_conditions and (covered & ~poor).any():
        before = np.log2(poor[covered].mean())
        best, best_gain = None, 0.0
        for feature, values in rows.items():
            levels = np.unique(np.quantile(values[covered], np.linspace(0, 1, steps)))
            # Half way between two levels, so that rows near either fall on its side.
            for threshold in (levels[1:] + levels[:-1]) / 2:
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    part = covered & condition.holds(rows)
                    hits = int((part & poor).sum())
                    if hits:
                        gain = hits * (np.log2(hits / part.sum()) - before)
                        if gain > best_gain:
                            best, best_gain = condition, gain
        if best is None:
            break
        rule += (best,)
        covered &= best.holds(rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Drop trailing conditions while that doesn't lower the rule's worth on held-back rows."""
    def worth(candidate: Rule) -> float:
        covered = _covers(candidate, rows)
        return float((2 * poor[covered] - 1.0).sum() / max(1, covered.sum()))
    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.97,
                min_covered: int = 5, max_rules: int = 12, max_conditions: int = 4,
                steps: int = 33) -> list[Rule]:
    """Learn the rules that mark poor rows, in the order they apply.

    ``rows`` maps each feature to its values.  Every third row is held back
    for pruning.  A rule must be precise both on the rows it grew on and on
    those held back.
    """
    held = np.arange(len(poor)) % 3 == 2
    left = np.ones(len(poor), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grow, check = left & ~held, left & held
        if (poor & grow).sum() < min_covered:
            break
        rule = _grow({k: v[grow] for k, v in rows.items()}, poor[grow], max_conditions, steps)
        rule = _prune(rule, {k: v[check] for k, v in rows.items()}, poor[check])
        covered = _covers(rule, rows) & left if rule else np.zeros(len(poor), bool)
        precise = all(poor[covered & part].mean() >= min_precision if (covered & part).any() else part is check
                      for part in (grow, check))
        if covered.sum() < min_covered or not precise:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The rules as one conditional expression: the number of the first that holds, else NULL."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, number).otherwise(verdict)
    return verdict


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int,
                    failed: Column) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Features and poor marks of at most ``size`` labelled documents, without those that ``failed``.

    The sample is repeatable: the labelled ids with the smallest hashes.
    """
    named = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("_quality"))
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    found = docs.select("doc_id", F.col("text").alias("_text")).join(F.broadcast(chosen), "doc_id")
    rows = with_features(found, F.col("_text")).where(~failed).select("doc_id", "_quality", *FEATURES).toPandas()
    rows = rows.sort_values(["doc_id", *FEATURES])
    return {name: rows[name].to_numpy(float) for name in FEATURES}, rows["_quality"].to_numpy() == 0


def apply_quality_rules(docs: DataFrame, labels: DataFrame, sample_size: int = 10_000,
                        min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Judge every document by two fixed limits and by rules learned from ``labels``.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 for poor).  Adds the counts ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text,
    ``base_failed`` (too few words, or too large a share of them in repeated
    three-word windows), ``rule`` (number of the first learned rule that
    holds, else NULL) and ``kept``.  These replace columns of the same names.

    The rules are learned from documents within the limits, out of at most
    ``sample_size`` labelled ones.  Without
    labels there are no learned rules.  NULL and empty texts have no words and
    fail; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rules = learn_rules(*labelled_sample(docs, labels, sample_size, failed))
    # Columns of the caller that are named like a feature step aside.
    own = {name: f"_own_{name}" for name in docs.columns if name in PASSING}
    judged = with_features(docs.withColumnsRenamed(own), F.col("text")).withColumn("rule", rules_column(rules))
    return (drop_features(judged).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
            .withColumnsRenamed({aside: name for name, aside in own.items()}))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return apply_quality_rules(docs, labels).select("doc_id", *COUNTS, "base_failed", "kept", "rule")
