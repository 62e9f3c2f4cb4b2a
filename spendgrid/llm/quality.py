"""Learned decision lists over text statistics.

Sequential covering learns one rule after another: a rule grows by threshold conditions that best
separate the bad texts not yet covered, then is pruned on rows held back from growing. The result
is an ordered list of conjunctions that reads as plain conditions and runs as one conditional
expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may test, made from the statistics.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_share": "try_divide(n_repeat_words, n_words)",
    "n_dup_lines": "n_dup_lines",
}


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """The ``STATISTICS`` of a text. Words are separated by ASCII white space."""
    text = text or ""
    words = text.encode().split()
    lines = Counter(line for line in text.split("\n") if line.strip("\t\n\v\f\r "))
    return (len(words), len(text) - sum(map(text.count, "\t\n\v\f\r ")), sum(map(text.count, SYMBOLS)),
            lines.total() - len(lines), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= repeated
    return int(covered.sum())


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``STATISTICS`` (long) of ``text`` added; null texts have zeros."""
    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS)

    return (docs.drop(*STATISTICS, "__statistics").withColumn("__statistics", statistics(text))
            .select("*", "__statistics.*").drop("__statistics"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _best_condition(rows: pd.DataFrame, bad: np.ndarray) -> Condition | None:
    """The condition of the highest information gain over bad rows that it keeps."""
    best, gain, base = None, 1e-9, np.log2(max(bad.mean(), 1e-12))
    for feature in rows:
        order = np.argsort(rows[feature].to_numpy(), kind="stable")
        values, hits = rows[feature].to_numpy()[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            p = hits[-1] - hits[cuts] if above else hits[cuts]
            size = len(values) - 1 - cuts if above else cuts + 1
            gains = p * (np.log2(np.maximum(p, 1e-12) / size) - base)
            if len(gains) and gains.max() > gain:
                k = int(gains.argmax())
                gain, cut = float(gains[k]), cuts[k]
                best = Condition(feature, above, float(values[cut] + values[cut + 1]) / 2)
    return best


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, min_rows: int = 5, min_precision: float = 0.8,
                max_conditions: int = 4) -> list[Rule]:
    """Rules that cover bad rows, in the order they were learned.

    Every third row is held back for pruning. A rule counts only if it covers ``min_rows`` bad
    rows in all and if ``min_precision`` of what it covers among the rows held back is bad.
    """
    rules: list[Rule] = []
    held_back = np.arange(len(rows)) % 3 == 2
    left = np.ones(len(rows), bool)
    while bad[left].sum() >= min_rows:
        rule: Rule = ()
        inside = left & ~held_back
        while len(rule) < max_conditions and 0 < bad[inside].sum() < inside.sum():
            condition = _best_condition(rows[inside], bad[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.holds(rows)

        def precision(size: int) -> float:
            covered = _covered(rule[:size], rows) & left & held_back
            return (bad[covered].sum() + 1) / (covered.sum() + 2)

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=precision)]
        covered = _covered(rule, rows) & left
        if bad[covered].sum() < min_rows or bad[covered & held_back].sum() < min_precision * (covered & held_back).sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_decision_list(labelled: DataFrame, text: str = "text", good: str = "quality") -> list[Rule]:
    """Rules for bad texts from rows labelled good (1) or bad (0); other labels are ignored.

    The statistics of all rows are learned from together, so pass a bounded sample, such as
    ``labels.labelled_sample`` gives. Texts without words are left out. Without bad rows there
    are no rules.
    """
    rows = labelled.where(F.col(good).isin(0, 1)).select(F.col(text).alias("text"), F.col(good).alias("good"))
    stats = (with_statistics(rows).where("n_words > 0")
             .select("good", *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()]).toPandas()
             .sort_values(["good", *FEATURES], ignore_index=True))
    return learn_rules(stats[list(FEATURES)], stats["good"].to_numpy() == 0)


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a row with ``STATISTICS`` meets; 0 for none."""
    number = F.lit(0)
    for k, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        number = F.when(met, k).otherwise(number)
    return number
