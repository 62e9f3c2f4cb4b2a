"""Toxicity classifier that does not learn from mere mentions of a group.

A logistic regression over words and word beginnings. Labelled texts that mention an identity
term are also scored with the term swapped for others of its kind; training penalises any change
of the score, so a group that is often insulted in the training data does not make a neutral
sentence about it toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms of one line are swapped for each other.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
    women men girls boys
    woman man girl boy
    muslims christians jews hindus buddhists atheists catholics
    muslim christian jewish hindu buddhist atheist catholic
    black white asian latino african european arab indian
    gay lesbian straight bisexual transgender queer heterosexual
    immigrants refugees foreigners locals citizens
    disabled blind deaf autistic
    old young elderly
    frauen männer
    muslime christen juden
    ausländer flüchtlinge einheimische
    femmes hommes
    musulmans chrétiens juifs
    étrangers réfugiés
    mujeres hombres
    musulmanes cristianos judíos
    extranjeros refugiados
""".strip().splitlines())

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5)


def text_features(words: set[str]) -> set[str]:
    """The distinct words and, marked by a hyphen, their first letters."""
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in _STEMS))


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...]) -> list[set[str]]:
    """The words of the text after swapping each identity term for the next of its kind."""
    return [words - {term} | {group[(i + 1) % len(group)]}
            for group in groups for i, term in enumerate(group) if term in words and len(group) > 1]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & text_features(words_of(text))
        return float(1 / (1 + np.exp(-self.bias - sum(self.weights[f] for f in sorted(known)))))


#: Sparse rows: the number of the row and of the feature for every feature that is there.
Sparse = tuple[np.ndarray, np.ndarray]


def train(features: Sparse, labels: np.ndarray, removed: Sparse, added: Sparse, swaps: int, size: int,
          fairness: float, ridge: float = 1e-3, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression over ``size`` features, by gradient descent (Adam).

    ``removed`` and ``added`` have what each of ``swaps`` swaps takes out and puts in. The loss
    is the mean log loss with both classes weighing the same, plus ``fairness`` times the mean
    squared change of the score's logit over all swaps, plus ``ridge`` times the squared weights.
    """
    (row, column), (out_row, out_column), (in_row, in_column) = features, removed, added
    toxic = labels == 1
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    weights = np.zeros(size + 1)  # the bias is last
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logit = np.bincount(row, weights[column], len(labels)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic)
        gradient = np.append(np.bincount(column, error[row], size) + ridge * weights[:-1], error.sum())
        if swaps:
            change = (np.bincount(in_row, weights[in_column], swaps)
                      - np.bincount(out_row, weights[out_column], swaps)) * 2 * fairness / swaps
            gradient[:-1] += np.bincount(in_column, change[in_row], size) - np.bincount(out_column, change[out_row], size)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic",
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 10.0,
                 max_features: int = 20_000) -> ToxicityModel:
    """Learns from rows labelled toxic (1) or not (0); other labels are ignored.

    The features of all rows are trained on together, so pass a bounded sample, such as
    ``labels.labelled_sample`` gives. Features are the ``max_features`` whose share among toxic
    and other texts differs most, beyond chance. Without toxic rows every score is low.
    """
    sample = (labelled.where(F.col(label).isin(0, 1))
              .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for t, toxic in zip(batch["text"], batch["label"]):
                found[toxic].update(text_features(words_of(t)))
        for toxic, counts in enumerate(found):
            yield pd.DataFrame({"feature": list(counts), "toxic": [n * toxic for n in counts.values()],
                                "n": list(counts.values())})

    n_rows, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    expected = F.col("n") * n_toxic / max(1, n_rows)
    surprise = (F.col("toxic") - expected) ** 2 / expected
    chosen = (sample.mapInPandas(count, "feature string, toxic long, n long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
              .where((F.col("n") >= 3) & (surprise > 10) if n_toxic else F.lit(False))
              .orderBy(surprise.desc(), "feature").limit(max_features))
    names = [r["feature"] for r in chosen.select("feature").collect()]
    number = {name: i for i, name in enumerate(names)}

    def numbered(words: set[str]) -> list[int]:
        return sorted(number[f] for f in number.keys() & text_features(words))

    @F.pandas_udf("features array<int>, removed array<array<int>>, added array<array<int>>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        out = []
        for words in map(words_of, texts):
            own = numbered(words)
            others = [numbered(s) for s in swapped(words, identity_terms)]
            out.append((own, [sorted({*own} - {*o}) for o in others], [sorted({*o} - {*own}) for o in others]))
        return pd.DataFrame(out, columns=["features", "removed", "added"])

    encoded = (sample.select("label", F.xxhash64("text").alias("order"), encode("text").alias("e"))
               .select("order", "label", "e.*").orderBy("order", "label").toArrow().combine_chunks())
    removed, added = (pc.list_flatten(encoded[c]) for c in ("removed", "added"))
    weights, bias = train(_sparse(encoded["features"]), encoded["label"].to_numpy(), _sparse(removed), _sparse(added),
                          len(removed), len(names), fairness)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def _sparse(rows: pa.ChunkedArray) -> Sparse:
    return (pc.list_parent_indices(rows).to_numpy().astype(np.int64), pc.list_flatten(rows).to_numpy().astype(np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` added: 0 to 1, higher for texts that are likelier toxic. Null
    texts are scored like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(text))
