"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram binds its letters: their
vectors, rotated by their places, are multiplied. A text bundles its trigrams: their vectors are
added. Texts are compared with the bundle of each language's training texts by cosine.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
#: Characters and trigrams that are handled at a time.
GROUP_CHARS = 500_000
_BLOCK = 4096


@lru_cache(maxsize=20_000)
def letter_vector(code_point: int) -> np.ndarray:
    return (np.random.default_rng(code_point).integers(0, 2, DIMENSIONS) * 2 - 1).astype(np.int8)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Trigrams of the lower-cased text as 63-bit numbers. Whatever is between letters counts as
    one space; a text without letters has none."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, 32)
    points = np.concatenate(([32], points, [32]))
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    return (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]


def trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """Letters rotated by their places and multiplied, one row per trigram."""
    out = np.ones((len(codes), DIMENSIONS), np.int8)
    for place in range(3):
        points, at = np.unique((codes >> (21 * place)) & 0x1FFFFF, return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(p)), place) for p in points])[at]
    return out.astype(np.float32)


def bundles(texts: list[str | None]) -> np.ndarray:
    """The bundled trigrams of each text."""
    codes = [trigrams(t) for t in texts]
    distinct, which = np.unique(np.concatenate(codes), return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    cells, counts = np.unique(which * len(texts) + owner, return_counts=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(distinct), _BLOCK):
        a, b = np.searchsorted(cells, (start * len(texts), (start + _BLOCK) * len(texts)))
        block = np.zeros((min(_BLOCK, len(distinct) - start), len(texts)), np.float32)
        block[cells[a:b] // len(texts) - start, cells[a:b] % len(texts)] = counts[a:b]
        out += block.T @ trigram_vectors(distinct[start:start + _BLOCK])
    return out


def _groups(texts: pd.Series) -> Iterator[pd.Series]:
    size = texts.str.len().fillna(0).cumsum() // GROUP_CHARS
    return (part for _, part in texts.groupby(size.to_numpy()))


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The profile of each language: the bundle of all its texts, scaled to length 1.

    Tasks add up their texts first, so a language may hold any part of all rows. Rows without
    text or language are ignored.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict = defaultdict(lambda: np.zeros(DIMENSIONS))
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                for part in _groups(rows["text"]):
                    total[name] += bundles([" ".join(part)])[0]
        for name, vector in total.items():
            yield pd.DataFrame({"lang": name, "at": range(DIMENSIONS), "value": vector})

    sums = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
            .mapInPandas(add_up, "lang string, at int, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    vectors = {name: rows.sort_values("at")["value"].to_numpy() for name, rows in sums.groupby("lang")}
    return {name: v / n for name, v in sorted(vectors.items()) if (n := np.linalg.norm(v))}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    Null texts and texts without a letter get ``und`` and 0, as do all if there are no profiles.
    """
    names, matrix = [*profiles, UNKNOWN], np.stack([*profiles.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for part in _groups(texts):
            vectors = bundles(part.tolist())
            lengths = np.linalg.norm(vectors, axis=1)
            cosine = vectors @ matrix.T / np.maximum(lengths, 1e-9)[:, None]
            best = np.where(lengths > 0, cosine[:, :-1].argmax(axis=1) if profiles else -1, -1)
            out += [(names[k], float(np.clip(c[k], 0, 1))) for k, c in zip(best, cosine)]
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score", "__language").withColumn("__language", predict(text))
            .select("*", "__language.*").drop("__language"))
