"""Hard negatives against a search of all pairs. Vectors are invented."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendgrid.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def all_pairs(rows, every):
    """The same by sorting all rows for each anchor."""
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out |= {(anchor, positive, n + 1, i, -score, -other) for n, (other, i, _) in enumerate(fitting)}
    return out


@pytest.mark.parametrize("dimensions, spread", [(2, 1.0), (5, 0.02), (12, 1.0)])
def test_same_as_all_pairs(spark, monkeypatch, dimensions, spread):
    for name, size in (("BLOCK_ROWS", 150), ("BLOCK_ANCHORS", 40), ("SCORED_ANCHORS", 16), ("FIRST_READ", 3)):
        monkeypatch.setattr(negatives, name, size)
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = []
    for i in range(700):
        label = rng.randrange(4)
        rows.append((i, [c + rng.gauss(0, spread) for c in centres[rng.choice([label, 0])]], label, "clash"))
    rows += [(1000 + i, rows[5][1], i % 3, "clash") for i in range(60)]
    rows += [(3000, None, 1, ""), (3005, [math.nan] * dimensions, 1, ""), (3010, [None] * dimensions, 1, ""),
             (None, rows[0][1], 1, ""), (3015, rows[0][1], None, ""), rows[10], (4000, rows[1][1], 9, "only one of its label")]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    assert set(got) == all_pairs(rows, 5)


def test_no_rows(spark):
    df = spark.createDataFrame([(1, [0.5], 1, "")], SCHEMA)
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0
    assert negatives.hard_negatives(df.where("false"), F.lit(True)).count() == 0


def test_the_search_stops_early():
    """With few dimensions most candidates are never scored."""
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(-999, 1000, (20_000, 2)), rng.integers(-999, 1000, (20, 2))
    lists, scored = negatives.SortedLists(vectors, np.arange(20_000), np.zeros(20_000)), 0
    original = negatives._products

    def counting(a, b):
        nonlocal scored
        scored += a.shape[0] * b.shape[0]
        return original(a, b)

    negatives._products = counting
    try:
        free = np.full((20, 1), negatives._ANY)
        window, candidate, score = lists.best(anchors, np.full(20, -1), None, -free, free, 3)
    finally:
        negatives._products = original
    exact = np.sort(anchors @ vectors.T, axis=1)[:, :-4:-1]
    assert score.reshape(20, 3).tolist() == exact.tolist()
    assert scored < 0.2 * 20 * 20_000
