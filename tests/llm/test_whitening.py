"""Whitening against plain numpy on the same integers. Vectors are invented."""

import math
import random

import numpy as np
import pytest

from spendgrid.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, top in ((1, 5), (63, 1), (64, 9), (130, 2**40), (1000, 300)):
        x = rng.integers(-top, top + 1, (rows, 7))
        sums, products = whitening.cross_products(x)
        exact = x.astype(object)
        assert sums == exact.sum(axis=0).tolist()
        assert products == (exact.T @ exact).tolist()


def test_components_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), "clash") for i in range(300)]
    rows += [(2000, None, "a"), (2001, [None] * 6, "a"), (2002, [math.nan] * 6, "a"), (2003, [math.inf] + [0.0] * 5, "a")]
    random.Random(3).shuffle(rows)
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 1000 * 4
    x = np.floor(vectors.astype(float) * 256).astype(int)
    distinct = np.unique(x, axis=0)
    n = len(distinct)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ components / np.sqrt(values)
    deviation = ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    signs = {}
    for r in found:
        i = r.vec_id if r.vec_id < 1000 else 0
        value = expected[i, -r.component]
        sign = signs.setdefault(r.component, np.sign(value * r.whitened))
        assert r.whitened == pytest.approx(sign * value, abs=1e-9)
        assert (r.n, r.deviation) == (n, deviation[i])
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_few_or_no_vectors(spark):
    def found(rows):
        return whitening.whitened(spark.createDataFrame(rows, SCHEMA)).collect()

    assert found([]) == found([(1, None, "")]) == found([(1, [0.5, 1.0], ""), (2, [0.5, 1.0], "")]) == []
    line = found([(1, [0.0, 1.0], ""), (2, [1.0, 1.0], ""), (None, [1.0, 1.0], "")])
    assert [(r.vec_id, r.component, r.n, r.deviation, abs(r.whitened), r.explained) for r in line] == [
        (i, 1, 2, 256**2, 1.0, 1.0) for i in (1, 2, None)]
