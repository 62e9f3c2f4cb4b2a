"""Offers of untried merchants: which pairs are scored, no look into the future, and the back-test."""

import datetime as dt

import pytest

from spendgrid.operators import offers
from spendgrid.plans.history import group_merchant_offers
from spendgrid.sources.schemas import FACT

from tests.conftest import data_dir

END = dt.date(2025, 3, 31)


def _fact(spark, rows):
    stamp = dt.datetime(2025, 7, 1)
    return spark.createDataFrame([(g, "a", "c", m, "s", "p", END + dt.timedelta(days=d) if d is not None else None, f"T{i}",
                                   10, "f", stamp) for i, (g, m, d) in enumerate(rows)], FACT)


def test_pairs_are_untried_merchants_of_active_members(spark):
    fact = _fact(spark, [("ann", "Red", 0), ("ann", "Blue", 90), ("ann", "Green", 91), ("bob", "Other", -364), ("bob", "Red", 1),
                         ("old", "Red", -365), ("new", "Red", 5), ("undated", "Red", None)])
    pairs = offers.untried_merchants(fact, ["Red", "Blue", "Green"], END)
    assert {(r.gid, r.merchant_name): r.bought for r in pairs.collect()} == {
        ("ann", "Blue"): True, ("ann", "Green"): False,
        ("bob", "Red"): True, ("bob", "Blue"): False, ("bob", "Green"): False}


def test_scores_ignore_what_follows_the_cut_off(spark):
    rows = [(f"m{i}", "Red" if i % 3 else "Other", -(i * 7 % 300)) for i in range(120)]
    later = [(f"m{i}", "Red", 10) for i in range(0, 120, 3)]
    scores = []
    for fact in (_fact(spark, rows), _fact(spark, rows + later)):
        model = offers.fit_offers(fact, ["Red", "Blue"], END)
        found = offers.merchant_offers(fact, ["Red", "Blue"], END, model).collect()
        scores.append({(r.gid, r.merchant_name): pytest.approx(r.score, abs=1e-9) for r in found})
    assert scores[0] == scores[1] and len(scores[0]) == 160


def test_back_test_ranks_buyers_above_others(spark):
    found = group_merchant_offers(spark, data_dir("sf0.01")).select("score", "bought").toPandas()
    ranks, bought = found["score"].rank(), found["bought"]
    pairs = bought.sum() * (~bought).sum()
    assert bought.sum() >= 50 and found["score"].notna().all()
    assert (ranks[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / pairs >= 0.6
