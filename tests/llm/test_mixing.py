"""Targets by an iterative computation, and the laws of the curriculum."""

import random
from collections import defaultdict

import pytest

from spendgrid.llm import mixing

WEIGHTS = (5.0, 2.0, 1.0)


def shared_out(sizes, budget=1.5, most=2):
    """Share by weight, fill what is above its limit, share again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = budget * sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 50, 1000, 10**6]) for s in ["b", "a", "", "é", "Z", None, "src10", "src9"][:rng.randint(1, 8)]}
    sizes["b"] += 7
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.token_targets(totals).collect()}
    assert found == pytest.approx(shared_out(sizes))


def documents(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 3, 40, 900]), "clash") for i in range(6000)]
    rows += [rows[5], (None, "a", 12, "clash"), (7000, "b", None, "clash")]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")


def test_sources_meet_their_targets(spark):
    rows, df = documents(spark)
    out = mixing.curriculum(df)
    found = out.collect()
    assert len(found) == len(rows)
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in found:
        size = r["size"] or 0
        assert r.taken == size * len(r.positions) and len(r.positions) <= 2
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] += r.taken
        sizes[r.source] += size
    targets = shared_out(sizes)
    for r in found:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
    assert all(abs(taken[s] - targets[s]) <= 900 for s in targets)
    assert sorted(map(str, found)) == sorted(map(str, mixing.curriculum(df.repartition(3)).collect()))


def test_positions_follow_the_schedule(spark):
    """A source that is drawn faster at first gives over half of its words in the first half."""
    _, df = documents(spark)
    early = defaultdict(float)
    ordered = mixing.in_training_order(mixing.curriculum(df)).collect()
    assert [r.position for r in ordered] == sorted(r.position for r in ordered)
    for r in ordered:
        early[r.source] += (r.position < 0.5) * (r["size"] or 0)
    # The integral of 1 + slope * (2t - 1) up to 1/2 is 1/2 - slope / 4.
    for source, slope in {"a": -0.5, "b": 0.0, "c": 0.5, None: -0.5}.items():
        target = next(r.target for r in ordered if r.source == source)
        assert early[source] / target == pytest.approx(0.5 - slope / 4, abs=0.02)


def test_progress_is_the_share_of_all_words_seen(spark):
    """Sources that are drawn faster at first outweigh the others here, so time lags behind."""
    _, df = documents(spark)
    ordered = mixing.in_training_order(mixing.curriculum(df)).collect()
    total, seen = sum(r["size"] or 0 for r in ordered), 0
    for r in ordered:
        assert r.progress == pytest.approx(seen / total, abs=0.003)
        seen += r["size"] or 0
    assert sum((r["size"] or 0) for r in ordered if r.position < 0.5) / total > 0.55


def test_no_documents(spark):
    _, df = documents(spark)
    assert mixing.in_training_order(mixing.curriculum(df.where("false"))).count() == 0


def test_a_source_without_words_gives_none(spark):
    rows = [(1, "a", 0), (2, "a", None), (3, "b", 10), (4, None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = {r.doc_id: r for r in mixing.curriculum(df).collect()}
    assert {i: (r.target, r.taken) for i, r in found.items()} == {1: (0, 0), 2: (0, 0), 3: (15, 10), 4: (0, 0)}
    assert found[1].positions == found[4].positions == []
    nothing = mixing.curriculum(df.where("source = 'a'")).collect()
    assert [(r.target, r.taken, r.positions) for r in nothing] == [(0, 0, [])] * 2
