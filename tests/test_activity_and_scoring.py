"""Activity reports and member scoring checked against brute-force Python."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from spendgrid.operators import activity, audits, rfm, scoring
from spendgrid.sources.schemas import FACT

T0 = dt.datetime(2024, 2, 1)


def fact(spark, rows):
    full = [(g, a, "cat", m, "ch", "place", d, i, amt, "f", T0) for g, a, m, d, i, amt in rows]
    return spark.createDataFrame(full, FACT)


def month(d):
    return dt.date(d.year, d.month, 1)


def add_months(m, k):
    y, mo = divmod(m.year * 12 + m.month - 1 + k, 12)
    return dt.date(y, mo + 1, 1)


def random_rows(seed=3, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = f"G{rnd.randint(0, 40)}"
        d = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 700))
        rows.append((g, rnd.choice(["in", "out"]), rnd.choice("ABCDE"), d, f"T{i}", rnd.randint(1, 500)))
    return rows


def test_retention_matches_brute_force(spark):
    rows = random_rows()
    active = defaultdict(set)
    for g, _, _, d, _, _ in rows:
        active[month(d)].add(g)
    lo, hi = min(active), max(active)
    expected, seen, m = {}, set(), lo
    while m <= hi:
        now, prev = active.get(m, set()), active.get(add_months(m, -1), set())
        new = now - seen
        retained = now & prev
        expected[m] = (len(now), len(new), len(retained), len(now - new - retained), len(prev - now))
        seen |= now
        m = add_months(m, 1)
    out = {r[0]: tuple(r[1:]) for r in activity.member_retention_monthly(fact(spark, rows)).collect()}
    assert out == expected


def test_cross_shopping_matches_pairs(spark):
    rows = random_rows(seed=5)
    baskets = defaultdict(set)
    for g, _, mname, d, _, _ in rows:
        baskets[(month(d), g)].add(mname)
    expected = defaultdict(int)
    for (m, _), names in baskets.items():
        for a, b in combinations(sorted(names), 2):
            expected[(m, a, b)] += 1
    mm = rfm.member_merchant_rfm(fact(spark, rows), dt.date(2025, 1, 1))
    out = {(r[0], r[1], r[2]): r[3] for r in activity.merchant_cross_shopping(mm).collect()}
    assert out == dict(expected)


def test_quintile_scores_match_definition(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        g = f"G{rnd.randint(0, 120)}"
        d = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((g, "in", "M", d, f"T{i}", rnd.choice([5, 10, 10, 50, 999])))
    as_of = dt.date(2024, 12, 31)
    members = scoring.trailing_year_rfm(fact(spark, rows), as_of)
    got = {r["gid"]: r for r in scoring.quintile_scores(members).collect()}
    base = {r["gid"]: r for r in members.collect()}
    n = len(base)
    for g, r in base.items():
        w_r = sum(1 for o in base.values() if o["recency"] > r["recency"])
        w_f = sum(1 for o in base.values() if o["frequency"] < r["frequency"])
        w_m = sum(1 for o in base.values() if o["monetary"] < r["monetary"])
        assert (got[g]["r_score"], got[g]["f_score"], got[g]["m_score"]) == (
            1 + math.floor(5 * w_r / n), 1 + math.floor(5 * w_f / n), 1 + math.floor(5 * w_m / n))


def test_kth_smallest_is_exact_with_heavy_ties(spark):
    rnd = random.Random(2)
    values = [1] * 500 + [rnd.randint(-1000, 1000) for _ in range(1500)] + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(v for v in values if v is not None)
    ks = [1, 2, 400, 1000, 1999, 2000]
    assert scoring.kth_smallest(df, "v", ks, buckets=16) == {k: ordered[k - 1] for k in ks}


def test_kmeans_assigns_nearest_centroid_and_separates_groups(spark):
    rows = []
    for i in range(60):          # three well separated spending styles
        rows.append((f"A{i}", "in", "M", dt.date(2024, 12, 30), f"a{i}", 20))
        for j in range(30):
            rows.append((f"B{i}", "in", "M", dt.date(2024, 12, 1) + dt.timedelta(days=j % 30), f"b{i}-{j}", 900))
        rows.append((f"C{i}", "in", "M", dt.date(2024, 1, 10), f"c{i}", 3))
    members = scoring.trailing_year_rfm(fact(spark, rows), dt.date(2024, 12, 31))
    seg = {r["gid"]: r["segment"] for r in scoring.kmeans_segments(members, k=3).collect()}
    for prefix in "ABC":
        assert len({s for g, s in seg.items() if g.startswith(prefix)}) == 1
    assert len(set(seg.values())) == 3


def test_in_group_share_and_cross_group_counts(spark):
    d = dt.date(2024, 1, 3)
    rows = [("G1", "集團內", "M", d, "a", 30), ("G1", "集團外", "N", d, "b", 70),
            ("G2", "集團內", "M", d, "c", 10), ("G3", "集團外", "N", d, "d", 5)]
    ma = rfm.member_affiliation_rfm(rfm.member_merchant_rfm(fact(spark, rows), dt.date(2024, 1, 31)))
    share = {r["gid"]: r["in_group_share"] for r in activity.member_in_group_share(ma).collect()}
    assert share == {"G1": 0.3, "G2": 1.0, "G3": 0.0}
    c = activity.cross_group_members_monthly(ma).first()
    assert (c["inside_only"], c["outside_only"], c["both"]) == (1, 1, 1)


def test_kmeans_assignment_is_nearest_centroid(spark):
    rnd = random.Random(4)
    rows = [(f"G{rnd.randint(0, 150)}", "in", "M", dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 365)),
             f"T{i}", rnd.randint(1, 3000)) for i in range(900)]
    members = scoring.trailing_year_rfm(fact(spark, rows), dt.date(2024, 12, 31))
    model = scoring.fit_kmeans(members, k=4)
    scaler, km = model.stages[1], model.stages[2]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    centers = [c for c in km.clusterCenters()]
    for r in scoring.kmeans_segments(members, model=model).collect():
        raw = [float(r["recency"]), math.log1p(r["frequency"]), math.log1p(r["monetary"])]
        x = [(v - m) / s for v, m, s in zip(raw, mean, std)]
        dists = [sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers]
        assert dists[r["segment"]] <= min(dists) + 1e-9


def test_member_summary_with_nulls_and_repeats(spark):
    rows = [
        ("G1", "in", "A", dt.date(2024, 1, 31), "T1", 10),
        ("G1", "in", "A", dt.date(2024, 1, 31), "T1", 10),      # a repeated row counts again
        ("G1", "out", "A", dt.date(2024, 2, 1), None, 5),       # no id: not a transaction
        ("G1", "out", None, None, "T3", None),                  # neither a month nor a merchant
        (None, "out", "B", dt.date(2024, 3, 1), "T4", None),
    ]
    got = activity.member_lifetime_summary(fact(spark, rows), in_group="in").collect()
    assert {r["gid"]: tuple(r)[1:] for r in got} == {
        "G1": (dt.date(2024, 1, 31), dt.date(2024, 2, 1), 2, 3, 25, 20, 1),
        None: (dt.date(2024, 3, 1), dt.date(2024, 3, 1), 1, 1, None, 0, 1),
    }


def test_late_arrivals_start_after_the_allowed_lag(spark):
    rows = [
        ("G1", "in", "A", dt.date(2024, 1, 25), "T1", 10),      # 7 days before arrival: in time
        ("G1", "in", "A", dt.date(2024, 1, 24), "T2", 20),
        ("G1", "in", "A", dt.date(2024, 1, 2), "T3", 30),
        ("G1", "in", "A", dt.date(2023, 12, 31), "T4", 40),
        ("G1", "in", "A", None, "T5", 50),
    ]
    got = audits.late_arrivals(fact(spark, rows).withColumn("feed", F.lit("till")), lag_days=7).collect()
    assert {tuple(r) for r in got} == {
        ("till", dt.date(2024, 1, 1), 2, 50, 30), ("till", dt.date(2023, 12, 1), 1, 40, 32)}


def test_sales_change_needs_the_month_before(spark):
    schema = ("transaction_month date, affiliation_type string, merchant_category string, merchant_name string, "
              "total_transaction_amount long")
    sales = [(dt.date(2024, m, 1), "in", None, "A", amount) for m, amount in ((1, 100), (2, 70), (4, 90))]
    got = activity.merchant_sales_mom(spark.createDataFrame(sales, schema)).collect()
    assert {r["transaction_month"].month: (r["prev_amount"], r["amount_change"]) for r in got} == {
        1: (None, None), 2: (100, -30), 4: (None, None)}
