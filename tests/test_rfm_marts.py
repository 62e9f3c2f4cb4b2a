"""RFM figures, sales summaries and statistics on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from spendgrid.operators import rfm, stats
from spendgrid.plans import marts
from spendgrid.operators.rfm import AFFILIATION_GRAIN, MERCHANT_GRAIN
from spendgrid.sources.schemas import FACT

RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2024, 1, 31)
T0 = dt.datetime(2024, 2, 1)


def fact(spark, rows):
    """rows: (gid, affiliation, merchant, date, id, amount)."""
    full = [(g, a, "cat", m, "ch", "place", d, i, amt, "f", T0) for g, a, m, d, i, amt in rows]
    return spark.createDataFrame(full, FACT)


def by_key(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_recency_frequency_monetary(spark):
    f = fact(spark, [("G1", "in", "M1", dt.date(2024, 1, 1), "a", 100),
                     ("G1", "in", "M1", dt.date(2024, 1, 25), "b", 250),
                     ("G1", "in", "M1", dt.date(2024, 1, 25), None, 7),
                     ("G1", "in", "M1", dt.date(2024, 2, 5), "c", 1)])
    out = by_key(rfm.member_merchant_rfm(f, AS_OF), "transaction_month")
    jan = out[(dt.date(2024, 1, 1),)]
    assert (jan["recency"], jan["frequency"], jan["monetary"]) == (6, 2, 357)
    assert out[(dt.date(2024, 2, 1),)]["recency"] == -5          # after the as-of date


def test_null_groups_and_null_dates(spark):
    f = fact(spark, [(None, "in", "M1", None, "a", 1), (None, "in", "M1", None, "b", 2)])
    out = rfm.member_merchant_rfm(f, AS_OF).collect()
    assert len(out) == 1 and out[0]["recency"] is None and out[0]["frequency"] == 2


def test_roll_up_to_affiliation(spark):
    f = fact(spark, [("G1", "in", "M1", dt.date(2024, 1, 1), "a", 100),
                     ("G1", "in", "M2", dt.date(2024, 1, 28), "b", 50),
                     ("G1", "out", "M2", dt.date(2024, 1, 2), "c", 5)])
    ma = by_key(rfm.member_affiliation_rfm(rfm.member_merchant_rfm(f, AS_OF)), "affiliation_type")
    assert (ma[("in",)]["recency"], ma[("in",)]["frequency"], ma[("in",)]["monetary"]) == (3, 2, 150)
    assert ma[("out",)]["monetary"] == 5


def figures(spark, rows, with_merchant=True):
    schema = ("gid string, transaction_month date, affiliation_type string, merchant_category string, "
              "merchant_name string, recency int, frequency bigint, monetary bigint")
    return spark.createDataFrame(rows, schema)


def test_sales_distinct_members_and_truncating_averages(spark):
    m = dt.date(2024, 1, 1)
    rows = [("G1", m, "in", "c", "M", 1, 3, 400), ("G1", m, "in", "c", "N", 2, 2, 300),
            ("G2", m, "in", "c", "M", 1, 2, 100), ("G3", m, "out", "c", "M", 1, 0, -7)]
    by_category = rfm.member_category_rfm(figures(spark, rows))
    out = by_key(marts.sales_mart(marts.grain_summary(by_category, rfm.CATEGORY_GRAIN), rfm.CATEGORY_GRAIN, RUN_TS),
                 "affiliation_type")
    r = out[("in",)]
    assert (r["unique_member_count"], r["total_transaction_count"], r["total_transaction_amount"]) == (2, 7, 800)
    assert (r["avg_transaction_amount"], r["avg_member_amount"]) == (114, 400)
    neg = out[("out",)]
    assert neg["avg_transaction_amount"] is None and neg["avg_member_amount"] == -7


def test_truncation_is_toward_zero(spark):
    m = dt.date(2024, 1, 1)
    rows = [("G1", m, "in", "c", "M", 1, 2, -7), ("G2", m, "in", "c", "M", 1, 0, 0)]
    r = marts.merchant_sales(figures(spark, rows), RUN_TS).first()
    assert r["avg_transaction_amount"] == -3 and r["avg_member_amount"] == -3


@pytest.mark.parametrize("exact", [False, True])
def test_stats_mean_min_max_median(spark, exact):
    m = dt.date(2024, 1, 1)
    rows = [(f"G{i}", m, "in", "c", "M", v, 1, v) for i, v in enumerate([10, 20, 30, 40])]
    rows.append(("G9", m, "in", "c", "M", None, 1, None))
    r = stats.metric_stats(figures(spark, rows), MERCHANT_GRAIN, "recency", T.IntegerType(),
                           exact_median=exact).first()
    assert (r["unique_member_count"], r["avg_recency"], r["min_recency"], r["max_recency"],
            r["median_recency"]) == (5, 25, 10, 40, 20)


def test_truncated_mean_of_10_and_11(spark):
    m = dt.date(2024, 1, 1)
    rows = [("G1", m, "in", "c", "M", 10, 1, 10), ("G2", m, "in", "c", "M", 11, 1, 11)]
    r = stats.metric_stats(figures(spark, rows), AFFILIATION_GRAIN, "monetary", T.LongType()).first()
    assert r["avg_monetary"] == 10


def test_quantiles_match_rank_definition(spark):
    m = dt.date(2024, 1, 1)
    values = list(range(1, 101)) + [None]
    rows = [(f"G{i}", m, "in", "c", "M", 1, 1, v) for i, v in enumerate(values)]
    r = stats.quantiles(figures(spark, rows), MERCHANT_GRAIN, "monetary").first()
    assert (r["members"], r["p25"], r["p50"], r["p75"], r["p90"]) == (100, 25, 50, 75, 90)


def test_monthly_date_range(spark):
    dates = [dt.date(2024, 1, 5), dt.date(2024, 1, 15), dt.date(2024, 1, 31),
             dt.date(2024, 2, 10), dt.date(2024, 2, 28), None]
    f = fact(spark, [("G1", "in", "M", d, "x", 1) for d in dates])
    out = {r[0]: (r[1], r[2]) for r in stats.monthly_date_range(f).collect()}
    assert out == {dt.date(2024, 1, 1): (dt.date(2024, 1, 5), dt.date(2024, 1, 31)),
                   dt.date(2024, 2, 1): (dt.date(2024, 2, 10), dt.date(2024, 2, 28)),
                   None: (None, None)}


def test_approx_unique_members_error_bound(spark):
    m = dt.date(2024, 1, 1)
    rows = [(f"G{i % n}", "in", f"M{n}", m, str(i), 1) for n in (1, 7, 300, 5000) for i in range(n * 2)]
    f = rfm.with_month(fact(spark, rows))
    out = {r["merchant_name"]: r for r in stats.approx_unique_members(f, MERCHANT_GRAIN).collect()}
    for n in (1, 7, 300, 5000):
        r = out[f"M{n}"]
        assert r["transaction_count"] == 2 * n
        assert abs(r["approx_member_count"] - n) <= 0.05 * n
