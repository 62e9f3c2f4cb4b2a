"""Conform, override, gate and latest-per-key on hand-built rows."""

import datetime as dt

from spendgrid.labels import IN_GROUP, OUT_GROUP
from spendgrid.operators import overrides, quality, upsert
from spendgrid.operators.conform import conform_till
from spendgrid.sources.schemas import FACT, TILL

T0 = dt.datetime(2025, 7, 1, 2, 0)
T1 = dt.datetime(2025, 7, 2, 2, 0)
GID17 = "A" * 17
GID32 = "b" * 32


def test_conform_till_keeps_exact_job_id_only(spark):
    rows = [("R1", "23", GID17, dt.date(2025, 7, 1), None, 100, 1, "c", 1, 1, "f", T0),
            ("R2", " 23", GID17, dt.date(2025, 7, 1), None, 100, 1, "c", 1, 1, "f", T0),
            ("R3", None, GID17, dt.date(2025, 7, 1), None, 100, 1, "c", 1, 1, "f", T0),
            ("R1", "23", GID17, dt.date(2025, 7, 1), None, 100, 1, "c", 1, 1, "f", T0)]
    out = conform_till(spark.createDataFrame(rows, TILL)).collect()
    assert [r["transaction_id"] for r in out] == ["R1", "R1"]        # repeats stay repeated
    assert out[0]["affiliation_type"] == IN_GROUP and out[0]["merchant_name"] == "SunriseMart"


def test_override_hit_miss_and_repeated_keys_keep_row_count(spark):
    inv = spark.createDataFrame([("I1", OUT_GROUP, T0), ("I2", OUT_GROUP, T0), (None, OUT_GROUP, T0)],
                                "invoice_number string, affiliation_type string, _ingest_dt timestamp")
    lines = spark.createDataFrame(
        [("I1", "001", T0), ("I1", "001", T0), ("I2", "002", T0), ("I2", "1", T0), (None, "001", T0)],
        "invoice_number string, seq_number string, _ingest_dt timestamp")
    keys = overrides.same_batch_keys(lines)
    out = overrides.apply_override(inv, keys, {"invoice_number": "invoice_number", "_ingest_dt": "_ingest_dt"})
    got = sorted((r["invoice_number"] or "", r["affiliation_type"]) for r in out.collect())
    assert got == [("", OUT_GROUP), ("I1", IN_GROUP), ("I2", OUT_GROUP)]


def test_newest_batch_keys_use_invoice_marker(spark):
    inv = spark.createDataFrame([("I1", T0), ("I2", T1)], "invoice_number string, _ingest_dt timestamp")
    lines = spark.createDataFrame([("I1", "001", T0), ("I2", "001", T1), ("I3", "001", T1)],
                                  "invoice_number string, seq_number string, _ingest_dt timestamp")
    assert sorted(r[0] for r in overrides.newest_batch_keys(lines, inv).collect()) == ["I2", "I3"]
    empty = spark.createDataFrame([], "invoice_number string, _ingest_dt timestamp")
    assert overrides.newest_batch_keys(lines, empty).count() == 0


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_gate_checks_nulls_and_lengths(spark):
    base = ("x", "x", "x", "x", "x", dt.date(2025, 1, 1), "T", 10, "f", T0)
    rows = [(GID17, *base[:-3], 10, "f", T0), (GID32, *base[:-3], 0, "f", T0),
            (None, *base[:-3], 5, "f", T0), ("é" * 17, *base[:-3], 5, "f", T0),
            ("a" * 16, *base[:-3], None, "f", T0)]
    df = _fact(spark, rows)
    from pyspark.sql import Observation
    obs = Observation("g")
    passed = quality.gate(df, observation=obs).collect()
    assert sorted(r["gid"] for r in passed) == sorted([GID17, "é" * 17])
    assert obs.get == {"valid_amount_failed": 2, "valid_gid_failed": 2, "rows_in": 5}
    rejects = {r["gid"]: r["failed_checks"] for r in quality.gate_rejects(df).collect()}
    assert rejects == {GID32: ["valid_amount"], None: ["valid_gid"], "a" * 16: ["valid_amount", "valid_gid"]}


def test_latest_per_key_newest_wins_nulls_match_and_ties_are_deterministic(spark):
    d = dt.date(2025, 1, 1)
    rows = [
        (GID17, "in", "c", "m", "s", "p", d, "T1", 10, "f", T0),
        (GID17, "in", "c", "m", "s", "p", d, "T1", 20, "f", T1),
        (GID17, "in", "c", "m", "s", "p", d, None, 5, "f", T0),
        (GID17, "in", "c", "m", "s", "p", d, None, 6, "f", T0),    # tie on arrival time
        (GID17, "in", "c", "m", "s", "p", dt.date(2025, 1, 2), "T1", 30, "f", T0),
    ]
    df = _fact(spark, rows)
    out = {(r["transaction_id"], r["transaction_date"]): r["transaction_amount"]
           for r in upsert.latest_per_key(df).collect()}
    assert out == {("T1", d): 20, (None, d): 6, ("T1", dt.date(2025, 1, 2)): 30}
    again = {(r["transaction_id"], r["transaction_date"]): r["transaction_amount"]
             for r in upsert.latest_per_key(df.repartition(3)).collect()}
    assert again == out


def test_restated_transactions_counts_versions(spark):
    d = dt.date(2025, 1, 1)
    rows = [(GID17, "in", "c", "m", "s", "p", d, "T1", 10, "f", T0),
            (GID17, "in", "c", "m", "s", "p", d, "T1", 10, "f", T0),   # exact repeat counts once
            (GID17, "in", "c", "m", "s", "p", d, "T1", 12, "f", T1),
            (GID17, "in", "c", "m", "s", "p", d, "T1", 13, "f", T1),
            (GID17, "in", "c", "m", "s", "p", d, "T2", 13, "f", T1)]
    out = upsert.restated_transactions(_fact(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["version_count"], r["distinct_amounts"], r["latest_tied"]) == (3, 3, True)
    assert (r["first_ingest_dt"], r["last_ingest_dt"]) == (T0, T1)


def test_restated_tie_flags(spark):
    d = dt.date(2025, 1, 1)
    rows = [
        # K1: same amount at the newest arrival, versions differ in place -> tied
        (GID17, "in", "c", "m", "s", "p1", d, "K1", 10, "f", T0),
        (GID17, "in", "c", "m", "s", "p1", d, "K1", 12, "f", T1),
        (GID17, "in", "c", "m", "s", "p2", d, "K1", 12, "f", T1),
        # K2: newest arrival holds one version -> not tied
        (GID17, "in", "c", "m", "s", "p1", d, "K2", 10, "f", T0),
        (GID17, "in", "c", "m", "s", "p1", d, "K2", 10, "f", T1),
        (GID17, "in", "c", "m", "s", "p2", d, "K2", 11, "f", T0),
        # K3: two amounts at the newest arrival -> tied
        (GID17, "in", "c", "m", "s", "p1", d, "K3", 10, "f", T1),
        (GID17, "in", "c", "m", "s", "p1", d, "K3", 11, "f", T1),
    ]
    out = {r["transaction_id"]: (r["version_count"], r["distinct_amounts"], r["latest_tied"])
           for r in upsert.restated_transactions(_fact(spark, rows)).collect()}
    assert out == {"K1": (3, 2, True), "K2": (3, 2, False), "K3": (2, 2, True)}
