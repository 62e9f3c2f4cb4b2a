"""Laws of the jobs that keep state: fact upserts, mart refreshes, exports and streaming."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from spendgrid.plans import marts
from spendgrid.plans.fact_store import FactStore, _with_partitions
from spendgrid.plans.refresh import export_months
from spendgrid.sources.schemas import FACT, GROUP_LINES, INVOICES, RULES, TILL
from spendgrid.streaming.incremental import Landing, apply_batch_overrides, gate_metrics, incremental_ingest

from tests.conftest import spark_rows

G = "M" * 17
B1, B2, B3 = (dt.datetime(2025, 7, d, 2, 0) for d in (1, 2, 3))
AS_OF = dt.date(2025, 12, 31)
RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def fact_rows(spark, rows):
    """rows: (gid, merchant, date, id, amount, ingest)."""
    return spark.createDataFrame(
        [(g, "集團外", "c", m, "線下", "p", d, i, a, "f", t) for g, m, d, i, a, t in rows], FACT)


def files_of(path):
    return {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def test_upsert_rewrites_only_touched_months_and_is_idempotent(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"))
    store.initialize(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1),
                                       (G, "A", dt.date(2025, 2, 5), "T2", 20, B1),
                                       (G, "A", None, "T3", 30, B1)]))
    feb_before = files_of(tmp_path / "store/fact/transaction_month=2025-02-01")
    new = fact_rows(spark, [(G, "B", dt.date(2025, 1, 5), "T1", 11, B2),     # newer version
                            (G, "B", dt.date(2025, 1, 6), "T1", 12, B1),     # corrected date: new key
                            (G, "B", None, "T3", 31, B1)])                  # tie on arrival time
    months = store.upsert(new)
    assert set(months) == {dt.date(2025, 1, 1), None}
    assert files_of(tmp_path / "store/fact/transaction_month=2025-02-01") == feb_before
    after = spark_rows(store.read())
    store.upsert(new)                                                        # retried batch
    assert spark_rows(store.read()) == after
    got = {(r["transaction_id"], r["transaction_date"]): r["transaction_amount"] for r in store.read().collect()}
    assert got == {("T1", dt.date(2025, 1, 5)): 11, ("T1", dt.date(2025, 1, 6)): 12,
                   ("T2", dt.date(2025, 2, 5)): 20, ("T3", None): 31}


def test_incremental_refresh_equals_full_refresh(spark, tmp_path):
    base = [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1), (G, "A", dt.date(2025, 2, 5), "T2", 20, B1),
            ("N" * 32, "B", dt.date(2025, 2, 9), "T4", 7, B1)]
    inc_root, full_root = str(tmp_path / "inc"), str(tmp_path / "full")
    marts.refresh_marts_incremental(spark, fact_rows(spark, base), inc_root, AS_OF, RUN_TS)
    jan_files = files_of(tmp_path / "inc/merchant_sales/transaction_month=2025-01-01")
    changed = base[:2] + [("N" * 32, "B", dt.date(2025, 2, 9), "T4", 8, B2)]
    counts = marts.refresh_marts_incremental(spark, fact_rows(spark, changed), inc_root, AS_OF, RUN_TS)
    assert files_of(tmp_path / "inc/merchant_sales/transaction_month=2025-01-01") == jan_files
    full_counts = marts.refresh_marts(spark, fact_rows(spark, changed), full_root, AS_OF, RUN_TS)
    assert spark_rows(counts) == spark_rows(full_counts)
    for name in marts.MART_TABLES:
        a = marts.MartStore(spark, inc_root).read(name)
        b = marts.MartStore(spark, full_root).read(name)
        assert spark_rows(a) == spark_rows(b), name
    later = marts.refresh_marts_incremental(spark, fact_rows(spark, changed), inc_root,
                                            dt.date(2026, 1, 31), RUN_TS)      # new as-of: all months
    mm = marts.MartStore(spark, inc_root).read("member_merchant_rfm")
    assert {r["recency"] for r in mm.where("transaction_month = date'2025-01-01'").collect()} == {391}
    assert spark_rows(later) == spark_rows(full_counts)


def test_export_writes_only_changed_months(spark, tmp_path):
    rows = [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1), (G, "A", dt.date(2025, 2, 5), "T2", 20, B1),
            (G, "A", None, "T3", 5, B1)]
    target = str(tmp_path / "export")
    first = {r[0]: (r[1], r[2]) for r in export_months(spark, fact_rows(spark, rows), target).collect()}
    assert first == {dt.date(2025, 1, 1): (1, 10), dt.date(2025, 2, 1): (1, 20), None: (1, 5)}
    jan = files_of(tmp_path / "export/data/transaction_month=2025-01-01")
    assert export_months(spark, fact_rows(spark, rows), target).count() == 0
    rows[1] = (G, "A", dt.date(2025, 2, 5), "T2", 21, B2)
    second = export_months(spark, fact_rows(spark, rows), target).collect()
    assert [(r[0], r[1], r[2]) for r in second] == [(dt.date(2025, 2, 1), 1, 21)]
    assert files_of(tmp_path / "export/data/transaction_month=2025-01-01") == jan
    back = spark.read.parquet(f"{target}/data").drop("transaction_month")
    assert spark_rows(back.select(*FACT.fieldNames())) == spark_rows(fact_rows(spark, rows))


# Made-up feed rows for the streaming tests: two invoice batches and one till batch.
RULE_ROWS = [(1, "^Shop A", "Shop A", "集團外", "超商", "線下")]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _invoice(num, gid, place, day, amount, batch):
    return (num, gid, place, None, None, None, day, None, None, amount, "inv", batch)


def _till(rec, mid, day, amount, batch, job="23"):
    return (rec, job, mid, day, None, amount, 1, "cash", 1, 1, "till", batch)


def _land_batch(spark, root, n, invoices=(), tills=(), lines=()):
    for sub, rows, schema in (("invoices", invoices, INVOICES), ("till", tills, TILL), ("lines", lines, GROUP_LINES)):
        if rows:
            _write(spark, list(rows), schema, f"{root}/{sub}/b{n}")


BATCHES = [
    dict(invoices=[_invoice("I1", G, "Shop A 1", dt.date(2025, 7, 1), 100, B1),
                   _invoice("I2", G, "Nowhere", dt.date(2025, 7, 1), 0, B1)],
         tills=[_till("R1", G, dt.date(2025, 7, 1), 50, B1), _till("R2", G, dt.date(2025, 7, 1), 9, B1, job="99")],
         lines=[("I1", "001", "x", 1, B1)]),
    dict(invoices=[_invoice("I1", G, "Shop A 1", dt.date(2025, 7, 1), 120, B2),
                   _invoice("I3", "short", "Shop A 2", dt.date(2025, 7, 2), 5, B2)],
         lines=[("I1", "001", "x", 1, B1)]),
    dict(invoices=[_invoice("I4", G, "Shop A 3", dt.date(2025, 6, 2), 30, B3)],
         tills=[_till("R1", G, dt.date(2025, 7, 1), 55, B3)],
         lines=[("I4", "001", "x", 1, B3)]),
]


def _run(spark, root, state):
    landing = Landing(f"{root}/till", f"{root}/invoices", f"{root}/lines")
    for sub in ("till", "invoices", "lines"):
        os.makedirs(f"{root}/{sub}", exist_ok=True)
    store = FactStore(spark, f"{state}/store")
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    incremental_ingest(spark, landing, rules, store, f"{state}/checkpoint", f"{state}/metrics", timeout_s=300)
    return store


def test_streaming_result_independent_of_run_split(spark, tmp_path):
    one = tmp_path / "one"
    for i, b in enumerate(BATCHES):
        _land_batch(spark, one / "landing", i, **b)
    s1 = _run(spark, one / "landing", one / "state")
    got = {(r["transaction_id"]): (r["transaction_amount"], r["affiliation_type"]) for r in s1.read().collect()}
    # I1 is listed in its first batch only, so its newer version (batch 2) is not in-group.
    assert got == {"I1": (120, "集團外"), "R1": (55, "集團內"), "I4": (30, "集團內")}

    split = tmp_path / "split"
    for i, b in enumerate(BATCHES):
        _land_batch(spark, split / "landing", i, **b)
        s2 = _run(spark, split / "landing", split / "state")
    assert spark_rows(s2.read()) == spark_rows(s1.read())
    before = files_of(split / "state/store/fact")
    _run(spark, split / "landing", split / "state")                     # no new data: nothing changes
    assert files_of(split / "state/store/fact") == before
    # The same counts per arrival, whether three of them came in one micro-batch or in three.
    for run in (one, split):
        counts = gate_metrics(spark, str(run / "state/metrics")).orderBy("_ingest_dt", "check_name").collect()
        assert [tuple(r)[1:] for r in counts] == [
            ("valid_amount", 3, 1), ("valid_gid", 3, 0), ("valid_amount", 2, 0), ("valid_gid", 2, 1),
            ("valid_amount", 2, 0), ("valid_gid", 2, 0)]


def test_late_row_rewrites_only_its_bucket(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), buckets=4)
    jan = [(G, "A", dt.date(2025, 1, 1 + i % 28), f"T{i}", i, B1) for i in range(200)]
    store.initialize(fact_rows(spark, jan))
    month_dir = tmp_path / "store/fact/transaction_month=2025-01-01"
    before = {d.name: files_of(d) for d in month_dir.iterdir()}
    assert len(before) == 4
    store.upsert(fact_rows(spark, [(G, "A", dt.date(2025, 1, 1), "T0", 999, B2)]))
    after = {d.name: files_of(d) for d in month_dir.iterdir()}
    assert sum(before[k] != after[k] for k in before) == 1
    got = {r["transaction_id"]: r["transaction_amount"] for r in store.read().collect()}
    assert got["T0"] == 999 and len(got) == 200


def test_bucket_count_is_recorded_and_reused(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"), buckets=3)
    store.initialize(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1)]))
    reopened = FactStore(spark, str(tmp_path / "store"))
    assert reopened.buckets == 3
    auto = FactStore(spark, str(tmp_path / "auto"))
    auto.initialize(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1)]))
    assert auto.buckets == 1


def test_batch_ingest_twice_into_one_store_changes_nothing(spark, tmp_path):
    from spendgrid.plans.ingest import ingest_transactions

    from tests.conftest import data_dir

    root = str(tmp_path / "fact")
    first = spark_rows(ingest_transactions(spark, data_dir("sf0.001"), fact_root=root))
    second = spark_rows(ingest_transactions(spark, data_dir("sf0.001"), fact_root=root))
    assert first == second


def test_streaming_recovers_from_a_crash_inside_a_batch(spark, tmp_path, monkeypatch):
    clean = tmp_path / "clean"
    crash = tmp_path / "crash"
    for i, b in enumerate(BATCHES):
        _land_batch(spark, clean / "landing", i, **b)
        _land_batch(spark, crash / "landing", i, **b)
    expected = spark_rows(_run(spark, clean / "landing", clean / "state").read())

    original = FactStore.upsert
    calls = {"n": 0}

    def failing_upsert(self, rows):
        calls["n"] += 1
        if calls["n"] == 1:
            # Simulated failure after the batch's rows were staged but before the merge.
            self._write(_with_partitions(rows, self.buckets), f"{self.path}/_incoming/crashed",
                        dynamic=False)
            raise RuntimeError("simulated executor loss")
        return original(self, rows)

    monkeypatch.setattr(FactStore, "upsert", failing_upsert)
    with pytest.raises(RuntimeError):
        _run(spark, crash / "landing", crash / "state")
    monkeypatch.setattr(FactStore, "upsert", original)
    store = _run(spark, crash / "landing", crash / "state")
    assert spark_rows(store.read()) == expected


def test_daily_job_skips_marts_when_ingestion_fails(spark, tmp_path, monkeypatch):
    from spendgrid.plans import job

    def broken(*args, **kwargs):
        raise RuntimeError("feed unreadable")

    monkeypatch.setattr(job, "incremental_ingest", broken)
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    landing = Landing(str(tmp_path / "t"), str(tmp_path / "i"), str(tmp_path / "l"))
    with pytest.raises(job.IngestionFailed):
        job.daily_member_spend(spark, landing, rules, str(tmp_path / "state"))
    assert not (tmp_path / "state" / "marts").exists()


def test_new_as_of_date_rebuilds_from_activity_without_the_fact(spark, tmp_path):
    base = [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1), (G, "B", dt.date(2025, 2, 5), "T2", 20, B1)]
    root = str(tmp_path / "inc")
    marts.refresh_marts_incremental(spark, fact_rows(spark, base), root, AS_OF, RUN_TS)
    activity = files_of(tmp_path / "inc" / marts.ACTIVITY_TABLES[0])
    date_range = files_of(tmp_path / "inc" / "monthly_date_range")
    new_as_of = dt.date(2026, 3, 1)
    marts.refresh_marts_incremental(spark, fact_rows(spark, base), root, new_as_of, RUN_TS)
    assert files_of(tmp_path / "inc" / marts.ACTIVITY_TABLES[0]) == activity
    assert files_of(tmp_path / "inc" / "monthly_date_range") == date_range
    full = str(tmp_path / "full")
    marts.refresh_marts(spark, fact_rows(spark, base), full, new_as_of, RUN_TS)
    for name in marts.MART_TABLES:
        assert spark_rows(marts.MartStore(spark, root).read(name)) == \
            spark_rows(marts.MartStore(spark, full).read(name)), name


def test_store_fingerprints_change_only_for_rewritten_months(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"))
    store.initialize(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1),
                                       (G, "A", dt.date(2025, 2, 5), "T2", 20, B1)]))
    before = store.month_fingerprints()
    store.upsert(fact_rows(spark, [(G, "A", dt.date(2025, 2, 5), "T2", 21, B2)]))
    after = store.month_fingerprints()
    assert before[dt.date(2025, 1, 1)] == after[dt.date(2025, 1, 1)]
    assert before[dt.date(2025, 2, 1)] != after[dt.date(2025, 2, 1)]
    root = str(tmp_path / "marts")
    marts.refresh_marts_incremental(spark, store.read(), root, AS_OF, RUN_TS, fingerprints=before)
    counts = marts.refresh_marts_incremental(spark, store.read(), root, AS_OF, RUN_TS, fingerprints=after)
    full = marts.refresh_marts(spark, store.read(), str(tmp_path / "full"), AS_OF, RUN_TS)
    assert spark_rows(counts) == spark_rows(full)
    for name in marts.MART_TABLES:
        assert spark_rows(marts.MartStore(spark, root).read(name)) == \
            spark_rows(marts.MartStore(spark, str(tmp_path / "full")).read(name)), name


def test_daily_job_rerun_without_new_data_changes_nothing(spark, tmp_path):
    from spendgrid.plans.job import daily_member_spend

    for i, b in enumerate(BATCHES):
        _land_batch(spark, tmp_path / "landing", i, **b)
    landing = Landing(str(tmp_path / "landing/till"), str(tmp_path / "landing/invoices"),
                      str(tmp_path / "landing/lines"))
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    state = str(tmp_path / "state")
    first = spark_rows(daily_member_spend(spark, landing, rules, state, AS_OF, RUN_TS))
    marts_files = files_of(tmp_path / "state" / "marts" / "merchant_sales")
    second = spark_rows(daily_member_spend(spark, landing, rules, state, AS_OF, RUN_TS))
    assert first == second
    assert files_of(tmp_path / "state" / "marts" / "merchant_sales") == marts_files


def test_interrupted_copy_is_finished_by_the_writer_alone(spark, tmp_path, monkeypatch):
    store = FactStore(spark, str(tmp_path / "store"))
    store.initialize(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1),
                                       (G, "A", dt.date(2025, 2, 5), "T2", 20, B1)]))
    original = FactStore._apply

    def crash(self, staging):
        raise RuntimeError("simulated driver crash during the copy")

    monkeypatch.setattr(FactStore, "_apply", crash)
    with pytest.raises(RuntimeError):
        store.upsert(fact_rows(spark, [(G, "A", dt.date(2025, 2, 5), "T2", 21, B2)]))
    monkeypatch.setattr(FactStore, "_apply", original)
    reopened = FactStore(spark, str(tmp_path / "store"))
    before = files_of(tmp_path / "store")
    got = {r["transaction_id"]: r["transaction_amount"] for r in reopened.read().collect()}
    assert got == {"T1": 10, "T2": 20} and files_of(tmp_path / "store") == before
    reopened.upsert(fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T9", 1, B2)]))
    got = {r["transaction_id"]: r["transaction_amount"] for r in reopened.read().collect()}
    assert got == {"T1": 10, "T2": 21, "T9": 1}
    assert reopened.recover() == 0


def test_interrupted_first_load_is_repeated(spark, tmp_path):
    from spendgrid.plans.ingest import ingest_transactions

    from tests.conftest import data_dir

    expected = spark_rows(ingest_transactions(spark, data_dir("sf0.001"), fact_root=str(tmp_path / "whole")))
    os.makedirs(tmp_path / "half/fact/_temporary/0")
    again = spark_rows(ingest_transactions(spark, data_dir("sf0.001"), fact_root=str(tmp_path / "half")))
    assert again == expected


def test_repair_keeps_every_row_of_a_live_store(spark, tmp_path):
    from spendgrid.plans.ingest import ingest_transactions, reapply_late_overrides

    from tests.conftest import data_dir

    root = str(tmp_path / "fact")
    before = ingest_transactions(spark, data_dir("sf0.001"), fact_root=root).drop("affiliation_type")
    before = spark_rows(before)
    repaired = reapply_late_overrides(spark, data_dir("sf0.001"), fact_root=root)
    assert spark_rows(repaired.drop("affiliation_type")) == before
    listed = {r[0] for r in spark.read.parquet(f"{data_dir('sf0.001')}/group_invoice_lines.parquet")
              .where("seq_number = '001'").select("invoice_number").collect()} - {None}
    found = {r["affiliation_type"] for r in repaired.collect() if r["transaction_id"] in listed}
    assert found == {"集團內"}


def test_refresh_stopped_halfway_is_repeated_with_the_old_date(spark, tmp_path, monkeypatch):
    fact = fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), "T1", 10, B1)])
    root = str(tmp_path / "marts")
    marts.refresh_marts_incremental(spark, fact, root, AS_OF, RUN_TS)
    original = marts.MartStore.write

    def stops(self, name, df, dynamic):
        if name == "merchant_sales":
            raise RuntimeError("simulated crash")
        return original(self, name, df, dynamic)

    monkeypatch.setattr(marts.MartStore, "write", stops)
    with pytest.raises(RuntimeError):
        marts.refresh_marts_incremental(spark, fact, root, dt.date(2026, 1, 31), RUN_TS)
    monkeypatch.setattr(marts.MartStore, "write", original)
    marts.refresh_marts_incremental(spark, fact, root, AS_OF, RUN_TS)
    assert marts.MartStore(spark, root).read("member_merchant_rfm").first()["recency"] == 360


def test_marts_of_an_empty_fact_are_empty_tables(spark, tmp_path):
    counts = marts.refresh_marts(spark, fact_rows(spark, []), str(tmp_path / "marts"), AS_OF, RUN_TS)
    assert {r["mart"]: r["row_count"] for r in counts.collect()} == dict.fromkeys(marts.MART_TABLES, 0)


def test_changed_months_are_read_by_folder(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "store"))
    store.initialize(fact_rows(spark, [(G, "A", dt.date(2025, m, 5), "T1", 10, B1) for m in (1, 2)]))
    month = store.read_with_month().where(marts._month_filter([dt.date(2025, 1, 1)]))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_month" in plan


def test_a_month_that_left_the_fact_leaves_the_export(spark, tmp_path):
    rows = [(G, "A", dt.date(2025, m, 5), "T1", 10, B1) for m in (1, 2)]
    target = str(tmp_path / "export")
    export_months(spark, fact_rows(spark, rows), target)
    written = export_months(spark, fact_rows(spark, rows[:1]), target).collect()
    assert [tuple(r) for r in written] == [(dt.date(2025, 1, 1), 1, 10)]
    assert spark_rows(spark.read.parquet(f"{target}/data").select(*FACT.fieldNames())) == spark_rows(fact_rows(spark, rows[:1]))


def test_the_scheduled_job_counts_to_today_unless_told(spark, tmp_path, monkeypatch):
    from spendgrid.plans import job

    seen = []
    monkeypatch.setattr(job, "incremental_ingest", lambda *a, **k: None)
    monkeypatch.setattr(job, "refresh_marts_incremental", lambda s, f, r, as_of, run_ts, **k: seen.append(as_of)
                        or spark.createDataFrame([], "mart string, row_count bigint"))
    landing, rules = Landing("t", "i", "l"), spark.createDataFrame(RULE_ROWS, RULES)
    late = dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc)
    job.daily_member_spend(spark, landing, rules, str(tmp_path), run_ts=late)
    job.daily_member_spend(spark, landing, rules, str(tmp_path), run_ts=late, time_zone="UTC")
    job.daily_member_spend(spark, landing, rules, str(tmp_path), AS_OF)
    assert seen == [dt.date(2026, 3, 2), dt.date(2026, 3, 1), AS_OF]


def test_late_listings_repair_any_other_affiliation(spark, tmp_path):
    """The third label is made up for the test."""
    from spendgrid.plans.ingest import reapply_late_overrides

    store = FactStore(spark, str(tmp_path / "fact"))
    given = fact_rows(spark, [(G, "A", dt.date(2025, 1, 5), i, 10, B1) for i in ("L1", "L2", "X")])
    store.initialize(given.withColumn("affiliation_type", F.when(F.col("transaction_id") == "L1", "partner").otherwise("集團外")))
    source = tmp_path / "source"
    spark.createDataFrame([(i, "001", "", 1, B2) for i in ("L1", "L2")], GROUP_LINES).write.parquet(
        str(source / "group_invoice_lines.parquet"))
    repaired = reapply_late_overrides(spark, str(source), fact_root=str(tmp_path / "fact"))
    assert {r.transaction_id: r.affiliation_type for r in repaired.collect()} == {"L1": "集團內", "L2": "集團內", "X": "集團外"}


def test_batch_ingestion_keeps_its_gate_counts(spark, tmp_path):
    from spendgrid.plans.ingest import ingest_transactions

    from tests.conftest import data_dir

    ingest_transactions(spark, data_dir("sf0.001"), fact_root=str(tmp_path / "fact"))
    counts = {r.check_name: r for r in spark.read.parquet(str(tmp_path / "fact/_gate_counts")).collect()}
    assert set(counts) == {"valid_amount", "valid_gid"}
    assert all(0 < r.failed_rows < r.checked_rows for r in counts.values())


def _month_of(spark, count, amount, arrived):
    return fact_rows(spark, [(G, f"shop {i}", dt.date(2025, 1, 1 + i % 28), f"T{i}", amount + i, arrived)
                             for i in range(count)])


def test_a_growing_month_gets_more_buckets(spark, tmp_path):
    root = str(tmp_path / "store")
    FactStore(spark, root).upsert(_month_of(spark, 50, 0, B1).unionByName(
        fact_rows(spark, [(G, "A", dt.date(2025, 2, 5), "F1", 20, B1)])))
    february = files_of(tmp_path / "store/fact/transaction_month=2025-02-01")
    FactStore(spark, root, partition_bytes=4000).upsert(_month_of(spark, 600, 100, B2))
    grown = FactStore(spark, root).grown_months()
    folders = {d.name for d in (tmp_path / "store/fact/transaction_month=2025-01-01").iterdir()}
    assert grown.keys() == {"2025-01-01"} and len(folders) == grown["2025-01-01"] >= 2
    assert files_of(tmp_path / "store/fact/transaction_month=2025-02-01") == february

    before = files_of(tmp_path / "store/fact")
    FactStore(spark, root).upsert(fact_rows(spark, [(G, "A", dt.date(2025, 1, 8), "T7", 1, B3)]))
    after = files_of(tmp_path / "store/fact")
    assert len({p.parent for p in after.keys() - before.keys()}) == 1          # one smaller partition
    got = {r["transaction_id"]: r["transaction_amount"] for r in FactStore(spark, root).read().collect()}
    assert FactStore(spark, root).read().count() == len(got) == 601
    assert got == {f"T{i}": 100 + i for i in range(600)} | {"T7": 1, "F1": 20}


def test_growth_survives_a_crash_during_the_copy(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    FactStore(spark, root).upsert(_month_of(spark, 50, 0, B1))
    original = FactStore._apply

    def crash(self, staging):
        raise RuntimeError("simulated driver crash during the copy")

    monkeypatch.setattr(FactStore, "_apply", crash)
    with pytest.raises(RuntimeError):
        FactStore(spark, root, partition_bytes=4000).upsert(_month_of(spark, 600, 100, B2))
    assert not FactStore(spark, root).grown_months()
    monkeypatch.setattr(FactStore, "_apply", original)
    FactStore(spark, root).upsert(_month_of(spark, 600, 1000, B3))
    assert FactStore(spark, root).grown_months()["2025-01-01"] >= 2
    assert sorted(r[0] for r in FactStore(spark, root).read().select("transaction_amount").collect()) == \
        [1000 + i for i in range(600)]


def test_a_month_waits_while_a_partition_could_not_be_replaced(spark, tmp_path):
    root = str(tmp_path / "store")
    row = fact_rows(spark, [(G, "A", None, "T1", 10, B1)])
    FactStore(spark, root).upsert(row)
    for _ in range(3):                     # one row fills one bucket only, at times not the first
        FactStore(spark, root, partition_bytes=10).upsert(row)
        assert FactStore(spark, root).read().count() == 1


def test_a_merge_shuffles_its_rows_once(spark, tmp_path, monkeypatch):
    store = FactStore(spark, str(tmp_path / "store"))
    store.upsert(_month_of(spark, 50, 0, B1))
    plans, write = [], DataFrameWriter.parquet

    def recorded(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    store.upsert(_month_of(spark, 60, 100, B2))
    assert sum(plan.count("Exchange hashpartitioning") for plan in plans) == 1
    assert sorted(r[0] for r in store.read().select("transaction_amount").collect()) == [100 + i for i in range(60)]


def _codecs(folder):
    return {f.suffixes[-2] for f in folder.rglob("*.parquet") if f.is_file()}


def test_the_fact_and_its_working_folders_are_packed_tightly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("spendgrid.plans.fact_store._remove_own_dir", lambda *_: None)
    store = FactStore(spark, str(tmp_path))
    store.initialize(_month_of(spark, 50, 0, B1))
    store.upsert(_month_of(spark, 60, 100, B2))
    assert [_codecs(tmp_path / f) for f in ("fact", "_incoming", "_staging")] == [{".zstd"}] * 3


def test_marts_are_packed_tightly(spark, tmp_path):
    marts.refresh_marts(spark, _month_of(spark, 50, 0, B1), str(tmp_path), AS_OF, RUN_TS)
    assert all(_codecs(tmp_path / name) == {".zstd"} for name in marts.MART_TABLES + marts.ACTIVITY_TABLES)


def test_only_rows_that_a_listing_may_change_are_joined(spark):
    rows = [("invoice", "集團外", "A1", B1), ("invoice", "集團外", "A1", B2), ("invoice", "集團內", "A2", B1),
            ("invoice", None, "A1", B1), ("till", "集團外", "A1", B1), ("invoice", "集團外", None, B1)]
    batch = spark.createDataFrame(rows, "feed string, affiliation_type string, transaction_id string, _ingest_dt timestamp")
    lines = spark.createDataFrame([("A1", "001", "x", 1, B1)] * 2 + [("A2", "002", "x", 1, B1)], GROUP_LINES)
    out = apply_batch_overrides(batch, lines)
    changed = {rows[0]: "集團內", rows[3]: "集團內"}
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(str((r[0], changed.get(r, r[1]), *r[2:])) for r in rows)
    joined = out._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1].split("LogicalRDD")[0]
    assert "<=> invoice" in joined and "<=> 集團內" in joined
