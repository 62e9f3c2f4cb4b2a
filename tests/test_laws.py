"""Laws across jobs: gate-before-upsert, 64-bit sums, replay versions, conservation."""

import datetime as dt

import pytest

from spendgrid.operators import rfm
from spendgrid.plans import marts
from spendgrid.operators.quality import gate
from spendgrid.plans.catalog import JOBS
from spendgrid.plans.fact_store import FactStore
from spendgrid.sources.schemas import FACT

from tests.conftest import data_dir, spark_rows

G = "K" * 32
T0, T1 = dt.datetime(2025, 7, 1, 2), dt.datetime(2025, 7, 2, 2)
D = dt.date(2025, 6, 30)


def rows(spark, data):
    return spark.createDataFrame(
        [(g, "集團外", "c", "m", "線下", "p", d, i, a, "f", t) for g, d, i, a, t in data], FACT)


def test_invalid_correction_keeps_the_older_valid_row(spark, tmp_path):
    store = FactStore(spark, str(tmp_path / "s"))
    store.initialize(rows(spark, [(G, D, "I1", 100, T0)]))
    store.upsert(gate(rows(spark, [(G, D, "I1", 0, T1), (G, D, "I1", None, T1)])))
    assert [r["transaction_amount"] for r in store.read().collect()] == [100]


def test_sums_beyond_32_bits_are_exact(spark):
    big = 2_147_483_647
    fact = rows(spark, [(G, D, "I1", big, T0), (G, D, "I2", big, T0), (G, D, "I3", 3, T0)])
    mm = rfm.member_merchant_rfm(fact, dt.date(2025, 12, 31))
    assert mm.first()["monetary"] == 2 * big + 3
    s = marts.merchant_sales(mm, dt.datetime(2026, 1, 1)).first()
    assert (s["total_transaction_amount"], s["avg_transaction_amount"]) == (2 * big + 3, (2 * big + 3) // 3)


def test_replay_versions_are_separate_and_repeatable(spark, tmp_path):
    replay = JOBS["replay_fact_new_version"]
    root = str(tmp_path / "replay")
    v1 = spark_rows(replay(spark, data_dir("sf0.001"), version=1, fact_root=root))
    v1_again = spark_rows(replay(spark, data_dir("sf0.001"), version=1, fact_root=root))
    v2 = spark_rows(replay(spark, data_dir("sf0.001"), version=2, fact_root=root))
    assert v1 == v1_again == v2
    assert (tmp_path / "replay" / "v1").exists() and (tmp_path / "replay" / "v2").exists()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_to_marts_conserves_transactions_and_amounts(spark, folder):
    out = JOBS["fact_to_mart_reconciliation"](spark, data_dir(folder)).collect()
    assert out and all(r["balanced"] for r in out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_keys_are_unique_after_ingestion(spark, folder):
    fact = JOBS["ingest_transactions"](spark, data_dir(folder))
    keys = fact.groupBy("gid", "transaction_id", "transaction_date").count()
    assert keys.where("count > 1").count() == 0


def test_enrichment_keeps_the_invoice_row_count(spark):
    from spendgrid.sources.tables import Sources

    src = Sources(spark, data_dir("odd"))
    assert JOBS["enrich_invoices"](spark, data_dir("odd")).count() == src.invoices.count()
