"""Erasure of members: what goes, what stays, and that nobody comes back. All rows are invented."""

import datetime as dt

from spendgrid.plans.erasure import erase_members
from spendgrid.plans.ingest import ingest_transactions
from spendgrid.plans.marts import MartStore
from spendgrid.sources.schemas import FACT, GROUP_LINES, INVOICES, RULES, TILL

GONE, STAYS = "Gone0000000000001", "Stays000000000001"
DAY, ARRIVED = dt.date(2025, 7, 1), dt.datetime(2025, 7, 2, 2, tzinfo=dt.timezone.utc)


def _table(spark, folder, name, schema, rows):
    filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{name}.parquet")


def _sources(spark, folder):
    stamp = {"_source_file": "f", "_ingest_dt": ARRIVED}
    _table(spark, folder, "einvoices", INVOICES, [
        {"gid": g, "invoice_number": n, "place_name": "shop", "invoice_date": DAY, "amount": 5, **stamp}
        for g, n in ((GONE, "I1"), (f"　{GONE.upper()}\t", "I2"), (STAYS, "I3"), (None, "I4"), (GONE, None))])
    _table(spark, folder, "till_receipts", TILL, [
        {"mid": m, "job_id": j, "rec_no": "R", "data_date": DAY, "total_sm_of_mny": 7, **stamp}
        for m, j in ((GONE, "23"), (GONE.lower(), "99"), (STAYS, "23"))])
    _table(spark, folder, "group_invoice_lines", GROUP_LINES, [
        {"invoice_number": n, "seq_number": "001", "_ingest_dt": ARRIVED} for n in ("I1", "I1", "I2", "I3", "F1", None)])
    _table(spark, folder, "txn_fact", FACT, [
        {"gid": g, "transaction_id": n, "transaction_date": DAY, "transaction_amount": 9, "merchant_name": "m",
         "merchant_category": "c", "affiliation_type": "a", **stamp} for g, n in ((GONE, "F1"), (STAYS, "F2"))])
    _table(spark, folder, "merchant_rules", RULES, [
        {"priority": 1, "pattern": "shop", "name": "Shop", "affiliation_type": "a", "merchant_category": "c",
         "sales_channel": "s"}])


def test_members_go_whole_and_stay_out(spark, tmp_path):
    given, target = str(tmp_path / "given"), str(tmp_path / "target")
    _sources(spark, given)
    counts = {r[0]: tuple(r)[1:] for r in erase_members(spark, given, (f" {GONE}",), target).collect()}
    assert counts == {"einvoices": (5, 3, 2), "till_receipts": (3, 2, 1), "txn_fact": (2, 1, 1),
                      "group_invoice_lines": (6, 4, 2)}
    assert {r.gid for r in MartStore(spark, f"{target}/marts").read("member_merchant_rfm").collect()} == {STAYS}

    again = erase_members(spark, target, (GONE,), str(tmp_path / "again"))
    assert {r.erased_rows for r in again.collect()} == {0}

    replayed = ingest_transactions(spark, given, fact_root=f"{target}/fact_store").collect()
    assert sorted((r.gid, r.transaction_id) for r in replayed) == [(STAYS, "F2"), (STAYS, "I3"), (STAYS, "R")]
