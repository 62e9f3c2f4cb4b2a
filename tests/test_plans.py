"""Physical plans: pushed filters, pruned scans, broadcast dimension, no Python evaluation."""

import pytest
from spendgrid.plans.catalog import JOBS

from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
LAZY_JOBS = [
    "enrich_invoices", "quality_gate", "upsert_latest", "classify_places", "rule_hit_counts",
    "member_merchant_rfm", "merchant_sales", "affiliation_monetary_stats", "member_retention_monthly",
    "merchant_cross_shopping", "restated_transactions", "override_scope_comparison",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, name):
    plan = plan_text(JOBS[name](spark, data_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_till_job_filter_is_pushed_to_the_scan(spark):
    plan = plan_text(JOBS["conform_till"](spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(job_id), EqualTo(job_id,23)]" in plan


def test_rfm_scan_reads_only_needed_columns(spark):
    plan = plan_text(JOBS["member_merchant_rfm"](spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("place_name", "_source_file", "sales_channel"):
        assert unused not in scan.split("ReadSchema")[1]


def test_dimension_is_broadcast_and_invoices_are_not_shuffled_for_labels(spark):
    plan = plan_text(JOBS["merchant_attributes"](spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_listing_marker_is_pushed_into_the_listing_scan(spark):
    plan = plan_text(JOBS["override_keys"](spark, data_dir("sf0.01")))
    scan = [l for l in plan.splitlines() if "group_invoice_lines" in l][0]
    assert "EqualTo(seq_number,001)" in scan and "Subquery subquery" in plan


def test_latest_per_key_reduces_before_the_shuffle(spark):
    plan = plan_text(JOBS["upsert_latest"](spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_late_arrivals_compute_no_labels(spark):
    plan = plan_text(JOBS["late_arrivals"](spark, data_dir("sf0.01")))
    assert "Join" not in plan and "RLIKE" not in plan


def test_member_summary_reduces_the_fact_before_it_counts_distinct_values(spark):
    plan = plan_text(JOBS["member_lifetime_summary"](spark, data_dir("sf0.01")))
    _, expand, below = plan.rpartition("Expand ")
    assert expand and "HashAggregate" in below
