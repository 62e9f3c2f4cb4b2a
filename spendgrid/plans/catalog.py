"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendgrid.plans import activity_reports, erasure, feeds, history, ingest, member_ids, member_reports, refresh

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in (
        (feeds, [
            "merchant_dimension", "classify_places", "unmatched_place_names",
            "rule_overlap_report", "rule_hit_counts", "stale_merchant_labels",
            "latest_invoice_batch", "override_keys", "conform_till", "enrich_invoices",
            "union_feeds", "quality_gate", "gate_rejects", "upsert_latest",
            "quality_gate_report", "feed_batch_summary", "late_arrivals",
            "restated_transactions", "conflicting_invoice_versions", "orphan_override_keys",
            "override_hits", "override_scope_comparison", "table_scan", "classify_merchant",
            "merchant_attributes", "override_affiliation", "conform_invoices",
        ]),
        (ingest, ["ingest_transactions", "replay_fact_new_version", "reapply_late_overrides"]),
        (member_reports, [
            "member_merchant_rfm", "member_affiliation_rfm", "member_category_rfm",
            "merchant_sales", "affiliation_sales", "category_sales",
            "merchant_recency_stats", "merchant_frequency_stats", "merchant_monetary_stats",
            "affiliation_recency_stats", "affiliation_frequency_stats",
            "affiliation_monetary_stats", "monthly_date_range", "rfm_stats_exact_median",
            "monetary_quantiles", "approx_unique_members", "fact_to_mart_reconciliation",
            "merchant_sales_mom",
        ]),
        (activity_reports, [
            "monthly_active_members", "member_retention_monthly", "merchant_retention_monthly",
            "top_merchants_monthly", "member_in_group_share",
            "cross_group_members_monthly", "merchants_under_both_affiliations",
            "high_volume_members", "merchant_cross_shopping", "member_lifetime_summary",
            "future_dated_transactions", "rfm_quintile_scores", "rfm_kmeans_segments",
        ]),
        (history, ["relabel_fact_by_rule_history", "rule_change_impact", "transaction_version_history", "sales_as_published",
                   "member_rfm_history", "member_cohort_value", "till_invoice_double_counts", "member_repurchase_model",
                   "group_merchant_offers"]),
        (erasure, ["erase_members"]),
        (member_ids, ["resolve_member_ids"]),
        (refresh, ["refresh_marts", "refresh_marts_incremental", "export_fact_by_month",
                   "materialize_table"]),
    )
    for name in names
}

# Shorter names of two jobs.
JOBS["latest_batch"] = feeds.latest_invoice_batch
JOBS["full_replay"] = ingest.replay_fact_new_version
