"""Jobs over the raw feeds: labelling, overrides, conforming, gating and feed audits.

Each job takes a SparkSession and the folder holding the source tables and returns a lazy
DataFrame; jobs that must persist something (the quarantine) write it and return the
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendgrid.functions.columns import observation as unique_observation
from spendgrid.functions.rules import RuleBook
from spendgrid.labels import TILL_CHAIN
from spendgrid.operators import audits, conform, merchants, overrides, quality, upsert
from spendgrid.operators.conform import FEED
from spendgrid.plans.params import DEFAULT_LAG_DAYS
from spendgrid.session import work_dir
from spendgrid.sources.schemas import FACT_COLUMNS
from spendgrid.sources.tables import Sources


def _context(spark: SparkSession, source_dir: str) -> tuple[Sources, RuleBook, DataFrame]:
    sources = Sources(spark, source_dir)
    book = RuleBook.from_frame(sources.rules)
    return sources, book, merchants.merchant_dimension(sources.rules, book.fallback)


def merchant_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant attribute lookup: one row per rule name (first rule wins) plus the fallback."""
    return merchants.merchant_dimension(Sources(spark, source_dir).rules)


def classify_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct invoice place name with its merchant, winning rule and row count."""
    sources, book, _ = _context(spark, source_dir)
    return merchants.classify_places(sources.invoices, book)


def unmatched_place_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names no rule matches, with their volume, to guide new rules."""
    sources, book, _ = _context(spark, source_dir)
    return merchants.unmatched_place_names(sources.invoices, book)


def rule_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place names matched by several rules, every match listed with the winner."""
    sources, book, _ = _context(spark, source_dir)
    return merchants.rule_overlap_report(sources.invoices, book)


def rule_hit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rule: matching rows, winning rows and places won (finds shadowed and dead rules)."""
    sources, book, _ = _context(spark, source_dir)
    return merchants.rule_hit_counts(sources.invoices, sources.rules, book)


def stale_merchant_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose stored merchant differs from what the current rules assign."""
    sources, book, _ = _context(spark, source_dir)
    return merchants.stale_merchant_labels(sources.fact, book, TILL_CHAIN, TILL_CHAIN)


def latest_invoice_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest arrival time of the invoice feed."""
    return overrides.latest_invoice_batch(Sources(spark, source_dir).invoices)


def override_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers listed as in-group (line 001) in the newest invoice batch."""
    sources = Sources(spark, source_dir)
    return overrides.newest_batch_keys(sources.group_lines, sources.invoices)


def conform_till(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member purchases of the till feed as transactions with the chain's labels."""
    return conform.conform_till(Sources(spark, source_dir).till)


def enrich_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice row labelled, overridden (newest batch) and conformed."""
    sources, book, dim = _context(spark, source_dir)
    return conform.enrich_invoices(sources.invoices, sources.group_lines, book, dim)


def _unified(spark: SparkSession, source_dir: str, with_feed: bool = False) -> DataFrame:
    sources, book, dim = _context(spark, source_dir)
    return conform.unified_transactions(sources.till, sources.invoices, sources.group_lines,
                                        book, dim, with_feed=with_feed)


def union_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """All conformed till and invoice rows before the quality gate."""
    return _unified(spark, source_dir)


def quality_gate(spark: SparkSession, source_dir: str,
                 observation: Observation | None = None) -> DataFrame:
    """Unified rows passing the amount and member-id checks.

    Failures per check (``valid_amount_failed``, ``valid_gid_failed``) are collected into
    ``observation`` when the result is computed.
    """
    obs = observation or unique_observation("quality_gate")
    return quality.gate(_unified(spark, source_dir), observation=obs)


def gate_rejects(spark: SparkSession, source_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows the gate drops, with their feed and failed checks, written to a quarantine table."""
    rejects = quality.gate_rejects(_unified(spark, source_dir, with_feed=True)).select(
        FEED, "failed_checks", *FACT_COLUMNS)
    target = quarantine_dir or work_dir(spark, "quarantine")
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version per transaction key over the gated feed rows alone."""
    return upsert.latest_per_key(quality.gate(_unified(spark, source_dir)))


def quality_gate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and batch: rows read, job-filtered, failing each check and passed."""
    sources = Sources(spark, source_dir)
    return quality.gate_report(sources.till, sources.invoices)


def feed_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival profile of each feed batch."""
    sources = Sources(spark, source_dir)
    return audits.feed_batch_summary(sources.till, sources.invoices, sources.group_lines)


def late_arrivals(spark: SparkSession, source_dir: str, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Gated rows arriving more than ``lag_days`` after their date, per feed and month."""
    sources = Sources(spark, source_dir)
    unlabelled = sources.invoices.withColumns({c: F.lit(None) for c in LABEL_COLUMNS})  # no label is reported
    rows = conform.union_feeds(conform.conform_till(sources.till, with_feed=True),
                               conform.conform_invoices(unlabelled, with_feed=True))
    return audits.late_arrivals(quality.gate(rows), lag_days)


def restated_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction keys arriving in several distinct versions."""
    return upsert.restated_transactions(quality.gate(_unified(spark, source_dir)))


def conflicting_invoice_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice numbers re-sent under another member or date."""
    return audits.conflicting_invoice_versions(Sources(spark, source_dir).invoices)


def orphan_override_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-group listings whose invoice is not in the listing's batch."""
    sources = Sources(spark, source_dir)
    return overrides.orphan_override_keys(sources.group_lines, sources.invoices)


def override_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice volume switched to in-group by same-batch listings, per merchant."""
    sources, book, dim = _context(spark, source_dir)
    return audits.override_hits(sources.invoices, sources.group_lines, book, dim)


def override_scope_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice rows per (newest-batch, same-batch) override outcome."""
    sources, book, dim = _context(spark, source_dir)
    return audits.override_scope_comparison(sources.invoices, sources.group_lines, book, dim)



def table_scan(spark: SparkSession, source_dir: str, table: str = "txn_fact") -> DataFrame:
    """Snapshot of one source table with its declared schema (the stored fact by default)."""
    return Sources(spark, source_dir).table(table)


INVOICE_KEYS = ["invoice_number", "gid", "place_name", "invoice_date", "amount", "_ingest_dt"]
LABEL_COLUMNS = ["merchant_name", "affiliation_type", "merchant_category", "sales_channel"]


def classify_merchant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice row with the merchant its place name gets from the ordered rules."""
    sources, book, _ = _context(spark, source_dir)
    return sources.invoices.select(
        "invoice_number", "place_name", "_ingest_dt",
        book.merchant_name(F.col("place_name")).alias("merchant_name"))


def merchant_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice row with its merchant and that merchant's dimension attributes."""
    sources, book, dim = _context(spark, source_dir)
    return merchants.label_invoices(sources.invoices, book, dim).select(*INVOICE_KEYS, *LABEL_COLUMNS)


def override_affiliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled invoice rows after the newest-batch in-group override."""
    sources, book, dim = _context(spark, source_dir)
    labelled = merchants.label_invoices(sources.invoices, book, dim)
    keys, on = overrides.override_keys_for(overrides.NEWEST, sources.group_lines, sources.invoices)
    return overrides.apply_override(labelled, keys, on).select(*INVOICE_KEYS, *LABEL_COLUMNS)


def conform_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled invoice rows as transactions, with the rule affiliation (no override)."""
    sources, book, dim = _context(spark, source_dir)
    return conform.conform_invoices(merchants.label_invoices(sources.invoices, book, dim))
