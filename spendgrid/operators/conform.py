"""Conform the feeds to the eleven transaction columns and unite them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.rules import RuleBook
from spendgrid.labels import TillLabels
from spendgrid.operators.merchants import label_invoices
from spendgrid.operators.overrides import NEWEST, apply_override, override_keys_for
from spendgrid.sources.schemas import FACT

FEED = "feed"
TILL_FEED = "till"
INVOICE_FEED = "invoice"


def _typed(df: DataFrame, extra: list[str] = ()) -> DataFrame:
    return df.select(*extra, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT.fields])


def conform_till(till: DataFrame, labels: TillLabels = TillLabels(), with_feed: bool = False) -> DataFrame:
    """Member purchases of the till feed (job id exactly as configured) as transactions."""
    rows = till.where(F.col("job_id") == F.lit(labels.job_id)).select(
        F.col("mid").alias("gid"),
        F.lit(labels.affiliation_type).alias("affiliation_type"),
        F.lit(labels.merchant_category).alias("merchant_category"),
        F.lit(labels.merchant_name).alias("merchant_name"),
        F.lit(labels.sales_channel).alias("sales_channel"),
        F.lit(labels.place_name).alias("place_name"),
        F.col("data_date").alias("transaction_date"),
        F.col("rec_no").alias("transaction_id"),
        F.col("total_sm_of_mny").alias("transaction_amount"),
        "_source_file",
        "_ingest_dt",
    )
    if with_feed:
        rows = rows.withColumn(FEED, F.lit(TILL_FEED))
    return _typed(rows, [FEED] if with_feed else [])


def conform_invoices(labelled: DataFrame, with_feed: bool = False) -> DataFrame:
    """Labelled invoice rows as transactions."""
    rows = labelled.select(
        "gid", "affiliation_type", "merchant_category", "merchant_name", "sales_channel",
        "place_name",
        F.col("invoice_date").alias("transaction_date"),
        F.col("invoice_number").alias("transaction_id"),
        F.col("amount").alias("transaction_amount"),
        "_source_file",
        "_ingest_dt",
    )
    if with_feed:
        rows = rows.withColumn(FEED, F.lit(INVOICE_FEED))
    return _typed(rows, [FEED] if with_feed else [])


def enrich_invoices(invoices: DataFrame, lines: DataFrame, book: RuleBook, dimension: DataFrame,
                    scope: str = NEWEST, with_feed: bool = False) -> DataFrame:
    """Label every invoice row, apply the in-group override, conform to transaction columns.

    The override runs after the rule labels, so a listing beats the rule; it changes only
    the affiliation, so one merchant can appear under both affiliations.
    """
    labelled = label_invoices(invoices, book, dimension)
    keys, on = override_keys_for(scope, lines, invoices)
    overridden = apply_override(labelled, keys, on)
    return conform_invoices(overridden, with_feed)


def union_feeds(till_rows: DataFrame, invoice_rows: DataFrame) -> DataFrame:
    """Till rows followed by invoice rows, repeats kept."""
    return till_rows.unionByName(invoice_rows)


def unified_transactions(till: DataFrame, invoices: DataFrame, lines: DataFrame, book: RuleBook,
                         dimension: DataFrame, scope: str = NEWEST,
                         labels: TillLabels = TillLabels(), with_feed: bool = False) -> DataFrame:
    """Both feeds conformed and united, before the quality gate."""
    return union_feeds(
        conform_till(till, labels, with_feed),
        enrich_invoices(invoices, lines, book, dimension, scope, with_feed),
    )

