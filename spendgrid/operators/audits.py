"""Source and fact audits: batch profiles, late and future-dated rows, invoice conflicts,
and the reach of the in-group override."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start, utc_date
from spendgrid.functions.rules import RuleBook
from spendgrid.labels import IN_GROUP, OUT_GROUP
from spendgrid.operators.conform import FEED
from spendgrid.operators.merchants import label_invoices
from spendgrid.operators.overrides import flag_listed, newest_batch_keys, same_batch_keys
from spendgrid.operators.rfm import MONTH, as_date


def feed_batch_summary(till: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per feed and arrival batch: rows, files, members, amount and date span."""

    def profile(df: DataFrame, feed: str, member: str | None, amount: str, date: str | None) -> DataFrame:
        null_long = F.lit(None).cast("long")
        null_date = F.lit(None).cast("date")
        return df.groupBy("_ingest_dt").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            (F.count_distinct("_source_file").cast("long") if member else F.max(null_long)).alias("files"),
            (F.count_distinct(member).cast("long") if member else F.max(null_long)).alias("members"),
            F.sum(F.col(amount).cast("long")).alias("total_amount"),
            (F.min(date) if date else F.max(null_date)).alias("min_date"),
            (F.max(date) if date else F.max(null_date)).alias("max_date"),
        ).select(F.lit(feed).alias("feed"), "*")

    return (
        profile(till, "till", "mid", "total_sm_of_mny", "data_date")
        .unionByName(profile(invoices, "invoice", "gid", "amount", "invoice_date"))
        .unionByName(profile(lines, "group_lines", None, "line_amount", None))
    )


def late_arrivals(gated_with_feed: DataFrame, lag_days: int = 7) -> DataFrame:
    """Gated rows arriving more than ``lag_days`` after their transaction date."""
    lag = F.datediff(utc_date("_ingest_dt"), F.col("transaction_date"))
    return (
        gated_with_feed.where(F.col("transaction_date").isNotNull())
        .withColumn("_lag", lag)
        .where(F.col("_lag") > lag_days)
        .groupBy(FEED, month_start("transaction_date").alias(MONTH))
        .agg(
            F.count(F.lit(1)).cast("long").alias("late_rows"),
            F.sum(F.col("transaction_amount").cast("long")).alias("late_amount"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def conflicting_invoice_versions(invoices: DataFrame) -> DataFrame:
    """Invoice numbers seen under more than one (member, date) pair.

    Null counts as a value, so nulls are mapped to a sentinel struct field before the
    distinct counts; a two-level aggregation keeps every step map-side combinable.
    """
    pairs = (
        invoices.where(F.col("invoice_number").isNotNull())
        .groupBy("invoice_number", "gid", "invoice_date")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    gid_key = F.struct(F.col("gid").isNull(), F.col("gid"))
    date_key = F.struct(F.col("invoice_date").isNull(), F.col("invoice_date"))
    return (
        pairs.groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).cast("long").alias("key_count"),
            F.sum("_rows").cast("long").alias("row_count"),
            F.count_distinct(gid_key).cast("long").alias("distinct_gids"),
            F.count_distinct(date_key).cast("long").alias("distinct_dates"),
        )
        .where(F.col("key_count") > 1)
    )


def future_dated_transactions(fact: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    """Fact rows dated after the as-of date, with the number of days ahead."""
    ahead = F.datediff(F.col("transaction_date"), as_date(as_of))
    return fact.where(F.col("transaction_date") > as_date(as_of)).select(
        "gid", "transaction_id", "transaction_date", "merchant_name", "transaction_amount",
        ahead.cast("int").alias("days_ahead"),
    )


def override_hits(invoices: DataFrame, lines: DataFrame, book: RuleBook, dimension: DataFrame,
                  out_group: str = OUT_GROUP) -> DataFrame:
    """Invoice volume switched from outside to in-group by same-batch listings, per merchant."""
    labelled = label_invoices(invoices, book, dimension)
    flagged = flag_listed(labelled, same_batch_keys(lines),
                          {"invoice_number": "invoice_number", "_ingest_dt": "_ingest_dt"})
    return (
        flagged.where(F.col("_listed") & (F.col("affiliation_type") == out_group))
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).cast("long").alias("overridden_rows"),
             F.sum(F.col("amount").cast("long")).alias("overridden_amount"))
    )


def override_scope_comparison(invoices: DataFrame, lines: DataFrame, book: RuleBook,
                              dimension: DataFrame, in_group: str = IN_GROUP) -> DataFrame:
    """Invoice rows and amount per (newest-batch, same-batch) affiliation outcome."""
    labelled = label_invoices(invoices, book, dimension)
    newest = flag_listed(labelled, newest_batch_keys(lines, invoices),
                         {"invoice_number": "invoice_number"}, flag="_newest")
    both = flag_listed(newest, same_batch_keys(lines),
                       {"invoice_number": "invoice_number", "_ingest_dt": "_ingest_dt"}, flag="_same")
    rule = F.col("affiliation_type")
    return both.groupBy(
        F.when(F.col("_newest"), F.lit(in_group)).otherwise(rule).alias("newest_scope"),
        F.when(F.col("_same"), F.lit(in_group)).otherwise(rule).alias("same_batch_scope"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"),
          F.sum(F.col("amount").cast("long")).alias("amount"))
