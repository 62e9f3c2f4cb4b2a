"""Merchant labelling: the merchant dimension, place-name classification and rule audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.functions.rules import RuleBook
from spendgrid.labels import Fallback

DIMENSION_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("affiliation_type", T.StringType(), True),
    T.StructField("merchant_category", T.StringType(), True),
    T.StructField("sales_channel", T.StringType(), True),
])


def merchant_dimension(rules: DataFrame, fallback: Fallback = Fallback()) -> DataFrame:
    """One row per merchant name with the attributes of its lowest-priority rule.

    A name may appear under several patterns; its first rule decides its attributes. The
    fallback row is always present and takes precedence over a rule carrying its name.
    """
    named = (
        rules.where(F.col("name") != F.lit(fallback.name))
        .groupBy("name")
        .agg(F.min_by(F.struct("affiliation_type", "merchant_category", "sales_channel"),
                      F.col("priority")).alias("attrs"))
        .select("name", "attrs.*")
    )
    fallback_row = rules.sparkSession.createDataFrame(
        [(fallback.name, fallback.affiliation_type, fallback.merchant_category,
          fallback.sales_channel)],
        DIMENSION_SCHEMA,
    )
    return named.unionByName(fallback_row)


def place_volume(invoices: DataFrame) -> DataFrame:
    """Rows, amount and first arrival per distinct place name (null included).

    Aggregating before any rule is applied means each regular expression runs once per
    distinct name, and the partial aggregation absorbs very popular names map-side.
    """
    return invoices.groupBy("place_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total_amount"),
        F.min("_ingest_dt").alias("first_ingest_dt"),
    )


def classify_places(invoices: DataFrame, book: RuleBook) -> DataFrame:
    """Merchant name and winning rule priority for every distinct place name."""
    w = book.winner(F.col("place_name"))
    return (
        place_volume(invoices)
        .select(
            "place_name",
            F.coalesce(w["name"], F.lit(book.fallback.name)).alias("merchant_name"),
            w["priority"].cast("int").alias("rule_priority"),
            F.col("row_count").cast("long").alias("row_count"),
        )
    )


def label_invoices(invoices: DataFrame, book: RuleBook, dimension: DataFrame) -> DataFrame:
    """Add merchant_name and the dimension's attributes to every invoice row.

    The dimension holds one row per rule name plus the fallback, so its size is bounded by
    the rule book that was size-checked when loaded; broadcasting it keeps the large side
    unshuffled.
    """
    named = invoices.withColumn("merchant_name", book.merchant_name(F.col("place_name")))
    dim = dimension.withColumnRenamed("name", "merchant_name")
    return named.join(F.broadcast(dim), "merchant_name", "left")


def _after_grouping(searched: Column) -> Column:
    """``searched`` for every group. As it also reads the group's count, filters on it stay above
    the aggregation, and the rules run once per distinct name instead of once per row."""
    return F.when(F.col("row_count") > 0, searched)


def unmatched_place_names(invoices: DataFrame, book: RuleBook) -> DataFrame:
    """Non-empty place names that no rule matches, with their volume."""
    return (
        place_volume(invoices)
        .where(F.col("place_name").isNotNull() & (F.col("place_name") != ""))
        .where(_after_grouping(book.winner(F.col("place_name"))).isNull())
        .select(
            "place_name",
            F.col("row_count").cast("long").alias("row_count"),
            F.col("total_amount").cast("long").alias("total_amount"),
            "first_ingest_dt",
        )
    )


def _place_matches(invoices: DataFrame, book: RuleBook) -> DataFrame:
    return place_volume(invoices).withColumn("matches", _after_grouping(book.matches(F.col("place_name"))))


def rule_overlap_report(invoices: DataFrame, book: RuleBook) -> DataFrame:
    """Place names matched by two or more rules, listing every match and the winner."""
    return (
        _place_matches(invoices, book)
        .where(F.size("matches") >= 2)
        .select(
            "place_name",
            F.col("matches.priority").alias("matched_priorities"),
            F.col("matches.name").alias("matched_names"),
            F.col("matches")[0]["name"].alias("winner"),
        )
    )


def rule_hit_counts(invoices: DataFrame, rules: DataFrame, book: RuleBook) -> DataFrame:
    """Per rule: rows it matches, rows it wins and distinct places it wins.

    Works on distinct place names with their row counts; one outer explode (an inner one would add a
    filter that searches every rule again) of each name's
    matches (position 0 is the winner) feeds a single aggregation, so the explode is bounded
    by (distinct names x rules) rather than by invoice rows.
    """
    hits = (
        _place_matches(invoices, book)
        .select("row_count", F.posexplode_outer("matches").alias("pos", "hit"))
        .groupBy(F.col("hit.priority").alias("priority"))
        .agg(
            F.sum("row_count").alias("matching_rows"),
            F.sum(F.when(F.col("pos") == 0, F.col("row_count")).otherwise(0)).alias("winning_rows"),
            F.count_if(F.col("pos") == 0).alias("winning_places"),
        )
    )
    return (
        rules.select("priority", "pattern", "name")
        .join(hits, "priority", "left")
        .select(
            F.col("priority").cast("int").alias("priority"),
            "pattern",
            "name",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("matching_rows", "winning_rows", "winning_places")],
        )
    )


def stale_merchant_labels(fact: DataFrame, book: RuleBook, till_merchant: str,
                          till_place: str) -> DataFrame:
    """Fact rows whose stored merchant differs from what the current rules assign.

    Rows are first aggregated per (place, stored merchant), then each distinct place is
    classified once; till rows (the chain's constant place and merchant) are skipped.
    """
    till = (F.col("place_name") == till_place) & (F.col("merchant_name") == till_merchant)
    return (
        fact.where(~F.coalesce(till, F.lit(False)))
        .groupBy("place_name", "merchant_name")
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.sum("transaction_amount").alias("amount"))
        .withColumn("current_name", _after_grouping(book.merchant_name(F.col("place_name"))))
        .where(~F.col("merchant_name").eqNullSafe(F.col("current_name")))
        .select(
            "place_name", "merchant_name", "current_name",
            F.col("row_count").cast("long").alias("row_count"),
            F.col("amount").cast("long").alias("amount"),
        )
    )
