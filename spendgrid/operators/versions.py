"""The history of every transaction: all its versions, each with the time in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start, utc_date
from spendgrid.sources.schemas import FACT_COLUMNS, FACT_KEY


def version_history(versions: DataFrame) -> DataFrame:
    """Distinct versions with ``valid_from``, ``valid_to`` (null while current) and ``is_current``.

    A version is current from its arrival to the next later arrival of its key (null parts match), so
    the order in which batches are processed doesn't matter, and versions that arrive together share
    a span. Spans are found on one row per key and arrival, and the join back splits hot keys (such
    as those with null parts), so no task holds all versions of a key.
    """
    distinct = versions.select(*FACT_COLUMNS).distinct()
    arrivals = distinct.select(*FACT_KEY, "_ingest_dt").distinct()
    following = F.lead("_ingest_dt").over(Window.partitionBy(*FACT_KEY).orderBy("_ingest_dt"))
    spans = arrivals.select(*[F.col(c).alias(f"_k_{c}") for c in (*FACT_KEY, "_ingest_dt")], following.alias("valid_to"))
    same = F.col("_ingest_dt") == F.col("_k__ingest_dt")
    for c in FACT_KEY:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return distinct.join(spans, same).select(
        *[c for c in FACT_COLUMNS if c != "_ingest_dt"], F.col("_ingest_dt").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def as_published(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at ``moment`` (a timestamp or column)."""
    at = F.lit(moment) if not hasattr(moment, "_jc") else moment
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def sales_as_published(versions: DataFrame, last: dt.date) -> DataFrame:
    """Monthly merchant sales as they stood at each month end up to ``last``.

    At a month end a transaction counts as its newest version that had arrived by then (ties: the
    greatest amount, then merchant name). Every transaction is first reduced to one row per month in
    which versions arrived, on the mappers, so a key with very many versions costs one task no more
    than its months. Each of these rows adds its version's sales and takes the previous one's back;
    running sums over the few rows per merchant and month then give the published figures.
    """
    ours = Window.partitionBy(*FACT_KEY).orderBy("month_end")
    standing = (
        versions.withColumn("month_end", F.last_day(utc_date("_ingest_dt"))).where(F.col("month_end") <= F.lit(last))
        .groupBy(*FACT_KEY, "month_end")
        .agg(F.max(F.struct("_ingest_dt", "transaction_amount", "merchant_name")).alias("now"))
        .withColumn("before", F.lag("now").over(ours))
    )
    sales = lambda version, sign: F.struct(
        F.col(f"{version}.merchant_name").alias("merchant_name"),
        (sign * F.col("transaction_id").isNotNull().cast("long")).alias("transactions"),
        (sign * F.coalesce(F.col(f"{version}.transaction_amount"), F.lit(0)).cast("long")).alias("amount"))
    moves = F.when(F.col("before").isNull(), F.array(sales("now", 1))).otherwise(F.array(sales("now", 1), sales("before", -1)))
    changes = (
        standing.select(month_start("transaction_date").alias("transaction_month"), "month_end", F.explode(moves).alias("m"))
        .groupBy("transaction_month", "m.merchant_name", "month_end")
        .agg(F.sum("m.transactions").alias("transactions"), F.sum("m.amount").alias("amount"))
    )
    published = Window.partitionBy("transaction_month", "merchant_name").orderBy("month_end")
    # A figure stands until the month end before its next change.
    until = F.coalesce(F.add_months(F.lead("month_end").over(published), -1), F.lit(last))
    month_ends = F.transform(F.sequence(month_start("month_end"), month_start("until"), F.expr("interval 1 month")), F.last_day)
    return (
        changes.select("transaction_month", "merchant_name", "month_end", until.alias("until"),
                       F.sum("transactions").over(published).alias("transactions"),
                       F.sum("amount").over(published).alias("amount"))
        .select("transaction_month", "merchant_name", F.explode(month_ends).alias("month_end"), "transactions", "amount")
        .withColumn("change", F.col("amount") - F.lag("amount").over(published))
    )
