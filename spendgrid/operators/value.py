"""What cohorts of members are worth, and purchases that the fact holds twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start
from spendgrid.labels import TILL_CHAIN

MONTH = "transaction_month"


def member_cohort_value(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month of the first purchase and months since then, up to ``as_of``: active members,
    their share of the cohort, amount and running amount. Months without purchases have rows too."""
    until = F.lit(as_of)
    monthly = (fact.where(F.col("transaction_date") <= until).groupBy("gid", month_start("transaction_date").alias("month"))
               .agg(F.sum(F.col("transaction_amount").cast("long")).alias("amount")))
    # A member has one row per month here.
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("gid")))
    number = F.months_between("month", "cohort_month").cast("int")
    active = (joined.groupBy("cohort_month", number.alias("month_number"))
              .agg(F.count(F.lit(1)).alias("active_members"), F.sum("amount").alias("amount")))
    last = F.months_between(month_start(until), "cohort_month").cast("int")
    cohorts = active.where("month_number = 0").select(
        "cohort_month", F.col("active_members").alias("cohort_size"), F.explode(F.sequence(F.lit(0), last)).alias("month_number"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    filled = cohorts.join(active, ["cohort_month", "month_number"], "left").fillna(0, ["active_members", "amount"])
    return filled.select("cohort_month", "month_number", "cohort_size", "active_members",
                         (F.col("active_members") / F.col("cohort_size")).alias("retention"), "amount",
                         F.sum("amount").over(so_far).alias("cumulative_amount"))


def till_invoice_double_counts(fact: DataFrame, chain: str = TILL_CHAIN) -> DataFrame:
    """Monthly sales of the group's own chain, and how much of them came by till and by e-invoice.

    Receipts and invoices of one member, day and amount pair one to one. Counting both sides per such
    triple gives the pairs without joining the sides.
    """
    till = F.coalesce(F.col("place_name") == chain, F.lit(False))
    alike = (fact.where((F.col("merchant_name") == chain) & F.col("transaction_date").isNotNull())
             .groupBy("gid", "transaction_date", "transaction_amount")
             .agg(F.count_if(till).alias("till_rows"), F.count_if(~till).alias("invoice_rows")))
    amount, pairs = F.col("transaction_amount").cast("long"), F.least("till_rows", "invoice_rows")
    per_member = alike.groupBy("gid", month_start("transaction_date").alias(MONTH)).agg(
        F.sum("till_rows").alias("till_rows"), F.sum("invoice_rows").alias("invoice_rows"), F.sum(pairs).alias("doubled_rows"),
        F.sum(amount * (F.col("till_rows") + F.col("invoice_rows"))).alias("reported_amount"),
        F.sum(amount * pairs).alias("doubled_amount"))
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ("till_rows", "invoice_rows", "doubled_rows", "reported_amount", "doubled_amount")}
    return (per_member.groupBy(MONTH).agg(*sums.values(), F.count_if(F.col("doubled_rows") > 0).alias("doubled_members"))
            .select(MONTH, "till_rows", "invoice_rows", "doubled_rows", "doubled_members", "reported_amount", "doubled_amount",
                    (F.col("reported_amount") - F.col("doubled_amount")).alias("net_amount")))
