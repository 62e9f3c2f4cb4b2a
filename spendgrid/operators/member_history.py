"""Member scores at every month end, over the year before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start
from spendgrid.session import materialize

YEAR_DAYS = 365
METRICS = ["recency", "frequency", "monetary"]


def trailing_years(fact: DataFrame, last: dt.date) -> DataFrame:
    """Per member and month end up to ``last``: recency, frequency and monetary value of the 365
    days that end there. Members without a purchase in these days have no row.

    The fact is reduced once to sums per member and month, which then slide over twelve month ends.
    In leap years a window starts on the second of its first month, so first days are summed apart.
    """
    first_day = F.dayofmonth("transaction_date") == 1
    parts = (fact.where(F.col("transaction_date") <= F.lit(last))
             .groupBy("gid", month_start("transaction_date").alias("month"), first_day.alias("first_day"))
             .agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
                  F.count("transaction_id").alias("frequency"), F.sum(F.col("transaction_amount").cast("long")).alias("monetary")))
    ends = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda k: F.last_day(F.add_months(F.col("month"), k)))
    # All of a member's sums are together before they are repeated for twelve month ends.
    return (parts.repartition("gid").withColumn("month_end", F.explode(ends))
            .where((F.col("month_end") <= F.lit(last)) & (F.datediff("month_end", "first_date") < YEAR_DAYS))
            .groupBy("gid", "month_end")
            .agg(F.datediff(F.col("month_end"), F.max("last_date")).cast("int").alias("recency"),
                 F.sum("frequency").cast("long").alias("frequency"), F.sum("monetary").cast("long").alias("monetary")))


def score_limits(values: DataFrame, groups: list[str], value: str, parts: int = 5) -> DataFrame:
    """For each group the values from which on scores of 2, 3, ... ``parts`` are given, as an array
    ``limits`` (null: not reached). A value's score is 1 + floor(parts * W / N), where W of the N
    values of its group are smaller.

    Values are counted and range-sorted over all groups at once. Each slice of the sorted counts adds
    up its own, then the slices' totals are added up, so that no group has to fit into one task.
    """
    slices = materialize(values.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
                         .repartitionByRange(*groups, value).withColumn("_slice", F.spark_partition_id()), "value_counts")
    totals = slices.groupBy(*groups, "_slice").agg(F.sum("_n").alias("_in_slice"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*groups, "_slice", F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_in_slice").over(Window.partitionBy(*groups)).alias("_all"))
    smaller = Window.partitionBy(*groups, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.join(starts, [*groups, "_slice"]).withColumn(
        "_smaller", F.col("_before") + F.coalesce(F.sum("_n").over(smaller), F.lit(0)))
    reached = [F.min(F.when(parts * F.col("_smaller") >= s * F.col("_all"), F.col(value))) for s in range(1, parts)]
    return placed.groupBy(*groups).agg(F.array(*reached).alias("limits"))


def score(value: Column, limits: Column) -> Column:
    return (1 + F.size(F.filter(limits, lambda limit: limit <= value))).cast("int")


def member_rfm_history(fact: DataFrame, last: dt.date) -> DataFrame:
    """``trailing_years`` with scores from 1 to 5 against all members of the same month end; ties
    share a score."""
    members = materialize(trailing_years(fact, last), "trailing_years")
    # Fewer days since the last purchase are better.
    better = {"recency": -F.col("recency").cast("long"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    stacked = members.select("month_end", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), better[m].alias("value")) for m in METRICS])).alias("v")).select("month_end", "v.*")
    limits = (score_limits(stacked, ["month_end", "metric"], "value").groupBy(F.col("month_end").alias("_end"))
              .pivot("metric", METRICS).agg(F.first("limits")).withColumnsRenamed({m: f"_{m}" for m in METRICS}))
    # One row per month end.
    return (members.join(F.broadcast(limits), F.col("month_end") == F.col("_end"))
            .select("gid", "month_end", *METRICS, *[score(better[m], F.col(f"_{m}")).alias(f"{m[0]}_score") for m in METRICS]))
