"""Distribution statistics of one member metric per group.

Medians and quantiles use aggregates with bounded buffers that Spark merges map-side:
``percentile_approx`` keeps a quantile sketch, ``percentile_disc`` a count per distinct
value. Neither gathers a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.functions.columns import truncating_div

# Relative rank error 1/10000 of Spark's quantile sketch.
MEDIAN_ACCURACY = 10_000


def member_count(keyed_by_member: bool) -> Column:
    """Non-null members of a group. A plain count is exact, and saves a shuffle, where the group
    holds at most one row of each member."""
    return F.count("gid") if keyed_by_member else F.count_distinct("gid")


def truncated_mean(metric: str) -> Column:
    """Mean of the non-null values truncated toward zero, in exact integer arithmetic."""
    return truncating_div(F.sum(metric), F.count(metric))


def exact_lower_median(metric: str) -> Column:
    """The ceil(n/2)-th smallest non-null value, from per-value counts."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{metric}`)")


def metric_stats(member_figures: DataFrame, group_cols: list[str], metric: str,
                 out_type: T.DataType, keyed_by_member: bool = False,
                 exact_median: bool = False, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Distinct members, truncated mean, min, max and median of ``metric`` per group."""
    median = (exact_lower_median(metric) if exact_median
              else F.percentile_approx(metric, 0.5, accuracy))
    return (
        member_figures.groupBy(*group_cols)
        .agg(
            member_count(keyed_by_member).cast("long").alias("unique_member_count"),
            truncated_mean(metric).cast(out_type).alias(f"avg_{metric}"),
            F.min(metric).cast(out_type).alias(f"min_{metric}"),
            F.max(metric).cast(out_type).alias(f"max_{metric}"),
            median.cast(out_type).alias(f"median_{metric}"),
        )
    )


def quantiles(member_figures: DataFrame, group_cols: list[str], metric: str,
              probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9),
              accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``metric`` per group, one column ``p<100q>`` each."""
    q = F.percentile_approx(metric, list(probabilities), accuracy)
    out = member_figures.groupBy(*group_cols).agg(
        F.count(metric).cast("long").alias("members"), q.alias("_q"))
    return out.select(
        *group_cols, "members",
        *[F.col("_q")[i].cast("long").alias(f"p{round(p * 100)}") for i, p in enumerate(probabilities)],
    )


def approx_unique_members(fact_with_month: DataFrame, group_cols: list[str],
                          relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per group, with exact row counts."""
    return fact_with_month.groupBy(*group_cols).agg(
        F.approx_count_distinct("gid", relative_sd).cast("long").alias("approx_member_count"),
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
    )


def monthly_date_range(fact: DataFrame) -> DataFrame:
    """First and last transaction date per month; null dates form one all-null row."""
    return (
        fact.groupBy(F.trunc("transaction_date", "month").alias("transaction_month"))
        .agg(F.min("transaction_date").alias("start_date"),
             F.max("transaction_date").alias("end_date"))
    )
