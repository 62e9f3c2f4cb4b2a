"""Member RFM figures and the marts derived from them, computed from the stored fact.

These jobs return the contents of each mart without writing it; ``plans.refresh`` writes
them as tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.operators import activity, rfm, stats
from spendgrid.operators.rfm import CATEGORY_GRAIN, MERCHANT_GRAIN
from spendgrid.plans import marts
from spendgrid.plans.params import DEFAULT_AS_OF, DEFAULT_RUN_TS
from spendgrid.sources.tables import Sources


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).fact


def _member_merchant(spark, source_dir, as_of, run_ts=None) -> DataFrame:
    return rfm.member_merchant_rfm(_fact(spark, source_dir), as_of, run_ts)


def _member_affiliation(spark, source_dir, as_of, run_ts=None) -> DataFrame:
    return rfm.member_affiliation_rfm(_member_merchant(spark, source_dir, as_of), run_ts)


def member_merchant_rfm(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly recency, frequency and monetary value per member and merchant."""
    return _member_merchant(spark, source_dir, as_of, run_ts).select(
        *marts.COLUMN_ORDER["member_merchant_rfm"])


def member_affiliation_rfm(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                           run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly RFM per member and affiliation, rolled up from the merchant figures."""
    return _member_affiliation(spark, source_dir, as_of, run_ts).select(
        *marts.COLUMN_ORDER["member_affiliation_rfm"])


def member_category_rfm(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly RFM per member and merchant category, rolled up from the merchant figures."""
    return rfm.member_category_rfm(_member_merchant(spark, source_dir, as_of), run_ts).select(
        "gid", *CATEGORY_GRAIN, "recency", "frequency", "monetary", "_ingest_dt")


def merchant_sales(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly sales summary per merchant."""
    return marts.merchant_sales(_member_merchant(spark, source_dir, as_of), run_ts)


def affiliation_sales(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                      run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly sales summary per affiliation; a member counts once per affiliation."""
    return marts.affiliation_sales(_member_affiliation(spark, source_dir, as_of), run_ts)


def category_sales(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                   run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Monthly sales summary per category; a member at two merchants of it counts once."""
    figures = rfm.member_category_rfm(_member_merchant(spark, source_dir, as_of))
    return marts.sales_mart(marts.grain_summary(figures, CATEGORY_GRAIN), CATEGORY_GRAIN, run_ts)


def _stats(grain: str, metric: str):
    def job(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
            run_ts=DEFAULT_RUN_TS) -> DataFrame:
        figures = (_member_merchant(spark, source_dir, as_of) if grain == "merchant"
                   else _member_affiliation(spark, source_dir, as_of))
        return marts.grain_stats(figures, grain, metric, run_ts)

    job.__name__ = f"{grain}_{metric}_stats"
    job.__doc__ = (f"Monthly distribution of member {metric} per {grain}: distinct members, "
                   f"truncated mean, minimum, maximum and approximate median.")
    return job


merchant_recency_stats = _stats("merchant", "recency")
merchant_frequency_stats = _stats("merchant", "frequency")
merchant_monetary_stats = _stats("merchant", "monetary")
affiliation_recency_stats = _stats("affiliation", "recency")
affiliation_frequency_stats = _stats("affiliation", "frequency")
affiliation_monetary_stats = _stats("affiliation", "monetary")


def monthly_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last transaction date of each month of the fact."""
    return stats.monthly_date_range(_fact(spark, source_dir))


def rfm_stats_exact_median(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All six statistics marts with exact lower medians, in one long table.

    One aggregation per grain computes the statistics of all three metrics; the result is
    unpivoted to one row per metric.
    """
    mm = _member_merchant(spark, source_dir, as_of)
    ma = rfm.member_affiliation_rfm(mm)
    parts = []
    for grain, figures, cols in (("merchant", mm, MERCHANT_GRAIN), ("affiliation", ma, rfm.AFFILIATION_GRAIN)):
        aggs = [F.count("gid").cast("long").alias("unique_member_count")]
        for metric in marts.METRIC_TYPES:
            aggs += [stats.truncated_mean(metric).cast("long").alias(f"avg_{metric}"),
                     F.min(metric).cast("long").alias(f"min_{metric}"),
                     F.max(metric).cast("long").alias(f"max_{metric}"),
                     stats.exact_lower_median(metric).cast("long").alias(f"median_{metric}")]
        wide = figures.groupBy(*cols).agg(*aggs)
        per_metric = F.array(*[
            F.struct(F.lit(metric).alias("metric"),
                     *[F.col(f"{s}_{metric}").alias(f"{s}_value") for s in ("avg", "min", "max", "median")])
            for metric in marts.METRIC_TYPES])
        missing = [F.lit(None).cast("string").alias(c) for c in MERCHANT_GRAIN if c not in cols]
        parts.append(wide.select(
            F.lit(grain).alias("grain"), *cols, *missing, "unique_member_count",
            F.inline(per_metric)))
    columns = ["grain", "metric", *MERCHANT_GRAIN, "unique_member_count",
               "avg_value", "min_value", "max_value", "median_value"]
    return reduce(DataFrame.unionByName, parts).select(*columns)


def monetary_quantiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate quartiles and 90th percentile of members' monthly spend per merchant."""
    return stats.quantiles(_member_merchant(spark, source_dir, as_of), MERCHANT_GRAIN, "monetary")


def approx_unique_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct members per merchant and month, with exact row counts."""
    return stats.approx_unique_members(rfm.with_month(_fact(spark, source_dir)), MERCHANT_GRAIN)


def fact_to_mart_reconciliation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                                run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Per month: transactions and amount in the fact, merchant sales and affiliation sales."""
    mm = _member_merchant(spark, source_dir, as_of)
    return activity.fact_to_mart_reconciliation(
        _fact(spark, source_dir), marts.merchant_sales(mm, run_ts),
        marts.affiliation_sales(rfm.member_affiliation_rfm(mm), run_ts))


def merchant_sales_mom(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month change of each merchant's sales amount."""
    return activity.merchant_sales_mom(marts.merchant_sales(_member_merchant(spark, source_dir, as_of), None))
