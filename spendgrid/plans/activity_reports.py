"""Member activity, profile and scoring reports over the stored fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators import activity, audits, rfm, scoring
from spendgrid.plans.params import DEFAULT_AS_OF, DEFAULT_MIN_TRANSACTIONS
from spendgrid.session import materialize
from spendgrid.sources.tables import Sources


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).fact


def _member_affiliation(spark, source_dir, as_of) -> DataFrame:
    return rfm.member_affiliation_rfm(rfm.member_merchant_rfm(_fact(spark, source_dir), as_of))


def monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct members, transactions and amount per month across all merchants."""
    return activity.monthly_active_members(_fact(spark, source_dir))


def member_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new, retained, returning and lapsed members."""
    return activity.member_retention_monthly(_fact(spark, source_dir))


def merchant_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new, retained, returning and lapsed members of each merchant."""
    return activity.merchant_retention_monthly(_fact(spark, source_dir))


def top_merchants_monthly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, top_n: int = 5) -> DataFrame:
    """The five merchants with the largest sales amount in each month."""
    from spendgrid.plans.marts import merchant_sales

    return activity.top_merchants_monthly(
        merchant_sales(rfm.member_merchant_rfm(_fact(spark, source_dir), as_of), None), top_n)


def member_in_group_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each member's monthly share of spend inside the retail group."""
    return activity.member_in_group_share(_member_affiliation(spark, source_dir, as_of))


def cross_group_members_monthly(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly members shopping only inside the group, only outside, or both."""
    return activity.cross_group_members_monthly(_member_affiliation(spark, source_dir, as_of))


def merchants_under_both_affiliations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant-months split between in-group and outside affiliation."""
    return activity.merchants_under_both_affiliations(_fact(spark, source_dir))


def high_volume_members(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                        min_transactions: int = DEFAULT_MIN_TRANSACTIONS) -> DataFrame:
    """Member-months with implausibly many purchases (shared or company carriers)."""
    mm = rfm.member_merchant_rfm(_fact(spark, source_dir), as_of)
    return activity.high_volume_members(mm, min_transactions)


def merchant_cross_shopping(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members shared by each pair of merchants per month."""
    return activity.merchant_cross_shopping(rfm.member_merchant_rfm(_fact(spark, source_dir), as_of))


def member_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per member across the whole fact."""
    return activity.member_lifetime_summary(_fact(spark, source_dir))


def future_dated_transactions(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fact rows dated after the as-of date."""
    return audits.future_dated_transactions(_fact(spark, source_dir), as_of)


def _trailing_year_members(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    # Scoring reads the member figures several times (counts, histograms, scoring, model
    # fitting), so they are written once instead of being re-derived from the fact each time.
    return materialize(scoring.trailing_year_rfm(_fact(spark, source_dir), as_of), "trailing-year-members")


def rfm_quintile_scores(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 over the year before the as-of date."""
    return scoring.quintile_scores(_trailing_year_members(spark, source_dir, as_of))


def rfm_kmeans_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    """Spending segments from k-means over scaled trailing-year RFM values."""
    return scoring.kmeans_segments(_trailing_year_members(spark, source_dir, as_of), k=k)
