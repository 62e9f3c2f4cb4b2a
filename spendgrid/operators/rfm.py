"""Monthly recency, frequency and monetary value (RFM) per member.

The merchant grain groups the fact by member, month and merchant; coarser grains roll the
merchant figures up, so the fact is aggregated once. Partial aggregation runs before every
shuffle, which keeps a member holding a large share of the rows from landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions.columns import month_start

MONTH = "transaction_month"
MERCHANT_GRAIN = [MONTH, "affiliation_type", "merchant_category", "merchant_name"]
AFFILIATION_GRAIN = [MONTH, "affiliation_type"]
CATEGORY_GRAIN = [MONTH, "affiliation_type", "merchant_category"]


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value: dt.datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, month_start("transaction_date"))


def member_merchant_activity(fact: DataFrame) -> DataFrame:
    """Per member, month and merchant: first and last purchase date, purchases and amount.

    These figures do not depend on the as-of date, so they can be kept between refreshes
    and only the months whose fact rows changed need recomputing.
    """
    return (
        with_month(fact)
        .groupBy("gid", *MERCHANT_GRAIN)
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.count("transaction_id").cast("long").alias("frequency"),
            F.sum(F.col("transaction_amount").cast("long")).alias("monetary"),
        )
    )


def roll_up_activity(activity: DataFrame, grain: list[str]) -> DataFrame:
    """Roll activity up to a coarser grain: date span, summed purchases and amounts."""
    return activity.groupBy("gid", *grain).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("frequency").cast("long").alias("frequency"),
        F.sum("monetary").cast("long").alias("monetary"),
    )


def date_range_from_activity(activity: DataFrame) -> DataFrame:
    """First and last transaction date per month, from activity instead of the fact."""
    return activity.groupBy(MONTH).agg(F.min("first_date").alias("start_date"),
                                       F.max("last_date").alias("end_date"))


def rfm_from_activity(activity: DataFrame, grain: list[str], as_of: dt.date | str | Column,
                      run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """RFM figures from activity: recency is the days from the last purchase to ``as_of``.

    A narrow projection: a new as-of date needs no pass over the fact and no shuffle.
    """
    return stamp(activity.select(
        "gid", *grain,
        F.datediff(as_date(as_of), F.col("last_date")).cast("int").alias("recency"),
        "frequency", "monetary",
    ), run_ts)


def member_merchant_rfm(fact: DataFrame, as_of: dt.date | str | Column,
                        run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Per member, month and merchant: days since the last purchase, purchases, amount."""
    return rfm_from_activity(member_merchant_activity(fact), MERCHANT_GRAIN, as_of, run_ts)


def roll_up(member_figures: DataFrame, grain: list[str],
            run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    """Roll member figures up to a coarser grain: least recency, summed counts and amounts."""
    out = member_figures.groupBy("gid", *grain).agg(
        F.min("recency").cast("int").alias("recency"),
        F.sum("frequency").cast("long").alias("frequency"),
        F.sum("monetary").cast("long").alias("monetary"),
    )
    return stamp(out, run_ts)


def member_affiliation_rfm(member_merchant: DataFrame,
                           run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    return roll_up(member_merchant, AFFILIATION_GRAIN, run_ts)


def member_category_rfm(member_merchant: DataFrame,
                        run_ts: dt.datetime | str | Column | None = None) -> DataFrame:
    return roll_up(member_merchant, CATEGORY_GRAIN, run_ts)


def stamp(df: DataFrame, run_ts) -> DataFrame:
    """Stamp a mart with the run time of the refresh that wrote it (no stamp for None)."""
    return df if run_ts is None else df.withColumn("_ingest_dt", as_timestamp(run_ts))
