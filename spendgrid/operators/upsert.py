"""Latest version per transaction key, and audits of restated keys.

The newest version per key is picked with ``row_number() = 1`` over the key, ordered by
``_ingest_dt`` and then, to break ties deterministically, by amount and the other columns
(all descending, nulls last). Spark plans this as a partial ``WindowGroupLimit`` before the
shuffle, so every mapper keeps at most one row per key: a key holding a large share of the
rows is reduced map-side instead of being gathered in one task. Null key parts group
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.sources.schemas import FACT_COLUMNS, FACT_KEY


def latest_per_key(df: DataFrame, key: list[str] = FACT_KEY, sequence: str = "_ingest_dt",
                   tie_break: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``sequence``; rows stay whole."""
    columns = df.columns
    rest = [c for c in columns if c not in key and c != sequence]
    if tie_break:
        rest = tie_break + [c for c in rest if c not in tie_break]
    elif "transaction_amount" in rest:
        rest = ["transaction_amount"] + [c for c in rest if c != "transaction_amount"]
    order = [F.col(sequence).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in rest]]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*columns)


def restated_transactions(gated: DataFrame, key: list[str] = FACT_KEY) -> DataFrame:
    """Keys arriving in two or more distinct versions, before the upsert collapses them.

    One chain of map-side-combined aggregations, with no join:

    1. distinct versions are counted per (key, arrival time, amount);
    2. per (key, amount): the newest arrival of that amount and how many versions it has;
    3. per key: versions, distinct amounts and arrival span. The newest arrival is tied when
       the largest version count found at it is two or more, or when two amounts share it,
       which shows as different largest and smallest amounts at the newest arrival.
    """
    amount = F.col("transaction_amount")
    counts = (
        gated.select(*FACT_COLUMNS).distinct()
        .groupBy(*key, "_ingest_dt", "transaction_amount")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_amount = counts.groupBy(*key, "transaction_amount").agg(
        F.sum("_n").alias("_versions"),
        F.min("_ingest_dt").alias("_first"),
        F.max("_ingest_dt").alias("_last"),
        F.max_by("_n", "_ingest_dt").alias("_at_last"),
    )
    per_key = per_amount.groupBy(*key).agg(
        F.sum("_versions").cast("long").alias("version_count"),
        F.count(amount).cast("long").alias("distinct_amounts"),
        F.min("_first").alias("first_ingest_dt"),
        F.max("_last").alias("last_ingest_dt"),
        F.max(F.struct("_last", "_at_last")).alias("_top"),
        F.max(F.struct("_last", amount.alias("a"))).alias("_hi"),
        F.max(F.struct("_last", (-amount.cast("long")).alias("a"))).alias("_lo"),
    )
    tied = (F.col("_top._at_last") >= 2) | (F.col("_hi.a").cast("long") != -F.col("_lo.a"))
    return per_key.where(F.col("version_count") >= 2).select(
        *key, "version_count", "distinct_amounts", "first_ingest_dt", "last_ingest_dt",
        F.coalesce(tied, F.lit(False)).alias("latest_tied"),
    )
