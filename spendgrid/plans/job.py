"""The scheduled job: incremental ingestion of new feed batches, then the full mart refresh."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgrid.plans.fact_store import FactStore
from spendgrid.plans.marts import refresh_marts_incremental
from spendgrid.streaming.incremental import Landing, incremental_ingest


class IngestionFailed(RuntimeError):
    """Raised when ingestion fails; the marts are then left as they were."""


def daily_member_spend(spark: SparkSession, landing: Landing, rules: DataFrame, state_root: str,
                       as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                       time_zone: str = "Asia/Taipei", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest pending batches into the fact under ``state_root``, then refresh all marts.

    ``state_root`` holds the fact, the stream checkpoint, gate metrics and the marts. The
    marts are refreshed incrementally: the fact store's file listing tells which months the
    ingestion rewrote, so only those months are recomputed from the fact, and a new as-of
    date rebuilds the rest from stored member activity. The tables equal a full refresh.
    ``as_of`` is the day to which recency counts, by default today in ``time_zone``; ``run_ts``
    stamps the tables, by default with the current time.
    Returns one row per table: ``fact`` and each mart with its row count.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    as_of = as_of or run_ts.astimezone(ZoneInfo(time_zone)).date()
    root = state_root.rstrip("/")
    store = FactStore(spark, f"{root}/fact_store")
    try:
        store.recover()
        incremental_ingest(spark, landing, rules, store, f"{root}/checkpoint", f"{root}/gate_metrics",
                           max_files_per_trigger=max_files_per_trigger)
    except Exception as exc:
        raise IngestionFailed(str(exc)) from exc
    fact = store.read_with_month()
    marts = refresh_marts_incremental(spark, fact, f"{root}/marts", as_of, run_ts,
                                      fingerprints=store.month_fingerprints())
    fact_count = spark.createDataFrame([("fact", fact.count())], "table_name string, row_count bigint")
    return fact_count.unionByName(marts.select(F.col("mart").alias("table_name"), "row_count"))
