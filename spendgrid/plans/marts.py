"""Mart refresh: member activity, member RFM tables, then the marts that read them.

Every table is grouped by transaction month and stored partitioned by month. Two activity
tables keep, per member and month, the first and last purchase date, purchases and amount at
merchant and affiliation grain; they do not depend on the as-of date. Member RFM tables are a narrow
projection of them (recency = days from the last date to the as-of date), and the sales and
statistics marts aggregate the member tables, one wide aggregation per grain.

A full refresh replaces every table whole. An incremental refresh compares a fingerprint of
each fact month with the one recorded by the previous refresh: only changed months of the
activity tables (and of the date range, derived from them) are recomputed from the fact;
member tables and marts
follow the same months, or all months when the as-of date or run time changed, in which case
they are rebuilt from the stored activity without reading the fact. A vanished month or a
missing table falls back to a full refresh, so the tables always equal a full refresh.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.functions.columns import month_start, observation, truncating_div
from spendgrid.operators.rfm import (
    AFFILIATION_GRAIN,
    MERCHANT_GRAIN,
    MONTH,
    date_range_from_activity,
    member_merchant_activity,
    rfm_from_activity,
    roll_up_activity,
    stamp,
)
from spendgrid.operators.stats import MEDIAN_ACCURACY, metric_stats, truncated_mean
from spendgrid.plans.fact_store import _exists, _month_filter, _remove_own_dir
from spendgrid.session import COMPRESSION
from spendgrid.sources.schemas import FACT, FACT_COLUMNS

METRIC_TYPES = {"recency": T.IntegerType(), "frequency": T.LongType(), "monetary": T.LongType()}
MEMBER_TABLES = ["member_merchant_rfm", "member_affiliation_rfm"]
# As-of independent member figures kept between refreshes (last date, purchases, amount).
ACTIVITY_TABLES = ["_member_merchant_activity", "_member_affiliation_activity"]
STAT_TABLES = [f"{grain}_{metric}_stats" for grain in ("merchant", "affiliation")
               for metric in ("recency", "frequency", "monetary")]
MART_TABLES = MEMBER_TABLES + ["merchant_sales", "affiliation_sales"] + STAT_TABLES + ["monthly_date_range"]

COLUMN_ORDER = {
    "member_merchant_rfm": ["gid", *MERCHANT_GRAIN, "recency", "frequency", "monetary", "_ingest_dt"],
    "member_affiliation_rfm": ["gid", *AFFILIATION_GRAIN, "recency", "frequency", "monetary", "_ingest_dt"],
    "monthly_date_range": [MONTH, "start_date", "end_date"],
}


def sales_mart(summary: DataFrame, grain_cols: list[str], run_ts) -> DataFrame:
    """The sales columns of a ``grain_summary``, with the amount per purchase and per member."""
    members, purchases, amount = "unique_member_count", "total_transaction_count", "total_transaction_amount"
    return stamp(summary.select(*grain_cols, members, purchases, amount,
                                truncating_div(amount, purchases).alias("avg_transaction_amount"),
                                truncating_div(amount, members).alias("avg_member_amount")), run_ts)


def merchant_sales(member_merchant: DataFrame, run_ts) -> DataFrame:
    return sales_mart(grain_summary(member_merchant, MERCHANT_GRAIN), MERCHANT_GRAIN, run_ts)


def affiliation_sales(member_affiliation: DataFrame, run_ts) -> DataFrame:
    return sales_mart(grain_summary(member_affiliation, AFFILIATION_GRAIN), AFFILIATION_GRAIN, run_ts)


def grain_stats(member_figures: DataFrame, grain: str, metric: str, run_ts,
                exact_median: bool = False) -> DataFrame:
    cols = MERCHANT_GRAIN if grain == "merchant" else AFFILIATION_GRAIN
    return stamp(metric_stats(member_figures, cols, metric, METRIC_TYPES[metric],
                              keyed_by_member=True, exact_median=exact_median), run_ts)


@dataclass
class MartStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(table_schemas(self.spark)[name]).parquet(self.path(name))
        order = COLUMN_ORDER.get(name)
        return df.select(*order) if order else df.select(MONTH, *[c for c in df.columns if c != MONTH])

    def write(self, name: str, df: DataFrame, dynamic: bool) -> int:
        """Write one table partitioned by month; returns rows written (counted in-flight).

        Aggregate marts hold one row per group and month, so they are clustered by month
        first and each month folder gets one file; the member tables, as large as the fact,
        keep their task-parallel layout.
        """
        obs = observation(f"rows_{name}")
        if name not in MEMBER_TABLES and name not in ACTIVITY_TABLES:
            df = df.repartition(MONTH)
        (df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
         .partitionBy(MONTH).parquet(self.path(name), compression=COMPRESSION))
        return int(obs.get["n"])


@lru_cache(maxsize=1)
def table_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of all stored tables, from their plans over an empty fact."""
    day, now = dt.date(2000, 1, 1), dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    activity = member_merchant_activity(spark.createDataFrame([], FACT))
    by_affiliation = roll_up_activity(activity, AFFILIATION_GRAIN)
    tables = {ACTIVITY_TABLES[0]: activity, ACTIVITY_TABLES[1]: by_affiliation,
              "member_merchant_rfm": rfm_from_activity(activity, MERCHANT_GRAIN, day, now),
              "member_affiliation_rfm": rfm_from_activity(by_affiliation, AFFILIATION_GRAIN, day, now),
              "monthly_date_range": date_range_from_activity(activity)}
    for grain, cols in (("merchant", MERCHANT_GRAIN), ("affiliation", AFFILIATION_GRAIN)):
        tables |= _grain_tables(grain_summary(tables[f"member_{grain}_rfm"], cols), grain, cols, now)
    return {name: df.schema for name, df in tables.items()}


def grain_summary(member_figures: DataFrame, grain_cols: list[str]) -> DataFrame:
    """Sales measures and the statistics of all three metrics per group, in one aggregation.

    The sales mart and the three statistics marts of a grain share their groups, so one pass
    over the member figures feeds all four (member figures hold one row per member and group).
    """
    aggs = [
        F.count("gid").alias("unique_member_count"),
        F.sum("frequency").cast("long").alias("total_transaction_count"),
        F.sum("monetary").cast("long").alias("total_transaction_amount"),
    ]
    for metric, typ in METRIC_TYPES.items():
        aggs += [
            truncated_mean(metric).cast(typ).alias(f"avg_{metric}"),
            F.min(metric).cast(typ).alias(f"min_{metric}"),
            F.max(metric).cast(typ).alias(f"max_{metric}"),
            F.percentile_approx(metric, 0.5, MEDIAN_ACCURACY).cast(typ).alias(f"median_{metric}"),
        ]
    return member_figures.groupBy(*grain_cols).agg(*aggs)


def _grain_tables(wide: DataFrame, grain: str, grain_cols: list[str], run_ts) -> dict[str, DataFrame]:
    out = {f"{grain}_sales": sales_mart(wide, grain_cols, run_ts)}
    for metric in METRIC_TYPES:
        out[f"{grain}_{metric}_stats"] = stamp(wide.select(
            *grain_cols, "unique_member_count",
            *[f"{s}_{metric}" for s in ("avg", "min", "max", "median")]), run_ts)
    return out


def _refresh(spark: SparkSession, fact: DataFrame, store: MartStore, as_of, run_ts,
             fact_months: list | None, rebuild_all: bool) -> dict[str, int]:
    """Bring the tables up to date; returns the rows written per table.

    ``fact_months`` names the fact months whose rows changed (None: all of them). Only those
    months of the activity tables are recomputed from the fact (one pass), and the date
    range of those months is derived from the activity. Member tables and marts follow the
    same months, or every month when ``rebuild_all`` (a new as-of date or run time); they
    are then derived from the stored activity alone.
    """
    written: dict[str, int] = {}
    partial_fact = fact_months is not None
    if partial_fact and not fact_months and not rebuild_all:
        return written
    source = fact
    if partial_fact:
        source = source.where(_month_filter(fact_months) if MONTH in fact.columns else _fact_month_filter(fact_months))
    source = source.select(*FACT_COLUMNS)
    if not partial_fact or fact_months:
        written[ACTIVITY_TABLES[0]] = store.write(
            ACTIVITY_TABLES[0], member_merchant_activity(source), dynamic=partial_fact)
        merchant_activity = store.read(ACTIVITY_TABLES[0])
        if partial_fact:
            merchant_activity = merchant_activity.where(_month_filter(fact_months))
        written[ACTIVITY_TABLES[1]] = store.write(
            ACTIVITY_TABLES[1], roll_up_activity(merchant_activity, AFFILIATION_GRAIN), dynamic=partial_fact)

    scope = None if (rebuild_all or not partial_fact) else fact_months
    dynamic = scope is not None

    def stored(name: str) -> DataFrame:
        df = store.read(name)
        return df if scope is None else df.where(_month_filter(scope))

    written["member_merchant_rfm"] = store.write(
        "member_merchant_rfm", rfm_from_activity(stored(ACTIVITY_TABLES[0]), MERCHANT_GRAIN, as_of, run_ts),
        dynamic)
    written["member_affiliation_rfm"] = store.write(
        "member_affiliation_rfm",
        rfm_from_activity(stored(ACTIVITY_TABLES[1]), AFFILIATION_GRAIN, as_of, run_ts), dynamic)
    if not partial_fact or fact_months:
        written["monthly_date_range"] = store.write(
            "monthly_date_range", date_range_from_activity(merchant_activity), dynamic=partial_fact)
    mm, ma = stored("member_merchant_rfm"), stored("member_affiliation_rfm")
    for grain, figures, cols in (("merchant", mm, MERCHANT_GRAIN), ("affiliation", ma, AFFILIATION_GRAIN)):
        wide_path = store.path(f"_wide_{grain}_{uuid.uuid4().hex}")
        grain_summary(figures, cols).write.mode("overwrite").parquet(wide_path)
        wide = spark.read.schema(grain_summary(figures, cols).schema).parquet(wide_path)
        for name, df in _grain_tables(wide, grain, cols, run_ts).items():
            written[name] = store.write(name, df, dynamic)
        _remove_own_dir(spark, wide_path)
    return written


def _fact_month_filter(months: list):
    known = [m for m in months if m is not None]
    m = month_start("transaction_date")
    cond = m.isin(*known) if known else F.lit(False)
    if any(x is None for x in months):
        cond = cond | F.col("transaction_date").isNull()
    return cond


def refresh_marts(spark: SparkSession, fact: DataFrame, root: str, as_of, run_ts,
                  fingerprints: dict | None = None) -> DataFrame:
    """Full refresh of the eleven tables under ``root``; returns (mart, row_count).

    Reads the fact once. With ``fingerprints`` of its months a later incremental refresh can tell
    what has changed since; without them it starts with a full refresh of its own.
    """
    store = MartStore(spark, root)
    _write_state(spark, root, {}, as_of, run_ts)
    written = _refresh(spark, fact, store, as_of, run_ts, None, rebuild_all=True)
    _write_state(spark, root, fingerprints or {}, as_of, run_ts)
    return spark.createDataFrame([(n, written[n]) for n in MART_TABLES], "mart string, row_count bigint")


def table_counts(spark: SparkSession, store: MartStore) -> DataFrame:
    rows = [(name, store.read(name).count()) for name in MART_TABLES]
    return spark.createDataFrame(rows, "mart string, row_count bigint")


def fact_fingerprint(fact: DataFrame) -> DataFrame:
    """Per fact month: row count and two order-independent sums of row hashes."""
    cols = [F.col(c) for c in FACT_COLUMNS]
    return fact.groupBy(month_start("transaction_date").alias(MONTH)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string").alias("h1"),
        F.sum(F.hash(*cols).cast("long")).alias("h2"),
    )


def scanned_fingerprints(fact: DataFrame) -> dict:
    """Month -> fingerprint of its rows, from one aggregation pass over the fact."""
    return {r[MONTH]: f"{r['rows']}:{r['h1']}:{r['h2']}" for r in fact_fingerprint(fact).collect()}


def _state_path(root: str) -> str:
    return f"{root.rstrip('/')}/_refresh_state"


STATE = "transaction_month date, fp string, as_of string, run_ts string"


def _write_state(spark: SparkSession, root: str, fingerprints: dict, as_of, run_ts) -> None:
    """Record what the tables hold. Without fingerprints: nothing is known, as while a refresh
    runs; if it stops halfway, the next one rebuilds every table."""
    rows = [(m, fp, str(as_of), str(run_ts)) for m, fp in fingerprints.items()]
    (spark.createDataFrame(rows, STATE)
     .coalesce(1).write.mode("overwrite").parquet(_state_path(root)))


def refresh_marts_incremental(spark: SparkSession, fact: DataFrame, root: str, as_of,
                              run_ts, fingerprints: dict | None = None) -> DataFrame:
    """Bring the tables under ``root`` to what a full refresh would write, rewriting only
    the months whose fact rows changed since the previous refresh.

    ``fingerprints`` (month -> string) tells which months changed; by default they are
    computed from the rows in one pass. A fact kept in a ``FactStore`` can supply them from
    its file listing instead (``FactStore.month_fingerprints``), with no pass over the data.
    """
    store = MartStore(spark, root)
    after = scanned_fingerprints(fact) if fingerprints is None else dict(fingerprints)
    state_path = _state_path(root)
    previous = spark.read.schema(STATE).parquet(state_path).collect() if _exists(spark, state_path) else []
    complete = bool(previous) and all(_exists(spark, store.path(n)) for n in MART_TABLES + ACTIVITY_TABLES)
    same_params = all(r["as_of"] == str(as_of) and r["run_ts"] == str(run_ts) for r in previous)
    before = {r[MONTH]: r["fp"] for r in previous}
    if complete and same_params and before == after:
        return table_counts(spark, store)
    _write_state(spark, root, {}, as_of, run_ts)
    if not complete or any(m not in after for m in before):
        _refresh(spark, fact, store, as_of, run_ts, None, rebuild_all=True)
    else:
        changed = [m for m, fp in after.items() if before.get(m) != fp]
        _refresh(spark, fact, store, as_of, run_ts, changed, rebuild_all=not same_params)
    _write_state(spark, root, after, as_of, run_ts)
    return table_counts(spark, store)
